"""Entry points for streaming queries over the table files in a data folder.

Each call processes the files not yet recorded in the checkpoint in ``warehouse_dir`` (all files when using
the default scratch space) and returns the stored result. If ``interval`` is set, it keeps running instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.business import DEFAULT_REPORT_DATE
from caderneta.models.books import Books
from caderneta.models.staging import clean_registrations, clean_sales, price_sales
from caderneta.sources.tables import stream_table
from caderneta.sources.warehouse import Warehouse
from caderneta.streaming import conversions, exports, sales, totals, visits
from caderneta.streaming.runner import StreamRunner


def _read_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(stream_table(spark, data_dir, "raw_vendas"))


def _read_priced_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_sales(
        _read_sales_stream(spark, data_dir), Books.from_folder(spark, data_dir).prices
    )


def stream_sale_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Price and enrich incoming sales and append them to the sale-line table."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    books = Books.from_folder(spark, data_dir)
    return sales.append_sale_lines(
        runner, stream_table(spark, data_dir, "raw_vendas"), books.prices, books.clients
    )


def stream_dedup_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming sales, dropping resubmitted forms."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    return sales.deduplicate_sales(runner, _read_sales_stream(spark, data_dir))


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain sale counts and revenue per day and period of day, including late-arriving data."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    return totals.maintain_daily_revenue(
        runner, _read_priced_sales_stream(spark, data_dir)
    )


def stream_client_metrics(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain visit frequency, lifetime value, first and last visit, and status per phone number."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    return totals.maintain_client_metrics(
        runner, _read_priced_sales_stream(spark, data_dir), report_date
    )


def stream_goal_progress(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track progress toward each monthly goal and alert once when it is reached."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    return totals.maintain_goal_progress(
        runner,
        _read_priced_sales_stream(spark, data_dir),
        Books.from_folder(spark, data_dir).goals,
    )


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each client's sales into visits, with the size and value of each visit."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    return visits.maintain_visits(runner, _read_priced_sales_stream(spark, data_dir))


def stream_signup_conversion(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match incoming registrations with sales to find new clients who buy within a week."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    registrations = clean_registrations(stream_table(spark, data_dir, "raw_clientes"))
    return conversions.maintain_conversions(
        runner, registrations, _read_sales_stream(spark, data_dir)
    )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest sheet exports as they arrive, keeping the latest usable export per business and tab."""
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    return exports.ingest_exports(
        runner, stream_table(spark, data_dir, "sheet_exports")
    )
