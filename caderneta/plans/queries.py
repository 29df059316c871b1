"""Entry points that run the jobs on the tables in a data folder.

Each job publishes to ``warehouse_dir`` (scratch space by default) and returns a summary read back
from the published tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.business import DEFAULT_REPORT_DATE
from caderneta.ingest.sheets import validate_latest_sheets
from caderneta.models.books import Books, filter_by_businesses
from caderneta.operators.frames import union_all
from caderneta.plans import build, daily, load, notify
from caderneta.plans.report import ReportOptions, publish_report
from caderneta.report import audience, briefing, emails, figures, hints, history
from caderneta.report.periods import PERIOD_COLUMNS
from caderneta.sources.exports import read_exports
from caderneta.sources.settings import read_settings
from caderneta.sources.tables import read_table
from caderneta.sources.warehouse import Warehouse


def ingest_sheets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each business's latest sheet exports into the raw tables and return each tab's load status."""
    warehouse = Warehouse(spark, warehouse_dir)
    load.load_sheets(warehouse, read_exports(spark, data_dir))
    return load.summarize_loaded_sheets(warehouse)


def build_models(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the four staging models and the four marts, and return their row counts and totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build(Books.from_folder(spark, data_dir), warehouse, report_date)
    return build.summarize_models(warehouse)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the models, publish the report and log the run in a history table seeded from ``data_dir``."""
    warehouse = Warehouse(spark, warehouse_dir)
    history.create_if_missing(
        warehouse, earlier=read_table(spark, data_dir, history.TABLE)
    )
    build.build(Books.from_folder(spark, data_dir), warehouse, report_date)
    report = publish_report(warehouse, ReportOptions(report_date))
    return report.select(
        "data_referencia",
        "ticket_medio",
        *PERIOD_COLUMNS,
        *briefing.LEADER_HEADINGS,
        "meta",
        "percentual",
        "falta_valor",
        "cortes_restantes",
        "vip_total",
        "vips_sumidos",
        history.read(warehouse).agg(F.count("*")).scalar().alias("history_rows"),
    )


def daily_run_all_businesses(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline for every business from its own exports and return each one's status and figures."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily.run_all_businesses(
        warehouse, read_exports(spark, data_dir), ReportOptions(report_date)
    )
    return daily.summarize_businesses(warehouse, read_settings(spark, data_dir))


def report_email_bodies(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the e-mail subject and HTML body for every reportable business, without publishing any table.

    Hint generation avoids repeating recent hints logged in the warehouse.
    """
    books = validate_latest_sheets(read_exports(spark, data_dir)).books()
    report, vips = figures.compute_from_books(books, report_date)
    recent_hints = _read_recent_hints(Warehouse(spark, warehouse_dir), books)
    report_with_hints = hints.write_hints(
        report, audience.summarize_audience(books.clients, report_date), recent_hints
    )
    return emails.render(report_with_hints, vips, read_settings(spark, data_dir))


def hint_prompts(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each business's prompt for an external hint writer, with its configured tone. No tables are published.

    Hints to exclude come from the multi-business history in ``data_dir`` and from the warehouse history.
    """
    books = validate_latest_sheets(read_exports(spark, data_dir)).books()
    report, _ = figures.compute_from_books(books, report_date)
    input_history = read_table(spark, data_dir, history.BUSINESSES_TABLE)
    recent_hints = _read_recent_hints(
        Warehouse(spark, warehouse_dir), books, input_history
    )
    audience_summary = audience.summarize_audience(books.clients, report_date)
    return briefing.build_prompts(
        briefing.build_lines(report, recent_hints),
        audience_summary,
        read_settings(spark, data_dir),
    )


def notifier_outbox(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline for every business, queue one chat message per failure or warning, and return the outbox.

    The notifier runs a second time to pick up alerts stored during its first pass.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    settings = read_settings(spark, data_dir)
    daily.run_all_businesses(
        warehouse, read_exports(spark, data_dir), ReportOptions(report_date)
    )
    notify.queue_alerts(warehouse, settings)
    return notify.queue_alerts(warehouse, settings).drop("alert_id", "raised_at")


def _read_recent_hints(
    warehouse: Warehouse, books: Books, *extra_histories: DataFrame
) -> DataFrame:
    history_rows = union_all(
        history.read(warehouse, per_business=True), *extra_histories
    )
    return history.get_recent_hints(
        filter_by_businesses(history_rows, books.businesses)
    )
