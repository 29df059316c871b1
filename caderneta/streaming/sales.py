"""Streaming sales tables: enriched sale lines and deduplicated sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.functions.dates import is_in_dates, month_of
from caderneta.models import marts
from caderneta.models.staging import SALE_COLUMNS, clean_sales, price_sales
from caderneta.operators.lineage import materialize_measured
from caderneta.streaming.runner import StreamRunner

SALE_LINES_TABLE = "live_sale_lines"
UNIQUE_SALES_TABLE = "live_unique_sales"


def append_sale_lines(
    runner: StreamRunner, raw_sales: DataFrame, prices: DataFrame, clients: DataFrame
) -> DataFrame:
    """Clean, price and enrich a stream of sales, append them to the sale-line table, and return that table."""
    table = runner.warehouse.table(SALE_LINES_TABLE)

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.append(
            marts.build_sale_lines(price_sales(clean_sales(batch_df), prices), clients),
            batch_id,
        )

    runner.run(table.name, raw_sales, append_batch)
    return table.read()


def deduplicate_sales(runner: StreamRunner, sales: DataFrame) -> DataFrame:
    """Store each distinct sale once, no matter how late its duplicates arrive, and return the table."""
    table = runner.warehouse.table(UNIQUE_SALES_TABLE, partition_by="month_start")
    month = F.coalesce(F.col("month_start").cast("string"), F.lit(""))

    def append_new_sales(batch_df: DataFrame, batch_id: str) -> None:
        new_sales = batch_df.distinct().withColumn(
            "month_start", month_of("data_venda")
        )
        if table.exists():
            new_sales, months = materialize_measured(new_sales, F.collect_set(month))
            # Intersect first so that a small batch can be broadcast, avoiding a shuffle of the stored sales.
            new_sales = new_sales.subtract(
                table.read(where=is_in_dates("month_start", months)).intersect(
                    new_sales
                )
            )
        table.append(new_sales, batch_id)

    runner.run(table.name, sales, append_new_sales)
    return table.read().select(*SALE_COLUMNS)
