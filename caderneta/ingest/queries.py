"""Validation and merge queries over the sheet exports and business settings in a data directory.

Output tables are written to ``warehouse_dir`` (scratch space by default) and returned as published.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.ingest import changes, checks, client_merge, sheets
from caderneta.operators.lineage import materialize
from caderneta.session import run_concurrently
from caderneta.sources import exports
from caderneta.sources.exports import read_exports
from caderneta.sources.settings import read_settings
from caderneta.sources.tables import TAB_COLUMNS
from caderneta.sources.warehouse import Warehouse


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validation result and its counts of kept, short and rejected records."""
    return exports.validate_exports(read_exports(spark, data_dir)).select(
        "export_id",
        *exports.SHEET_KEY,
        "verdict",
        "header_fields",
        "kept_rows",
        "short_rows",
        "rejected_rows"
    )


def ingest_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted records of all client exports into string columns, matched by header name."""
    columns = TAB_COLUMNS["clientes"]
    rows = exports.kept_rows(
        exports.filter_by_tab(read_exports(spark, data_dir), "clientes"), columns
    )
    return rows.select("export_id", "empresa_id", *columns)


def ingest_rejected_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine records rejected for having too many fields, so that they can be repaired."""
    rejected = exports.rejected_records(read_exports(spark, data_dir))
    return (
        Warehouse(spark, warehouse_dir).table("quarantined_records").replace(rejected)
    )


def export_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns required by the staging models that are missing from each export's header."""
    return checks.find_missing_columns(read_exports(spark, data_dir))


def quarantine_bad_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split each business's latest sales into ``clean_sales`` and ``quarantined_sales``; return the latter."""
    warehouse = Warehouse(spark, warehouse_dir)
    sales = materialize(checks.flag_invalid_sales(read_exports(spark, data_dir)))
    _, quarantined = run_concurrently(
        spark,
        lambda: warehouse.table("clean_sales").replace(
            sales.filter(F.isnull("reason")).drop("reason")
        ),
        lambda: warehouse.table("quarantined_sales").replace(
            sales.filter(F.isnotnull("reason"))
        ),
    )
    return quarantined


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added, removed and unchanged in each export relative to the previous one."""
    return changes.export_changes(read_exports(spark, data_dir))


def merge_client_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert clients into one table by business and phone, soft-deleting those missing from the latest export."""
    return client_merge.merge_new_exports(
        Warehouse(spark, warehouse_dir), read_exports(spark, data_dir)
    )


def business_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each business's JSON settings into columns, flagging malformed and incomplete settings."""
    return read_settings(spark, data_dir)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one chat message per data quality issue in each business's latest exports."""
    issues = sheets.validate_latest_sheets(read_exports(spark, data_dir)).faults()
    return alerts.format_chat_messages(issues, read_settings(spark, data_dir))
