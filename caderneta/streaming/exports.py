"""Streaming ingestion of sheet exports, storing the latest usable export for each sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.ingest.sheets import build_validation_alerts
from caderneta.operators.frames import union_all
from caderneta.operators.lineage import materialize
from caderneta.session import run_for_each, run_concurrently
from caderneta.sources import exports as sheet_exports
from caderneta.sources.exports import EXPORT_COLUMNS, SHEET_KEY
from caderneta.sources.tables import RAW_TABLES, TAB_COLUMNS
from caderneta.sources.warehouse import Warehouse
from caderneta.streaming.runner import StreamRunner

LOG_TABLE = "live_export_log"
CURRENT_TABLE = "live_current_exports"
ALERTS_TABLE = "live_export_alerts"

# Records from tabs with no known schema are stored as raw text in a separate table.
_OTHER_TABS = "other"
ROW_TABLES = {
    **{tab: f"live_{table}" for tab, table in RAW_TABLES.items()},
    _OTHER_TABS: "live_other_records",
}


def ingest_exports(runner: StreamRunner, exports: DataFrame) -> DataFrame:
    """Ingest a stream of exports, and return each sheet's counts of exports, alerts and stored rows."""
    warehouse = runner.warehouse
    runner.run(
        LOG_TABLE,
        exports,
        lambda batch_df, batch_id: _ingest_batch(warehouse, batch_df, batch_id),
    )

    is_usable = F.isnull("flaw")
    log_by_sheet = warehouse.read(LOG_TABLE).groupBy(*SHEET_KEY)
    stats = log_by_sheet.agg(
        F.count("*").alias("exports_seen"),
        F.count_if(~is_usable).alias("errors"),
        F.count_if(F.col("verdict") == "empty").alias("warnings"),
        F.max(F.when(is_usable, sheet_exports.export_order()))["export_id"].alias(
            "current_export_id"
        ),
    )
    stored_rows = union_all(
        *(warehouse.read(table).select(*SHEET_KEY) for table in ROW_TABLES.values())
    )
    row_count = F.when(F.isnotnull("current_export_id"), F.zeroifnull("count")).alias(
        "current_rows"
    )
    return stats.join(
        stored_rows.groupBy(*SHEET_KEY).count(), list(SHEET_KEY), "left"
    ).select(*stats.columns, row_count)


def _ingest_batch(warehouse: Warehouse, exports: DataFrame, batch_id: str) -> None:
    """Validate a micro-batch and upsert the latest usable export for each sheet.

    The logs are append-only. Incoming exports are compared only with each sheet's current export.
    """
    current = warehouse.table(CURRENT_TABLE, keys=SHEET_KEY)
    validated = materialize(sheet_exports.validate_exports(exports))
    log_entries = validated.select(
        *EXPORT_COLUMNS, "flaw", "verdict", "kept_rows", "rejected_rows"
    )
    new_alerts = alerts.with_timestamp(
        build_validation_alerts(validated, F.col("export_id"))
    )
    candidates = validated.filter(F.isnull("flaw")).select(*EXPORT_COLUMNS)
    if current.exists():
        candidates = candidates.unionByName(
            current.read(among=validated.select(*SHEET_KEY).distinct())
        )
    selected_exports = validated.join(
        sheet_exports.get_latest_export_ids(candidates), "export_id", "left_semi"
    )
    latest_exports, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(selected_exports.select(*exports.columns)),
        lambda: warehouse.table(LOG_TABLE).append(log_entries, batch_id),
        lambda: warehouse.table(ALERTS_TABLE).append(new_alerts, batch_id),
    )
    current.upsert(latest_exports.select(*EXPORT_COLUMNS), batch_id)

    def replace_rows(tab: str) -> None:
        if tab == _OTHER_TABS:
            tab_exports = latest_exports.filter(~F.col("aba").isin(*TAB_COLUMNS))
            rows = sheet_exports.parse_valid_records(tab_exports).select(
                *EXPORT_COLUMNS, "record_text"
            )
        else:
            tab_exports = sheet_exports.filter_by_tab(latest_exports, tab)
            rows = sheet_exports.kept_rows(tab_exports, TAB_COLUMNS[tab])
        warehouse.table(ROW_TABLES[tab], keys=SHEET_KEY).upsert(
            rows, batch_id, deleted=tab_exports.select(*SHEET_KEY)
        )

    run_for_each(warehouse.spark, replace_rows, ROW_TABLES)
