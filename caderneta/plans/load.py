"""Load job: ingest exports into the four raw tables, with all columns as strings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.business import BUSINESS
from caderneta.ingest import sheets
from caderneta.operators.frames import combine_by_key, union_all
from caderneta.operators.lineage import materialize_measured, scratch_scope
from caderneta.report import history
from caderneta.session import run_for_each, run_concurrently
from caderneta.sources.csv_folders import (
    CsvFolder,
    InvalidExportError,
    fingerprint,
    open_folder,
)
from caderneta.sources.exports import SHEET_KEY, filter_by_tab
from caderneta.sources.tables import RAW_TABLES, REQUIRED_COLUMNS, TAB_COLUMNS
from caderneta.sources.warehouse import Warehouse

STATUS_TABLE = "load_status"
REJECTED_TABLE = "rejected_records"


def load_csv_folders(
    warehouse: Warehouse, folders: Mapping[str, str], require_columns: bool = False
) -> None:
    """Overwrite the raw tables of one business from a CSV folder per tab.

    All files are validated before any table is written. Records with too many fields go to
    ``rejected_<tab>``, with a warning. Empty inputs and inputs missing required columns are also
    loaded with a warning. If ``require_columns`` is set, missing columns raise an error instead.
    """
    spark = warehouse.spark
    with alerts.on_failure(warehouse, "load"), scratch_scope(spark, compact=True):
        history.create_if_missing(warehouse)
        batch = fingerprint(spark, [folders[tab] for tab in TAB_COLUMNS])
        pending_tabs = [
            tab
            for tab in TAB_COLUMNS
            if not warehouse.table(_rejected_table_name(tab)).is_from(batch)
        ]
        csv_folders = run_for_each(
            spark,
            lambda tab: open_folder(spark, folders[tab], TAB_COLUMNS[tab]),
            pending_tabs,
        )
        for tab, folder in csv_folders.items():
            if missing_columns := [
                name for name in folder.absent_columns if name in REQUIRED_COLUMNS[tab]
            ]:
                message = f"files in {folders[tab]} lack the columns {', '.join(missing_columns)}"
                if require_columns:
                    raise InvalidExportError(message)
                alerts.save_alert(
                    warehouse, "load", alerts.INCOMPLETE, message, batch, tab
                )
        _replace_from_folders(warehouse, csv_folders, batch)


def _replace_from_folders(
    warehouse: Warehouse, csv_folders: Mapping[str, CsvFolder], batch: str
) -> None:
    """Overwrite each tab's tables. The rejected table is written last to mark the load and its warnings as complete."""

    def write_raw_table(tab: str) -> tuple[int, DataFrame, int]:
        observation = Observation()
        valid_rows = (
            csv_folders[tab]
            .kept_rows()
            .observe(observation, F.count("*").alias("rows"))
        )
        warehouse.table(RAW_TABLES[tab]).replace(valid_rows, batch)
        return observation.get["rows"], *materialize_measured(
            csv_folders[tab].rejected_records(), F.count("*")
        )

    def write_rejected_table(tab: str) -> None:
        warehouse.table(_rejected_table_name(tab)).replace(load_results[tab][1], batch)

    load_results = run_for_each(warehouse.spark, write_raw_table, csv_folders)
    for tab, (valid_count, _, rejected_count) in load_results.items():
        if not valid_count:
            alerts.save_alert(
                warehouse,
                "load",
                alerts.EMPTY,
                f"{RAW_TABLES[tab]} is empty",
                batch,
                tab,
            )
        if rejected_count:
            message = f"records with too many fields were skipped: {rejected_count}, see {_rejected_table_name(tab)}"
            alerts.save_alert(
                warehouse, "load", alerts.SKIPPED_RECORDS, message, batch, tab
            )
    run_for_each(warehouse.spark, write_rejected_table, csv_folders)


def _rejected_table_name(tab: str) -> str:
    return f"rejected_{tab}"


def summarize_loaded_columns(warehouse: Warehouse) -> DataFrame:
    """Return row, rejected record, null and character counts per table and column written by ``load_csv_folders``."""
    summaries = []
    for tab, columns in TAB_COLUMNS.items():
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.isnull(name)).alias("null_count"),
                F.zeroifnull(F.sum(F.length(name))).alias("char_count"),
            )
            for name in columns
        ]
        loaded_stats = warehouse.read(RAW_TABLES[tab]).agg(
            F.count("*").alias("row_count"), F.array(*column_stats).alias("each")
        )
        rejected_stats = warehouse.read(_rejected_table_name(tab)).agg(
            F.count("*").alias("rejected_rows")
        )
        summaries += [
            df.withColumn("table_name", F.lit(RAW_TABLES[tab]))
            for df in (loaded_stats, rejected_stats)
        ]
    column_summary = combine_by_key(summaries, ["table_name"]).select(
        "*", F.inline("each")
    )
    return column_summary.select(
        "table_name",
        "column_name",
        "row_count",
        "rejected_rows",
        "null_count",
        "char_count",
    )


def load_sheets(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Load the latest exports of multiple businesses and return the status of each business and tab.

    Loading stops at a business's first invalid export, leaving its rows for that tab and later tabs unchanged.
    """
    spark = warehouse.spark
    status_table = warehouse.table(STATUS_TABLE)
    with alerts.on_failure(warehouse, "load"), scratch_scope(spark):
        history.create_if_missing(warehouse, per_business=True)
        latest_sheets = sheets.validate_latest_sheets(exports)
        batch = latest_sheets.fingerprint
        if status_table.is_from(batch):
            return status_table.read()

        def write_raw_table(tab: str) -> None:
            businesses = filter_by_tab(latest_sheets.accepted(), tab).select(BUSINESS)
            warehouse.table(RAW_TABLES[tab]).replace_groups(
                latest_sheets.rows(tab), businesses, batch
            )

        run_concurrently(
            spark,
            lambda: run_for_each(spark, write_raw_table, TAB_COLUMNS),
            lambda: warehouse.table(REJECTED_TABLE).replace(
                latest_sheets.rejected_records(), batch
            ),
            lambda: alerts.save_alerts(
                warehouse, sheets.load_alerts(latest_sheets.tabs), batch
            ),
        )
        return status_table.replace(latest_sheets.tabs, batch)


def summarize_loaded_sheets(warehouse: Warehouse) -> DataFrame:
    """Return each tab's ``load_sheets`` status, with the raw table row count for accepted tabs."""
    raw_row_keys = [
        warehouse.read(table).select(BUSINESS, F.lit(tab).alias("aba"))
        for tab, table in RAW_TABLES.items()
    ]
    status_with_counts = warehouse.read(STATUS_TABLE).join(
        union_all(*raw_row_keys).groupBy(*SHEET_KEY).count(), list(SHEET_KEY), "left"
    )
    row_count = F.when(sheets.is_accepted(), F.zeroifnull("count")).alias("row_count")
    return status_with_counts.select(*SHEET_KEY, "export_id", "status", row_count)
