"""Validate each business's latest exports to determine which can be loaded and which businesses are reportable."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.business import BUSINESS
from caderneta.functions.parsing import try_time
from caderneta.functions.text import fill_template, concat_ordered
from caderneta.models.books import Books
from caderneta.operators.frames import combine_by_key, union_all
from caderneta.operators.lineage import materialize, materialize_measured
from caderneta.session import run_for_each
from caderneta.sources import exports as sheet_exports
from caderneta.sources.tables import RAW_TABLES, TAB_COLUMNS

# Status of a business with no errors blocking its report.
REPORTED = "reported"


@dataclass(frozen=True)
class LatestSheets:
    """The latest export of every sheet, with its validation result.

    ``tabs`` has one row per business and tab, with a ``status``: 'loaded', 'empty', 'failed' or,
    after a failed tab, 'skipped'. Its ``source`` column lists the IDs of that business's latest exports.
    ``fingerprint`` changes whenever the set of latest exports changes for any business.
    """

    documents: DataFrame
    tabs: DataFrame
    fingerprint: str

    def accepted(self) -> DataFrame:
        """Return the rows of ``tabs`` whose export is accepted for loading, including empty exports."""
        return self.tabs.filter(is_accepted())

    def rows(self, tab: str) -> DataFrame:
        """Return a tab's raw rows for all businesses whose export of it was accepted."""
        documents = sheet_exports.filter_by_tab(
            self._documents_of(self.accepted()), tab
        )
        return sheet_exports.kept_rows(documents, TAB_COLUMNS[tab]).select(
            BUSINESS, *TAB_COLUMNS[tab]
        )

    def rejected_records(self) -> DataFrame:
        """Return the records in accepted exports that were rejected for having too many fields."""
        return sheet_exports.rejected_records(
            self._documents_of(self.accepted().filter(F.col("rejected_rows") > 0))
        )

    def books(self) -> Books:
        """Build ``Books`` for the reportable businesses without publishing any tables."""
        rows_by_tab = run_for_each(
            self.tabs.sparkSession, lambda tab: materialize(self.rows(tab)), RAW_TABLES
        )
        tables = {RAW_TABLES[tab]: table for tab, table in rows_by_tab.items()}
        return Books(
            tables.get,
            select_reportable_businesses(
                business_outcomes(self.tabs, tables["raw_vendas"])
            ),
        )

    def faults(self) -> DataFrame:
        """Return one alert per issue in the latest exports, including issues an earlier job failure would mask."""
        usable = self.tabs.filter(F.col("verdict").isin("ok", "empty"))
        missing_columns = usable.withColumn(
            "missing", F.explode(F.transform("missing", lambda name: F.array(name)))
        )
        sales = sheet_exports.filter_by_tab(
            self.documents.select(*sheet_exports.EXPORT_COLUMNS, "conteudo"), "vendas"
        )
        invalid_timestamps = _summarize_invalid_timestamps(
            sheet_exports.kept_rows(sales, ["data_hora"])
        ).withColumn("aba", F.lit("vendas"))
        message = F.coalesce(_missing_columns_message(), "bad_times")
        build_alerts = alerts.build_alerts_from_rows(
            union_all(missing_columns, invalid_timestamps),
            "build",
            F.lit(alerts.FAILED),
            message,
            message,
        )
        return union_all(_tab_alerts(self.tabs), build_alerts).drop("alert_id")

    def _documents_of(self, tabs: DataFrame) -> DataFrame:
        documents = self.documents.select(*sheet_exports.EXPORT_COLUMNS, "conteudo")
        return documents.join(tabs.select("export_id"), "export_id", "left_semi")


def validate_latest_sheets(exports: DataFrame) -> LatestSheets:
    """Select and validate the latest exports, with no fallback to an older export if the latest is invalid."""
    validated = sheet_exports.validate_exports(
        sheet_exports.latest(exports)
    ).withColumn("missing", sheet_exports.missing_columns())
    documents, export_ids_hash = materialize_measured(
        validated, F.bit_xor(F.xxhash64("export_id"))
    )
    return LatestSheets(
        documents, materialize(_tab_status(documents)), f"exports/{export_ids_hash}"
    )


def _tab_status(documents: DataFrame) -> DataFrame:
    expected_tabs = F.posexplode(F.lit(list(TAB_COLUMNS))).alias("turn", "aba")
    verdicts = documents.select(
        *sheet_exports.SHEET_KEY, "export_id", "verdict", "rejected_rows", "missing"
    )
    verdict = F.col("verdict")
    is_failed = verdict.isNull() | ~verdict.isin("ok", "empty")
    preceding_tabs_window = (
        Window.partitionBy(BUSINESS)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(F.bool_or(is_failed).over(preceding_tabs_window), "skipped")
        .when(is_failed, "failed")
        .when(verdict == "empty", "empty")
        .otherwise("loaded")
    )
    tabs = documents.select(BUSINESS).distinct().select(BUSINESS, expected_tabs)
    export_ids = F.sort_array(
        F.collect_list("export_id").over(Window.partitionBy(BUSINESS))
    )
    source = F.array_join(export_ids.cast("array<string>"), ",")
    return tabs.join(verdicts, list(sheet_exports.SHEET_KEY), "left").withColumns(
        {"status": status, "source": source}
    )


def is_accepted() -> Column:
    """Check whether a tab's ``status`` allows its export to overwrite previously loaded data."""
    return F.col("status").isin("loaded", "empty")


def build_validation_alerts(validated: DataFrame, dedup_key: Column) -> DataFrame:
    """Build an error for each tab with a missing or unusable export, and a warning for each empty one."""
    verdict = F.col("verdict")
    reason = (
        F.when(verdict.isNull(), "não foi exportada")
        .when(
            verdict == "html",
            "veio como página HTML; confira o link e o compartilhamento",
        )
        .when(verdict == "no_header", "veio sem cabeçalho")
        .when(verdict == "empty", "está sem linhas")
    )
    event = F.when(verdict == "empty", alerts.EMPTY).otherwise(alerts.FAILED)
    return alerts.build_alerts_from_rows(
        validated,
        "load",
        event,
        fill_template("A aba {} {}.", "aba", reason),
        dedup_key,
    )


def load_alerts(tabs: DataFrame) -> DataFrame:
    """Build an error for each failed tab, and a warning for each loaded tab that is empty or has rejected records."""
    return _tab_alerts(tabs.filter(F.col("status") != "skipped"))


def _tab_alerts(tabs: DataFrame) -> DataFrame:
    message = fill_template(
        "Linhas da aba {} ignoradas por terem campos demais: {}.",
        "aba",
        F.nullifzero("rejected_rows"),
    )
    rejection_alerts = alerts.build_alerts_from_rows(
        tabs, "load", F.lit(alerts.SKIPPED_RECORDS), message, F.col("source")
    )
    return build_validation_alerts(tabs, F.col("source")).union(rejection_alerts)


def _missing_columns_message() -> Column:
    return F.when(
        F.array_size("missing") > 0,
        fill_template("Na aba {} falta: {}.", "aba", F.array_join("missing", ", ")),
    )


def _summarize_invalid_timestamps(raw_vendas: DataFrame) -> DataFrame:
    invalid_sales = raw_vendas.filter(
        F.isnotnull("data_hora") & try_time("data_hora").isNull()
    )
    message = fill_template(
        "Vendas com data_hora ilegível: {}, por exemplo '{}'.",
        F.count("*"),
        F.min("data_hora"),
    )
    return invalid_sales.groupBy(BUSINESS).agg(message.alias("bad_times"))


def business_outcomes(tabs: DataFrame, raw_vendas: DataFrame) -> DataFrame:
    """Return each business's daily ``status``, any ``problem`` that would fail its model build, and its ``source``.

    Identifying failing businesses up front allows all the others to be built in a single job.
    """
    load_results = tabs.groupBy(BUSINESS, "source").agg(
        F.bool_or(F.col("status") == "failed").alias("load_failed"),
        concat_ordered(_missing_columns_message(), "turn", " ").alias("lacks"),
    )
    build_error = F.when(
        ~F.col("load_failed"), F.coalesce(F.nullif("lacks", F.lit("")), "bad_times")
    )
    status = (
        F.when(F.col("load_failed"), "ingest_failed")
        .when(build_error.isNotNull(), "build_failed")
        .otherwise(REPORTED)
    )
    outcomes = combine_by_key(
        [load_results, _summarize_invalid_timestamps(raw_vendas)], [BUSINESS]
    ).filter(F.isnotnull("load_failed"))
    return materialize(
        outcomes.select(
            BUSINESS, status.alias("status"), build_error.alias("problem"), "source"
        )
    )


def model_build_alerts(outcomes: DataFrame, report_date: date) -> DataFrame:
    """Return an error alert for each business whose models cannot be built for ``report_date``."""
    dedup_key = F.concat(F.lit(f"{report_date}/"), "source")
    return alerts.build_alerts_from_rows(
        outcomes, "build", F.lit(alerts.FAILED), F.col("problem"), dedup_key
    )


def select_reportable_businesses(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Select the ID and any additional ``columns`` for businesses with no errors blocking their report."""
    return outcomes.filter(F.col("status") == REPORTED).select(BUSINESS, *columns)
