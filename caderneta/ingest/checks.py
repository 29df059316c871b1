"""Data quality checks to run on sheet exports before building the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.functions.parsing import try_time
from caderneta.functions.text import trim_unicode
from caderneta.sources import exports as sheet_exports
from caderneta.sources.tables import TAB_COLUMNS


def find_missing_columns(exports: DataFrame) -> DataFrame:
    """Return one row for each required column missing from a usable export's header."""
    missing = sheet_exports.usable(exports).select(
        "export_id",
        F.explode(sheet_exports.missing_columns()).alias("missing_column"),
        *sheet_exports.SHEET_KEY
    )
    latest = sheet_exports.get_latest_export_ids(exports).withColumn(
        "is_latest", F.lit(True)
    )
    return missing.join(latest, "export_id", "left").fillna(False, "is_latest")


def flag_invalid_sales(exports: DataFrame) -> DataFrame:
    """Flag rows in each business's latest sales export with the first failed check as ``reason``; null if valid."""
    columns = TAB_COLUMNS["vendas"]
    sales = sheet_exports.kept_rows(
        sheet_exports.latest(sheet_exports.filter_by_tab(exports, "vendas")), columns
    )
    reason = (
        F.when(F.isnull("data_hora"), "no_time")
        .when(try_time("data_hora").isNull(), "bad_time")
        .when(F.isnull("servico") | (trim_unicode("servico") == ""), "no_service")
        .when(F.isnull("telefone") | ~F.col("telefone").rlike(r"\d"), "no_phone")
    )
    return sales.select("empresa_id", "export_id", *columns, reason.alias("reason"))
