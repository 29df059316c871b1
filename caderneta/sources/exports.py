"""Sheet exports: each row of ``sheet_exports`` holds one full CSV download.

Each export is parsed in the task that reads it. Selecting the latest export uses only IDs and
timestamps, which keeps the CSV text out of aggregations.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions import csv_text
from caderneta.operators.frames import select_with_barrier
from caderneta.sources.tables import REQUIRED_COLUMNS, read_table

EXPORT_COLUMNS = ("export_id", "empresa_id", "aba", "baixado_em")

# A sheet is identified by business and tab.
SHEET_KEY = ("empresa_id", "aba")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sheet_exports`` table from ``data_dir``."""
    return read_table(spark, data_dir, "sheet_exports")


def filter_by_tab(exports: DataFrame, tab: str) -> DataFrame:
    """Filter exports to the given tab."""
    return exports.filter(F.col("aba") == tab)


def export_order() -> Column:
    """Return the sort key for a sheet's exports: download time, then export ID."""
    return F.struct("baixado_em", "export_id")


def get_latest_export_ids(exports: DataFrame) -> DataFrame:
    """Return the ``export_id`` of each sheet's latest export, whether or not it is usable."""
    return (
        exports.groupBy(*SHEET_KEY)
        .agg(F.max(export_order()).alias("latest"))
        .select("latest.export_id")
    )


def latest(exports: DataFrame) -> DataFrame:
    """Return the latest export for each sheet."""
    return exports.join(get_latest_export_ids(exports), "export_id", "left_semi")


def with_header(exports: DataFrame) -> DataFrame:
    """Add ``header`` (the lowercase column names) and ``flaw`` ('no_header', 'html' or null)."""
    with_header_record = exports.withColumn(
        "header_record", csv_text.header_record("conteudo")
    )
    return select_with_barrier(
        with_header_record, *_header_columns(), keep=exports.columns
    )


@cache
def _header_columns() -> tuple[Column, Column]:
    record = F.col("header_record")
    return csv_text.column_names(record).alias("header"), csv_text.header_error(
        record
    ).alias("flaw")


def usable(exports: DataFrame) -> DataFrame:
    """Return the exports with a valid CSV header, including the columns added by ``with_header``."""
    return with_header(exports).filter(F.isnull("flaw"))


def required_columns() -> Column:
    """Return the column names the models require for an export's tab, or null for an unknown tab."""
    return F.coalesce(
        *(
            F.when(F.col("aba") == tab, F.lit(list(names)))
            for tab, names in REQUIRED_COLUMNS.items()
        )
    )


def missing_columns() -> Column:
    """Return the required columns missing from an export's ``header``."""
    return F.array_except(required_columns(), "header")


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add a validation status (``verdict``) and counts of kept, short and rejected records to each export.

    A record with more fields than the header is rejected; one with fewer is kept and padded.
    The status is 'no_header' or 'html' for an unusable download, otherwise 'empty' or 'ok'.
    """
    is_usable = F.isnull("flaw")
    expected_count = F.col("header_fields")
    field_counts = F.transform(
        csv_text.split_data_records("conteudo"),
        lambda record: F.size(csv_text.fields(record)),
    )
    with_headers = with_header(exports).withColumn(
        "header_fields", F.when(is_usable, F.size("header")).cast("long")
    )
    predicates = {
        "kept_rows": lambda field_count: field_count <= expected_count,
        "short_rows": lambda field_count: field_count < expected_count,
        "rejected_rows": lambda field_count: field_count > expected_count,
    }
    with_counts = select_with_barrier(
        with_headers.withColumn("widths", F.when(is_usable, field_counts)),
        *(
            F.array_size(F.filter("widths", predicate)).cast("long").alias(name)
            for name, predicate in predicates.items()
        ),
        keep=with_headers.columns,
    )
    return with_counts.withColumn(
        "verdict",
        F.coalesce("flaw", F.when(F.col("kept_rows") == 0, "empty").otherwise("ok")),
    )


def parse_valid_records(exports: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse usable exports into ``record_text`` and ``fields``, dropping records with too many fields."""
    return _parse_records(exports, *extra_columns).filter(
        F.size("fields") <= F.col("expected_fields")
    )


def kept_rows(
    exports: DataFrame, columns: Sequence[str] | Mapping[str, Column]
) -> DataFrame:
    """Parse the valid records of usable exports into string ``columns``, matched by header name.

    Columns missing from the header, fields missing from short records and missing-value tokens
    all become null. Every row includes the export's own columns, except the CSV text. If header
    names vary between exports, pass ``columns`` as a mapping from output column to header name.
    """
    header_names = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    field_indexes = [
        csv_text.column_index(name, "header").alias(column)
        for column, name in header_names.items()
    ]
    raw_values, values = zip(*map(_cell_expressions, columns))
    metadata = [name for name in exports.columns if name != "conteudo"]
    return (
        parse_valid_records(exports, *field_indexes)
        .select(*metadata, *raw_values)
        .select(*metadata, *values)
    )


@cache
def _cell_expressions(name: str) -> tuple[Column, Column]:
    """Build two expressions: one extracts and unquotes a field by index, the next nulls missing values."""
    column = F.col(name)
    return csv_text.unquote_field(F.get("fields", column)).alias(
        name
    ), csv_text.null_if_missing(column).alias(name)


def rejected_records(exports: DataFrame) -> DataFrame:
    """Return the records of usable exports that have too many fields, with their raw text."""
    field_count = F.size("fields").cast("long")
    return (
        _parse_records(exports)
        .filter(field_count > F.col("expected_fields"))
        .select(
            "export_id",
            *SHEET_KEY,
            "expected_fields",
            field_count.alias("found_fields"),
            "record_text",
        )
    )


def _parse_records(exports: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per data record with its ``fields``. ``extra_columns`` are evaluated before the explode."""
    records = (
        usable(exports)
        .select(
            *exports.columns,
            F.size("header").cast("long").alias("expected_fields"),
            *extra_columns,
        )
        .withColumn("record_text", F.explode(csv_text.split_data_records("conteudo")))
        .drop("conteudo")
    )
    return select_with_barrier(
        records,
        csv_text.fields(F.col("record_text")).alias("fields"),
        keep=records.columns,
    )
