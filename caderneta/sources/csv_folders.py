"""Read folders of CSV files using the same record and cell parsing rules as sheet exports.

Spark's CSV reader scans each file once, regardless of size, and splits it into records. The raw
records are materialized to scratch storage because their text is needed to detect malformed quoting
and to report rejected records. Headers, valid rows and rejected records all come from that table.
Every file has its own header, so column order and spelling may differ between files. Records may
have any number of fields; the read is retried with adjusted reader settings if a record requires it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caderneta.functions import csv_text
from caderneta.operators.frames import select_with_barrier
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, materialize_measured

# The reader only exposes a record's raw text (as a corrupt record) if its field count differs from the schema's.
_DEFAULT_SCHEMA_WIDTH = 501

# The parser preallocates space for maxColumns fields. This is Spark's default.
_DEFAULT_MAX_COLUMNS = 20_480

_READER_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "written",
}


class InvalidExportError(ValueError):
    """Raised when an export is not in the expected CSV format."""


@dataclass(frozen=True)
class CsvFolder:
    """The data records of a folder, each with the field index of every column."""

    records: DataFrame
    columns: Sequence[str]
    absent_columns: Sequence[str]
    narrowest_header: int

    def kept_rows(self) -> DataFrame:
        """Parse records into string columns, skipping those with more fields than their header."""
        valid_records = self.records.filter(
            F.col("found_fields") <= F.col("expected_fields")
        )
        tokenized = select_with_barrier(
            valid_records,
            csv_text.fields(F.col("record_text")).alias("fields"),
            keep=self.columns,
        )
        unquoted = tokenized.select(
            *(
                csv_text.unquote_field(F.get("fields", F.col(name))).alias(name)
                for name in self.columns
            )
        )
        return unquoted.select(
            *(
                csv_text.null_if_missing(F.col(name)).alias(name)
                for name in self.columns
            )
        )

    def rejected_records(self) -> DataFrame:
        """Return the raw records with too many fields. Parquet statistics let Spark skip row groups without any."""
        field_count = F.col("found_fields")
        rejected = self.records.filter(
            (field_count > self.narrowest_header)
            & (field_count > F.col("expected_fields"))
        )
        return rejected.select("file", "expected_fields", field_count, "record_text")


def open_folder(spark: SparkSession, path: str, columns: Sequence[str]) -> CsvFolder:
    """Read and validate a folder of CSV files.

    Raises ``InvalidExportError`` if a file is an HTML page, if no file has a header, or if an
    unclosed quote would cause later records to be parsed as part of the same field.
    """
    records, first_unclosed = _materialize_records(spark, path)
    summary = F.struct(
        F.bool_or("is_html").alias("any_html"),
        F.min("expected_fields").alias("narrowest"),
        F.struct(*(F.min(name).alias(name) for name in columns)).alias("lowest_places"),
    )
    headers, summary = materialize_measured(_parse_headers(records, columns), summary)
    if summary.any_html:
        raise InvalidExportError(f"{path} holds an HTML page in place of CSV")
    if first_unclosed:
        file, _, prefix = first_unclosed
        raise InvalidExportError(
            f"{file} has an unclosed quote in the record that starts with {prefix!r}"
        )
    if summary.narrowest is None:
        raise InvalidExportError(f"{path} holds no file with a header")

    data_records = lookup_join(records, headers, ["file_key"], "inner").filter(
        F.col("position") != F.col("header_position")
    )
    return CsvFolder(
        data_records,
        columns,
        [name for name in columns if summary.lowest_places[name] < 0],
        summary.narrowest,
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file in ``paths`` is added, removed or modified. Reads metadata only."""
    files = _create_reader(spark).format("binaryFile").load(list(paths))
    count, checksum = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files/{checksum}"


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _materialize_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Row | None]:
    """Materialize all records. Also return the file, position and prefix of the first with an unclosed quote, if any."""
    unclosed = F.when(
        F.col("is_unclosed"),
        F.struct("file", "position", F.left("record_text", F.lit(80))),
    )
    metrics_expr = F.struct(
        F.min(unclosed).alias("unclosed"), F.bool_or("fills_schema").alias("lacks_text")
    )
    width = _DEFAULT_SCHEMA_WIDTH
    max_columns = _DEFAULT_MAX_COLUMNS
    while True:
        try:
            records, metrics = materialize_measured(
                _read_records(spark, path, width, max_columns), metrics_expr
            )
        except (Py4JJavaError, PySparkException) as error:
            if f"out of bounds for length {max_columns}" not in str(error):
                raise
            max_columns *= 8
            continue
        if not metrics.lacks_text:
            return records, metrics.unclosed
        width = _find_unused_width(records, width)


def _find_unused_width(records: DataFrame, current_width: int) -> int:
    """Return the smallest field count above ``current_width`` that no record has."""
    widths = records.select(
        F.greatest("found_fields", F.lit(current_width)).alias("width")
    )
    return (
        widths.select((F.col("width") + 1).alias("width"))
        .subtract(widths)
        .agg(F.min("width"))
        .first()[0]
    )


def _read_records(
    spark: SparkSession, path: str, width: int, max_columns: int
) -> DataFrame:
    """Read every non-blank record with its ``file``, field count and a ``position`` that increases within the file.

    A record with exactly ``width`` fields is flagged ``fills_schema`` and its raw text is unavailable.
    A record with more than ``max_columns`` fields fails the read.
    """
    names = [*(f"cell_{index}" for index in range(width)), "written"]
    schema = StructType([StructField(name, StringType()) for name in names])
    parsed = (
        _create_reader(spark)
        .schema(schema)
        .options(**_READER_OPTIONS, maxColumns=max_columns)
        .csv(path)
    )
    text = F.col("record_text")
    records = select_with_barrier(
        parsed,
        F.col("_metadata.file_path").alias("file"),
        F.coalesce(csv_text.strip_record(F.col("written")), "cell_0", F.lit(",")).alias(
            "record_text"
        ),
        F.isnull("written").alias("fills_schema"),
    ).filter(~csv_text.is_blank(text) | F.col("fills_schema"))
    return records.select(
        "file",
        F.xxhash64("file").alias("file_key"),
        F.monotonically_increasing_id().alias("position"),
        text,
        csv_text.field_count(text).alias("found_fields"),
        "fills_schema",
        csv_text.has_runaway_quote(text).alias("is_unclosed"),
    )


def _parse_headers(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header position, ``expected_fields`` and the field index of each column."""
    header_positions = materialize(
        records.groupBy("file_key")
        .agg(F.min("position").alias("position"))
        .drop("file_key")
    )
    header = F.col("record_text")
    return (
        records.join(header_positions, "position", "left_semi")
        .withColumn("names", csv_text.column_names(header))
        .select(
            "file_key",
            F.col("position").alias("header_position"),
            F.col("found_fields").alias("expected_fields"),
            (csv_text.header_error(header) == "html").alias("is_html"),
            *(csv_text.column_index(name, "names").alias(name) for name in columns),
        )
    )
