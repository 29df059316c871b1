"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caderneta import definitions
from caderneta.sources.tables import SCHEMAS, TAB_COLUMNS
from caderneta.storage import Folder

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Maps DuckDB type names to Spark's where they differ. Integer sums are hugeint in DuckDB but bigint in Spark.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def _build_arrow_table(schema: pa.Schema, records: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in records], schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _build_arrow_table(to_arrow_schema(spark_schema), records), spark_schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each input table. Omitted tables get a file with no rows."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _build_arrow_table(schema, tables.get(name, ())),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def write_csv_folders(root: Path, **files: Sequence[str]) -> dict[str, str]:
    """Write the given CSV contents to one folder per tab. Omitted tabs get a header-only file."""
    for tab, columns in TAB_COLUMNS.items():
        (root / tab).mkdir(parents=True, exist_ok=True)
        for index, text in enumerate(files.get(tab, [",".join(columns)])):
            (root / tab / f"export {index}.csv").write_bytes(text.encode())
    return {tab: str(root / tab) for tab in TAB_COLUMNS}


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in floats_last]

    return sorted(records, key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(statement)


def run_sql_definition(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_sql(definitions.load_statement(name), data_dir)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            a == b or (isinstance(a, float) and b and isclose(a, b)) for a, b in pairs
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    expected = run_sql_definition(name, data_dir)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    assert result_df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, duckdb_types)
    ]
    assert_same_rows(rows(result_df), expected.fetchall())


def submit_selected_checks(
    request, check: Callable[..., None], *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Planning dominates the runtime of small queries, so running them concurrently speeds up the suite.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in dependent_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass ``except Exception`` handlers."""


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Simulate a crash after the table's data files are written but before they are committed."""
    original_create_text = Folder.create_text

    def crash_or_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise SimulatedCrash("stopped on purpose")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", crash_or_create_text), pytest.raises(
        BaseException, match="stopped on purpose"
    ):
        yield
