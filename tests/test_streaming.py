"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from caderneta.cli import query_functions
from caderneta.sources.warehouse import Warehouse
from caderneta.storage import Folder
from caderneta.streaming import exports, queries
from tests import made_up
from tests.support import (
    assert_matches_sql_definition,
    rows,
    submit_selected_checks,
    write_tables,
)
from tests.test_exports import assert_matches_reference

STREAMING_QUERIES = {
    name: function
    for name, function in query_functions().items()
    if function.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def stream_checks(request, spark, shuffling_spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    failing_warehouse_dirs = set()
    original_create_text = Folder.create_text

    def create_text_and_inject_failure(folder: Folder, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        if folder.path.rpartition("/")[0] in failing_warehouse_dirs:
            raise RuntimeError("stopped on purpose")

    def check_stream(joins: str, name: str) -> None:
        """Stream randomly ordered rows in three batches, failing the second after a write but before its checkpoint."""
        session = spark if joins == "broadcasting" else shuffling_spark
        folder = root / joins / name
        warehouse = Warehouse(session, str(folder / "warehouse"))
        tables = made_up.generate_edge_case_tables()
        streaming_tables = [
            "raw_vendas",
            "sheet_exports",
            *(["raw_clientes"] if name == "stream_signup_conversion" else []),
        ]
        streaming_rows = {
            table: Random(joins).sample(tables[table], len(tables.pop(table)))
            for table in streaming_tables
        }
        data_dir = write_tables(folder, **tables)
        for batch_index in range(3):
            write_tables(
                folder,
                **{
                    table: data[batch_index::3]
                    for table, data in streaming_rows.items()
                },
            )
            if batch_index == 1:
                failing_warehouse_dirs.add(warehouse.root)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    STREAMING_QUERIES[name](
                        session, data_dir, warehouse_dir=warehouse.root
                    )
                failing_warehouse_dirs.remove(warehouse.root)
            else:
                result_df = STREAMING_QUERIES[name](
                    session, data_dir, warehouse_dir=warehouse.root
                )

        if name == "stream_export_ingest":
            assert_matches_reference(result_df, name, data_dir)
            assert warehouse.read(exports.ALERTS_TABLE).count() == sum(
                map(sum, rows(result_df, "errors", "warnings"))
            )
        else:
            assert_matches_sql_definition(result_df, name, data_dir)

    with patch.object(Folder, "create_text", create_text_and_inject_failure), patch(
        "caderneta.sources.warehouse.COMPACT_AFTER", 2
    ):
        yield from submit_selected_checks(request, check_stream, "joins", "name")


@pytest.mark.parametrize("name", STREAMING_QUERIES)
@pytest.mark.parametrize("joins", ["broadcasting", "shuffling"])
def test_stream_resumes_and_ignores_arrival_order(stream_checks, joins, name):
    stream_checks[joins, name].result()


def test_late_sale_merges_two_visits_across_month_boundary(spark, tmp_path, warehouse):
    def ingest_batch(*minutes: int) -> list[tuple]:
        sales = [
            (made_up.written(midnight + timedelta(minutes=minute)), "Corte", "1")
            for minute in minutes
        ]
        visits_df = queries.stream_visits(
            spark, write_tables(tmp_path, raw_vendas=sales), warehouse.root
        )
        return rows(visits_df, "visit_start", "visit_end", "qtd")

    midnight = datetime(2026, 6, 1)
    assert len(ingest_batch(-40, -10, 50)) == 2
    assert len(ingest_batch()) == 2
    assert ingest_batch(20) == [
        (datetime(2026, 5, 31, 23, 20), datetime(2026, 6, 1, 0, 50), 4)
    ]


def test_late_sale_merges_into_visit_spanning_multiple_months(
    spark, tmp_path, warehouse
):
    start = datetime(2026, 1, 20)
    for minutes in (range(0, 100_000, 30), [7]):
        sales = [
            (made_up.written(start + timedelta(minutes=minute)), "Corte", "1")
            for minute in minutes
        ]
        visits_df = queries.stream_visits(
            spark, write_tables(tmp_path, raw_vendas=sales), warehouse.root
        )
    assert rows(visits_df, "visit_start", "visit_end", "qtd") == [
        (start, start + timedelta(minutes=99_990), 3335)
    ]


@pytest.mark.parametrize("name", ["stream_visits", "stream_signup_conversion"])
def test_late_data_does_not_scan_unaffected_later_partitions(
    spark, tmp_path, warehouse, name
):
    def ingest_batch(*months: int) -> DataFrame:
        times = [made_up.written(datetime(2026, month, 15)) for month in months]
        sales = [(time, "Corte", "1") for time in times]
        signups = [(time, "Ana", "1", *[None] * 4) for time in times]
        data_dir = write_tables(tmp_path, raw_vendas=sales, raw_clientes=signups)
        return STREAMING_QUERIES[name](spark, data_dir, warehouse_dir=warehouse.root)

    ingest_batch(1, 3, 5)
    march_backup = {
        file: file.read_bytes()
        for file in Path(warehouse.root).rglob("*=2026-03-01/*.parquet")
    }
    # Deliberately corrupt the March partition so that any batch reading it fails.
    for file in march_backup:
        file.write_bytes(b"damaged")
    ingest_batch(1, 5)
    for file, content in march_backup.items():
        file.write_bytes(content)
    assert march_backup
    assert_matches_sql_definition(ingest_batch(), name, str(tmp_path))


def test_replayed_sales_are_deduplicated(spark, tmp_path, warehouse):
    sales = made_up.sales(Random(9), 200)
    for batch in (sales, [], sales):
        data_dir = write_tables(tmp_path, raw_vendas=batch)
        assert_matches_sql_definition(
            queries.stream_dedup_sales(spark, data_dir, warehouse.root),
            "stream_dedup_sales",
            data_dir,
        )
