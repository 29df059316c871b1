"""Tests that writes to warehouse tables are atomic."""

from datetime import date
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from caderneta.sources import warehouse as warehouse_module
from caderneta.sources.warehouse import MissingTableError, Warehouse
from caderneta.storage import Folder
from tests.support import (
    assert_same_rows,
    create_dataframe,
    rows,
    stopped_before_publishing,
)

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))


@pytest.fixture
def pairs(spark):
    return lambda *data: create_dataframe(spark, "key int, value string", data)


def test_reading_an_unpublished_table_fails(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("nothing")


def test_interrupted_or_failed_replace_preserves_existing_rows(warehouse, pairs):
    table = warehouse.table("t")
    original_df = table.replace(pairs((1, "old")))
    with stopped_before_publishing("t"):
        table.replace(pairs((2, "stopped")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            original_df.selectExpr(
                "key", "CAST(raise_error('broken') AS STRING) AS value"
            )
        )
    assert rows(table.read()) == [(1, "old")]

    assert rows(table.replace(pairs((3, "new")))) == [(3, "new")]
    assert rows(original_df) == [(1, "old")]
    assert (
        all(Path(folder).is_dir() for folder in table.unused_folders())
        and len(table.unused_folders()) >= 2
    )


def test_append_is_idempotent_per_batch_id(warehouse, pairs):
    table = warehouse.table("t")
    for batch_id in ("a", "b", "a", None, None):
        table.append(pairs((1, batch_id)), batch_id)
    assert rows(table.read()) == [(1, "a"), (1, "b"), (1, None), (1, None)]


def test_commit_overhead_stays_bounded_as_batches_accumulate(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 4)
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *_: pytest.fail("a commit must not list the table's folder"),
    )
    table = warehouse.table("t")
    for batch_id in [*range(24), 0, 23]:
        table.append(pairs((batch_id, "")), str(batch_id))
        assert len(table.manifest().folders) <= 4
    assert rows(table.read(), "key") == list(zip(range(24)))
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root).rglob("*.parquet")
    )
    assert rows_written <= 4 * 24


def test_replace_groups_preserves_other_groups(warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs((1, "old"), (2, "old"), (3, "old")))
    group_keys_df = pairs((1, ""), (2, "")).select("key")
    assert rows(table.replace_groups(pairs((1, "new")), group_keys_df)) == [
        (1, "new"),
        (3, "old"),
    ]


def test_upserts_replace_and_delete_keys_across_a_compaction(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 2)
    table = warehouse.table("t", keys=["key"])
    table.upsert(pairs((1, "a"), (2, "a"), (3, "a"), (None, "a")), "first")
    table.upsert(
        pairs((1, "b"), (1, "c"), (None, "b")),
        "second",
        deleted=pairs((1, ""), (2, "")).select("key"),
    )
    assert rows(warehouse.read("t")) == [(1, "b"), (1, "c"), (3, "a"), (None, "b")]

    table.upsert(pairs((2, "back")), "third")
    assert len(table.manifest().writes) == 1
    table.upsert(pairs((1, "d")), "fourth")
    table.upsert(pairs((3, "repeated")), "first")
    assert rows(warehouse.read("t")) == [(1, "d"), (2, "back"), (3, "a"), (None, "b")]


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    def create_monthly_df(*data):
        return create_dataframe(spark, "value int, month date", data)

    table = warehouse.table("t", partition_by="month")
    original_files = set(
        table.replace(
            create_monthly_df((1, APRIL), (1, MAY), (1, JUNE), (1, None))
        ).inputFiles()
    )
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(
            create_monthly_df((2, APRIL)), lambda month: month == MAY
        )
    table.replace_partitions(
        create_monthly_df((2, MAY)), lambda month: month in (MAY, JUNE)
    )
    assert rows(table.read()) == [(1, APRIL), (1, None), (2, MAY)]
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_partitioned_write_distributes_large_input_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    single_partition_df = session.range(0, 100_000, numPartitions=1).selectExpr(
        "id", "DATE '2026-05-01' AS month", "map(1, 2) m"
    )
    published_df = (
        Warehouse(session).table("t", partition_by="month").replace(single_partition_df)
    )
    assert rows(published_df, "id", "month") == [
        (row_id, MAY) for row_id in range(100_000)
    ]
    assert (
        max(pq.read_metadata(file).num_rows for file in published_df.inputFiles())
        < 30_000
    )


def test_only_partitions_with_many_writes_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 2)
    table = warehouse.table("t", keys=["month"], partition_by="month")
    for value, months in enumerate([(APRIL, MAY, None), (MAY, None), (MAY, None)]):
        table.upsert(
            create_dataframe(
                spark, "value int, month date", [(value, month) for month in months]
            )
        )
    assert rows(table.read()) == [(0, APRIL), (2, MAY), (2, None)]
    assert len(table.manifest().folders) == 3 and len(table.manifest().writes) == 2


def test_deleted_key_stays_deleted_when_other_partitions_are_compacted(
    spark, warehouse, monkeypatch
):
    def create_month_df(month: date):
        return create_dataframe(spark, "value int, month date", [(1, month)])

    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 2)
    table = warehouse.table("t", keys=["month"], partition_by="month")
    table.upsert(create_month_df(APRIL).union(create_month_df(MAY)))
    table.upsert(create_month_df(MAY), deleted=create_month_df(APRIL).select("month"))
    table.upsert(create_month_df(MAY))
    assert rows(table.read()) == [(1, MAY)]


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_random_upserts_and_replays_match_dict_model(
    spark, warehouse, monkeypatch, partition_by
):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 3)
    table = warehouse.table("t", keys=["key", "month"], partition_by=partition_by)
    rng = Random(1)
    keys, expected, seen_batch_ids = (
        list(product(range(3), [APRIL, MAY, JUNE, None])),
        {},
        set(),
    )
    for step in range(14):
        upserted_keys, deleted_keys, batch_id = (
            rng.sample(keys, rng.randrange(4)),
            rng.sample(keys, 2),
            rng.randrange(25),
        )
        updates_df = create_dataframe(
            spark,
            "key int, month date, step int",
            [(*key, step) for key in upserted_keys],
        )
        table.upsert(
            updates_df,
            str(batch_id),
            deleted=create_dataframe(spark, "key int, month date", deleted_keys),
        )
        if batch_id not in seen_batch_ids:
            seen_batch_ids.add(batch_id)
            expected = {
                key: value for key, value in expected.items() if key not in deleted_keys
            } | dict.fromkeys(upserted_keys, step)
        assert_same_rows(
            rows(table.read()), [(*key, value) for key, value in expected.items()]
        )


def test_sequential_ids_and_timestamps_compress_to_under_one_byte_per_row(
    spark, warehouse
):
    timestamp_expr = "CAST(timestamp_seconds(7 * id) AS TIMESTAMP_NTZ) AS time"
    sequential_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id", timestamp_expr
    )
    assert (
        warehouse.table("t").replace(sequential_df).intersect(sequential_df).count()
        == 100_000
    )
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 100_000
    )


def test_tables_can_be_queried_by_name_in_a_catalog_database(spark, tmp_path, pairs):
    table = Warehouse(spark, str(tmp_path), database="salon").table("t")
    table.replace(pairs((1, "old")))
    table.replace(pairs((2, "new")))
    table.append(pairs((3, "more")))
    assert rows(spark.table("salon.t")) == [(2, "new"), (3, "more")]

    Warehouse(spark, str(tmp_path), database="opened_later")
    assert spark.table("opened_later.t").count() == 2
