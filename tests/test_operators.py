"""Tests that the skew-resistant operators match their naive equivalents and distribute work across partitions."""

from collections import Counter
from datetime import date, datetime, timedelta
from functools import cache
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from caderneta.operators import baskets, lineage
from caderneta.operators.frames import fill_missing_periods, repeat_rows, union_all
from caderneta.operators.joins import lookup_join, lookup_totals, many_to_many_join
from caderneta.operators.ordering import (
    with_row_number,
    running_total,
    top_n_per_group,
    with_lag,
)
from caderneta.operators.similarity import fuzzy_match_names
from caderneta.operators.timelines import (
    find_events_within_gap,
    count_events_after,
    build_validity_periods,
)
from caderneta.session import run_concurrently
from tests.support import assert_same_rows, create_dataframe, get_physical_plan, rows

MIDNIGHT = datetime(2026, 3, 8)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_skewed_dataframe(spark, num_rows: int, value_col: str):
    """Create a DataFrame where 90% of rows have key 0 and the rest have null or unique keys."""
    row_id = F.col("id")
    key = F.when(row_id % 10 > 0, 0).when(row_id % 70 > 0, row_id)
    return spark.range(0, num_rows, numPartitions=12).select(
        key.alias("key"), row_id.alias(value_col)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    fact_df = create_skewed_dataframe(either_spark, 2000, "fact")
    dim_df = create_dataframe(
        either_spark,
        "key long, name string",
        [(0, "a"), (0, "b"), (10, "c"), (None, "d"), (5, "e")],
    )
    assert rows(lookup_join(fact_df, dim_df, ["key"], how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_without_broadcast(shuffling_spark):
    fact_df = create_skewed_dataframe(shuffling_spark, 6000, "fact")
    dim_df = shuffling_spark.range(100).toDF("key")
    assert largest_partition_share(fact_df.join(dim_df, "key")) > 0.9
    assert largest_partition_share(lookup_join(fact_df, dim_df, ["key"], "inner")) < 0.6


def test_lookup_totals_handles_null_keys_without_extra_shuffle(shuffling_spark):
    fact_df = shuffling_spark.range(600).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS key", "id AS fact"
    )
    totals_df = (
        shuffling_spark.range(900).groupBy((F.col("id") % 400).alias("key")).count()
    )
    joined_df = lookup_totals(fact_df, totals_df, ["key"])
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2
    assert rows(joined_df) == rows(fact_df.join(totals_df, "key", "left"))


def test_many_to_many_join_matches_plain_join_with_both_sides_skewed(shuffling_spark):
    left = create_skewed_dataframe(shuffling_spark, 150, "left")
    right = (
        create_skewed_dataframe(shuffling_spark, 120, "right")
        .withColumn("right", F.col("right") % 2)
        .coalesce(1)
    )
    assert rows(many_to_many_join(left, right, ["key"], per_piece=10)) == rows(
        left.join(right, "key", "left")
    )


def test_many_to_many_join_distributes_right_side_hot_key(shuffling_spark):
    left = shuffling_spark.range(30).toDF("key")
    right = create_skewed_dataframe(shuffling_spark, 6000, "right")
    assert (
        largest_partition_share(many_to_many_join(left, right, ["key"], per_piece=100))
        < 0.6
    )


def test_many_to_many_join_avoids_shuffle_when_left_side_is_small(spark):
    left = create_dataframe(spark, "key long", [(10,), (10,), (11,), (None,)])
    joined_df = many_to_many_join(
        left, create_skewed_dataframe(spark, 2_000_000, "right"), ["key"]
    )
    assert rows(joined_df) == [(10, 10), (10, 10), (11, None), (None, None)]
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_row_numbers_are_consecutive_with_nulls_last(shuffling_spark):
    rng = Random(2)
    data = [
        (rng.randrange(3), rng.choice([None, "a", "a", "a", "é", "z"]))
        for _ in range(200)
    ]
    df = create_dataframe(shuffling_spark, "shop int, name string", data)
    sorted_rows = sorted(data, key=lambda row: (row[0], row[1] is None, row[1]))
    expected = [
        (*row, n)
        for _, shop_rows in groupby(sorted_rows, lambda row: row[0])
        for n, row in enumerate(shop_rows, 1)
    ]
    assert_same_rows(
        rows(with_row_number(df, ["name"], "n", within=["shop"])), expected
    )


def test_with_row_number_distributes_identical_rows(shuffling_spark):
    duplicates_df = shuffling_spark.range(0, 6000, numPartitions=12).select(
        (F.col("id") * 0).alias("same")
    )
    numbered_df = with_row_number(duplicates_df, ["same"], "n")
    assert rows(numbered_df, "n") == [(n,) for n in range(1, 6001)]
    assert largest_partition_share(numbered_df) < 0.6


def test_running_total_accumulates_across_range_partitions(shuffling_spark):
    values = [Random(seed).randrange(-50, 100) for seed in range(120)]
    result_df = running_total(
        create_dataframe(shuffling_spark, "id int, value long", enumerate(values)),
        [F.desc("id")],
        "value",
    )
    expected = [
        (position, total, sum(values))
        for position, total in enumerate(accumulate(reversed(values)), 1)
    ]
    assert rows(result_df, "position", "running_total", "grand_total") == expected


def test_with_lag_respects_group_boundaries(shuffling_spark):
    df = create_dataframe(
        shuffling_spark,
        "shop int, id int",
        [(row_id % 2, row_id) for row_id in range(30)],
    )
    expected = [(row_id, row_id - 2 if row_id > 1 else None) for row_id in range(30)]
    assert (
        rows(with_lag(df, ["id"], "id", "before", ["shop"]), "id", "before") == expected
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        create_skewed_dataframe(spark, 1000, "value"),
        [F.desc("value")],
        2,
        within=["key"],
    )
    assert rows(top_df.filter("key = 0")) == [(0, 998, 2), (0, 999, 1)]
    assert "Partial" in get_physical_plan(top_df)


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    repeated_df = repeat_rows(
        create_dataframe(
            spark, "name string, n long", [("a", 0), ("b", 1), ("c", 1001)]
        ),
        "n",
        per_piece=10,
    )
    assert Counter(rows(repeated_df)) == {("b",): 1, ("c",): 1001}
    assert largest_partition_share(repeated_df) < 0.4


def test_missing_periods_are_filled_through_end_date(spark):
    totals_df = create_dataframe(
        spark,
        "month date, n long",
        [(date(2025, 12, 1), 5), (date(2026, 2, 1), 7), (date(2026, 4, 1), 9)],
    )
    expected = [
        (date(2025, 12, 1), 5),
        (date(2026, 1, 1), 0),
        (date(2026, 2, 1), 7),
        (date(2026, 3, 1), 0),
    ]
    assert (
        rows(fill_missing_periods(totals_df, "month", date(2026, 3, 17), "MONTH"))
        == expected
    )


def test_events_within_gap_are_found_across_midnight(spark):
    seconds = [-400, -280, -100, 20, 20, 20, 141, 86_340, 86_460]
    events_df = create_dataframe(
        spark,
        "key int, time timestamp_ntz",
        [(1, MIDNIGHT + timedelta(seconds=s)) for s in seconds],
    )
    actual = rows(
        find_events_within_gap(events_df, ["key"], "time", 120), "time", "seconds_after"
    )
    assert [((time - MIDNIGHT).total_seconds(), gap) for time, gap in actual] == [
        (-280, 120),
        (20, 0),
        (20, 0),
        (20, 120),
        (86_460, 120),
    ]


def test_events_within_gap_include_duplicates_across_input_partitions(shuffling_spark):
    seconds = Random(9).choices(range(-7200, 7200, 61), k=400)
    parts = [
        [(1, MIDNIGHT + timedelta(seconds=s)) for s in seconds[start::3]]
        for start in range(3)
    ]
    events_df = union_all(
        *(
            create_dataframe(shuffling_spark, "key int, time timestamp_ntz", part)
            for part in parts
        )
    )
    gaps = [(later, later - earlier) for earlier, later in pairwise(sorted(seconds))]
    expected = [
        (1, MIDNIGHT + timedelta(seconds=s), gap) for s, gap in gaps if gap <= 120
    ]
    assert_same_rows(
        rows(find_events_within_gap(events_df, ["key"], "time", 120)), expected
    )


def test_validity_periods_merge_consecutive_equal_states(spark):
    rng, data, expected = Random(3), [], []
    for key in range(6):
        times = [
            MIDNIGHT + timedelta(hours=hour)
            for hour in sorted(rng.sample(range(300), 40))
        ]
        timeline = list(zip(times, rng.choices("ab", [1 + key, 1], k=len(times))))
        starts = [next(run) for _, run in groupby(timeline, lambda row: row[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        data += [(key, *row) for row in timeline]
        expected += [
            (key, n, state, time, end)
            for n, ((time, state), end) in enumerate(zip(starts, ends), 1)
        ]
    states_df = create_dataframe(
        spark, "key int, time timestamp_ntz, state string", data
    )
    assert_same_rows(
        rows(build_validity_periods(states_df, "key", "time", "state")), expected
    )


def test_count_events_after_includes_window_start_and_excludes_end(spark):
    rng = Random(4)
    anchors, events = (
        [MIDNIGHT + timedelta(seconds=s) for s in rng.sample(range(200), n)]
        for n in (80, 50)
    )
    result_df = count_events_after(
        create_dataframe(
            spark, "key int, anchor timestamp_ntz", [(1, time) for time in anchors]
        ),
        create_dataframe(
            spark,
            "key int, time timestamp_ntz, events long",
            [(1, time, 2) for time in events],
        ),
        "key",
        7,
    )
    events_by_anchor = {
        anchor: [time for time in events if 0 <= (time - anchor).total_seconds() < 7]
        for anchor in anchors
    }
    assert_same_rows(
        rows(result_df),
        [
            (1, anchor, 2 * len(times), min(times, default=None))
            for anchor, times in events_by_anchor.items()
        ],
    )


def test_basket_counts_are_exact_when_large_itemsets_are_chunked(spark):
    rng = Random(5)
    transactions = [
        sorted(rng.sample(range(20), rng.choice([1, 2, 2, 3, 18]))) for _ in range(90)
    ]
    items_df = create_dataframe(
        spark,
        "basket int, item int",
        2 * [(n, item) for n, basket in enumerate(transactions) for item in basket],
    )
    itemsets_df = baskets.build_itemsets(items_df, ["basket"], piece_items=4)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    assert_same_rows(
        rows(baskets.count_item_pairs(itemsets_df)),
        [(*pair, n) for pair, n in pair_counts.items()],
    )
    assert_same_rows(
        rows(baskets.count_items(itemsets_df)),
        Counter(item for basket in transactions for item in basket).items(),
    )
    assert rows(baskets.count_baskets(itemsets_df)) == [(90,)]


def test_build_itemsets_limits_items_per_row_for_large_baskets(spark):
    items_df = spark.range(2002).selectExpr(
        "id DIV 2000 AS basket", "id % 2000 AS item"
    )
    itemsets_df = baskets.build_itemsets(items_df, ["basket"])
    assert itemsets_df.filter(f"size(items) > {2 * baskets.ITEMS_PER_CHUNK}").isEmpty()
    assert rows(baskets.count_item_pairs(itemsets_df).groupBy("baskets").count()) == [
        (1, 2000 * 1999 // 2 - 1),
        (2, 1),
    ]


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@pytest.mark.parametrize("shortest", [0, 5])
def test_fuzzy_match_names_matches_brute_force(spark, shortest):
    rng = Random(6)
    words = [
        "".join(rng.choices("abé💈", k=rng.randint(shortest, 10))) for _ in range(325)
    ]
    texts, names = set(words[:300]), set(words[300:])
    best_matches = {
        text: min((edit_distance(text, name), name) for name in names) for text in texts
    }
    result_df = fuzzy_match_names(
        create_dataframe(spark, "text string", zip(texts)),
        create_dataframe(spark, "name string", zip(names)),
        3,
    )
    assert_same_rows(
        rows(result_df),
        [
            (text, name, distance)
            for text, (distance, name) in best_matches.items()
            if distance <= 3
        ],
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in lineage.materialize(session.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(lineage.materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with lineage.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.scratch_path(session, "step")
