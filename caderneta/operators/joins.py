"""Skew-aware joins that broadcast after a size check and otherwise salt hot keys."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.columns import number_array
from caderneta.operators.frames import get_shuffle_partitions, union_all
from caderneta.operators.lineage import materialize, materialize_measured

# A key is hot, and gets salted, if it has more rows than a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4

# Minimum and maximum number of keys tracked by the frequent-items sketch; the maximum is Spark's limit.
_TRACKED_KEYS = (10_000, 1_000_000)

# A stream cannot be scanned for hot keys in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 32

# Maximum number of right-side rows per key that a many-to-many join sends to one task.
ROWS_PER_CHUNK = 20_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for stored tables, an overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_salt_buckets(facts: DataFrame, on: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if no key needs salting.

    Hot keys are detected with a frequent-items sketch, which needs no shuffle by key. A table that is
    small enough to broadcast fits in any task, so it is not scanned.
    """
    if facts.isStreaming:
        return F.lit(STREAM_SALT_BUCKETS)
    if can_broadcast(facts):
        return None
    key_hash = F.xxhash64(*on)
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(facts)
    max_tracked = sorted([*_TRACKED_KEYS, 10 * total_buckets])[1]
    sketch = F.call_function(
        "approx_top_k",
        key_hash,
        F.lit(min(total_buckets, max_tracked)),
        F.lit(max_tracked),
    )
    top_keys, num_rows = facts.agg(sketch, F.count("*")).first()
    hot_keys = {
        key: ceil(count * total_buckets / num_rows)
        for key, count in top_keys
        if count * total_buckets > num_rows
    }
    if not hot_keys:
        return None
    buckets_by_key = F.map_from_arrays(
        number_array(hot_keys, "long"), number_array(hot_keys.values(), "int")
    )
    return F.when(
        key_hash.isin(list(hot_keys)), F.element_at(buckets_by_key, key_hash)
    ).otherwise(1)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_buckets: Column | None,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti join that spreads each key's fact rows over its ``salt_buckets``.

    The salt comes from the fact row's input partition ID. Unlike a row hash, it separates exact
    duplicates, and unlike a random number, it is stable across task retries.
    """
    if salt_buckets is None:
        return _join(facts, dimension, on, how, condition)
    facts = facts.withColumn("_salt", F.spark_partition_id() % salt_buckets)
    if facts.isStreaming:
        # Otherwise the join's parallelism would be limited to the stream's number of state partitions.
        facts = facts.repartition(get_shuffle_partitions(facts), *on, "_salt")
    dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return _join(facts, dimension, [*on, "_salt"], how, condition).drop("_salt")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join facts whose keys may be skewed to a dimension of any size that has few rows per key.

    A small dimension is broadcast. Otherwise an extra scan of the facts finds their hot keys,
    which are salted; ``costly`` facts are materialized first to avoid recomputing them.
    The join keys must have the same types on both sides. ``condition`` is an additional join predicate.
    """
    if can_broadcast(dimension):
        return _join(facts, F.broadcast(dimension), on, how, condition)
    if costly and not can_broadcast(facts):
        facts = materialize(facts)
    return salted_join(
        facts, dimension, on, estimate_salt_buckets(facts, on), how, condition
    )


def lookup_totals(facts: DataFrame, totals: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join expensive-to-compute facts to totals grouped by the join key, using ``lookup_join``.

    Facts with a null key never match, so they bypass the join. Salting for them would shuffle the totals twice.
    """
    if can_broadcast(totals) or can_broadcast(facts):
        return lookup_join(facts, totals, on)
    facts = materialize(facts)
    has_null_key = reduce(or_, map(F.isnull, on))
    return union_all(
        lookup_join(facts.filter(~has_null_key), totals, on), facts.filter(has_null_key)
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    costly: bool = False,
    per_piece: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Run a many-to-many left join that handles hot keys on either or both sides.

    The right rows of a key with more than ``per_piece`` of them are split into chunks, and its left rows are
    replicated for each chunk. ``costly`` marks the left side as expensive to recompute, as in ``lookup_join``.
    """
    if not can_broadcast(right) and can_broadcast(left):
        # The outer side cannot be broadcast, but prefiltering by its keys avoids shuffling most of the right side.
        right = materialize(right.join(F.broadcast(left), list(on), "left_semi"))
    if can_broadcast(right):
        return lookup_join(left, right, on)
    num_chunks = F.col("_pieces")
    chunk_counts = (
        right.groupBy(*on)
        .agg(F.ceil(F.count("*") / per_piece).alias("_pieces"))
        .dropna()
    )
    hot_keys, has_hot_keys = materialize_measured(
        chunk_counts.filter(num_chunks > 1), F.count("*") > 0
    )
    if costly:
        left = materialize(left)
    if not has_hot_keys:
        return lookup_join(left, right, on)
    chunk_id = F.zeroifnull(
        F.pmod(F.xxhash64(*right.columns, F.spark_partition_id()), num_chunks)
    )
    chunked = lookup_join(right, hot_keys, on).select(
        *right.columns, chunk_id.alias("_piece"), F.lit(True).alias("_matched")
    )
    replicated = lookup_join(left, hot_keys, on).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.zeroifnull(num_chunks - 1)))
    )
    # A hot key always has matches, so drop replicas that join to an empty chunk instead of keeping them as unmatched.
    joined = lookup_join(replicated, chunked, [*on, "_piece"]).filter(
        num_chunks.isNull() | F.col("_matched")
    )
    return joined.drop("_pieces", "_piece", "_matched")


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return facts.join(dimension, list(on), how)
    key_aliases = {key: f"_other_{key}" for key in on}
    for key, alias in key_aliases.items():
        condition &= F.col(key) == F.col(alias)
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
