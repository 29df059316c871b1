"""Per-key time series operations.

A window partitioned only by key would put a shared phone's entire history in one task. These operators
first aggregate to one row per key and second (or longer slot) and then split the timeline into
blocks, so the block duration bounds the rows an input partition adds to a window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.functions.dates import epoch_seconds
from caderneta.operators.frames import repeat_rows, union_all

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_BLOCK_SECONDS = 3600


def find_events_within_gap(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Return events at most ``gap_seconds`` after the previous event for their key, with the gap as ``seconds_after``."""
    epoch = epoch_seconds(time_col)
    block_seconds = max(_BLOCK_SECONDS, gap_seconds)
    event_block = F.floor(epoch / block_seconds)
    is_within_gap = F.col("gap") <= gap_seconds
    duplicate_count = F.col("events") - 1
    event_counts = (
        _count_duplicates_per_partition(events.select(time_col, *keys), "events")
        # Replicate timestamps near the end of a block into the next block as possible predecessors.
        .withColumn(
            "block",
            F.explode(
                F.sequence(event_block, F.floor((epoch + gap_seconds) / block_seconds))
            ),
        )
        .withColumn(
            "gap",
            epoch
            - F.lag(epoch).over(Window.partitionBy(*keys, "block").orderBy(time_col)),
        )
        .filter(
            (F.col("block") == event_block) & (is_within_gap | (duplicate_count > 0))
        )
    )
    first_and_duplicates = F.array(
        F.struct(
            F.col("gap").alias("seconds_after"),
            is_within_gap.cast("long").alias("followers"),
        ),
        F.struct(
            F.lit(0).cast("long").alias("seconds_after"),
            duplicate_count.alias("followers"),
        ),
    )
    return repeat_rows(
        event_counts.select(*keys, time_col, F.inline(first_and_duplicates)),
        "followers",
    )


def _count_duplicates_per_partition(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows within each input partition, adding their occurrence count as ``count_col``.

    ``groupBy`` would hold all distinct rows of an input split in memory, and nearly all are distinct.
    Instead, rows are counted after a shuffle that uses the input partition ID to spread out heavy duplicates.
    """
    duplicate_window = Window.partitionBy(*df.columns, "_source").orderBy("_source")
    return (
        df.withColumn("_source", F.spark_partition_id())
        .withColumns(
            {
                count_col: F.row_number().over(duplicate_window).cast("long"),
                "_next": F.lead("_source").over(duplicate_window),
            }
        )
        .filter(F.isnull("_next"))
        .select(*df.columns, count_col)
    )


def build_validity_periods(
    states: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same state into SCD Type 2 periods. Rows must be unique per key and second.

    Returns the key, ``version_no``, the state, ``valid_from`` and ``valid_to``. ``state_col`` must not
    be null; wrap nullable values in a struct. Changes are detected within each day, and one summary
    row per day propagates them across days.
    """
    day_window = Window.partitionBy(key, "day").orderBy(time_col)
    key_window = Window.partitionBy(key).orderBy("day")
    has_changed = F.col("changes")
    starts_version = F.col("opens")
    df = states.select(key, time_col, state_col, F.to_date(time_col).alias("day"))
    df = df.withColumn("changes", F.col(state_col) != F.lag(state_col).over(day_window))
    daily_summary = (
        df.groupBy(key, "day")
        .agg(
            F.min_by(state_col, time_col).alias("first_state"),
            F.max_by(state_col, time_col).alias("last_state"),
            F.min(time_col).alias("first_time"),
            F.min(F.when(has_changed, F.col(time_col))).alias("first_change"),
            F.count_if(has_changed).alias("later_changes"),
        )
        .withColumn(
            "opens",
            ~F.col("first_state").eqNullSafe(F.lag("last_state").over(key_window)),
        )
    )
    version_count = F.col("later_changes") + starts_version.cast("long")
    first_start = F.when(starts_version, F.col("first_time")).otherwise(
        F.col("first_change")
    )
    later_days_window = (
        Window.partitionBy(key).orderBy(F.desc("day")).rowsBetween(*_PRECEDING_FRAME)
    )
    day_boundaries = daily_summary.select(
        key,
        "day",
        starts_version,
        (F.sum(version_count).over(key_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_start).over(later_days_window).alias("next_start"),
    )
    return (
        df.join(day_boundaries, [key, "day"])
        .filter(F.coalesce(has_changed, starts_version))
        .select(
            key,
            (F.col("versions_before") + F.row_number().over(day_window))
            .cast("int")
            .alias("version_no"),
            state_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce(F.lead(time_col).over(day_window), "next_start").alias(
                "valid_to"
            ),
        )
    )


def aggregate_time_slots(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate events into spans from ``span_start`` to ``span_end``, one per key and slot of ``gap_seconds``.

    Events in the same slot are never further apart than the gap, so they belong to the same session.
    """
    return (
        events.groupBy(
            key, F.floor(epoch_seconds(time_col) / gap_seconds).alias("slot")
        )
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *measures
        )
        .drop("slot")
    )


def with_session_start(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Sessionize slots or existing sessions: spans at most ``gap_seconds`` apart get the same ``session_start``."""
    key_window = Window.partitionBy(key).orderBy("span_start")
    idle_seconds = epoch_seconds("span_start") - F.max(epoch_seconds("span_end")).over(
        key_window.rowsBetween(*_PRECEDING_FRAME)
    )
    with_starts = spans.withColumn(
        "opening",
        F.when(idle_seconds <= gap_seconds, None).otherwise(F.col("span_start")),
    )
    return with_starts.select(
        *spans.columns, F.max("opening").over(key_window).alias("session_start")
    )


def count_events_after(
    anchors: DataFrame, events: DataFrame, key: str, period_seconds: int
) -> DataFrame:
    """Count the events in the ``period_seconds`` starting at each anchor, without a range join.

    ``anchors`` has distinct ``(key, anchor)`` times and ``events`` has one ``(key, time, events)``
    count per second. Returns the key, ``anchor``, ``events`` and ``first_event``. Blocks are as
    long as the period, so a period covers the rest of the anchor's block plus the next block up to
    the same offset. Both parts are computed from running totals.
    """

    def get_block_and_offset(time_col: str, blocks_ahead: Column) -> list[Column]:
        epoch = epoch_seconds(time_col)
        return [
            (F.floor(epoch / period_seconds) + blocks_ahead).alias("block"),
            F.pmod(epoch, period_seconds).alias("offset"),
        ]

    blocks_ahead = F.col("ahead")
    probes = anchors.withColumn("ahead", F.explode(F.lit([0, 1])))
    probes = probes.select(
        key, "anchor", blocks_ahead, *get_block_and_offset("anchor", blocks_ahead)
    )
    block_window = Window.partitionBy(key, "block").orderBy(
        F.desc("offset"), F.asc_nulls_first("ahead")
    )
    suffix_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_count = F.zeroifnull(F.sum("events").over(suffix_window))
    event_count = F.when(blocks_ahead == 0, suffix_count).otherwise(
        F.zeroifnull(F.sum("events").over(full_window)) - suffix_count
    )
    earliest = F.when(blocks_ahead == 0, F.min("time").over(suffix_window)).otherwise(
        F.min("time").over(full_window)
    )
    return (
        union_all(
            probes,
            events.select(
                key, "time", "events", *get_block_and_offset("time", F.lit(0))
            ),
        )
        .select(key, "anchor", event_count.alias("counted"), earliest.alias("earliest"))
        .filter(F.isnotnull("anchor"))
        .groupBy(key, "anchor")
        .agg(
            F.sum("counted").alias("events"),
            F.min(F.when(F.col("counted") > 0, F.col("earliest"))).alias("first_event"),
        )
    )
