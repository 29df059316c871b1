"""Row numbers, running totals and top-N rows without sending a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.functions.columns import ColumnOrName, number_array
from caderneta.functions.money import MONEY, money
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_PARTITION = 2**33


def _sort_order(order: Sequence[ColumnOrName]) -> list[Column]:
    """Convert column names to ascending sort expressions with nulls last, matching the null ordering of ``desc``."""
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]


def top_n_per_group(
    df: DataFrame, order: Sequence[ColumnOrName], count: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``posicao``.

    Spark applies the limit in every input task before the shuffle, so a large group shuffles at most
    ``count`` rows per task.
    """
    sort_cols = _sort_order(order)
    if not within:
        df = df.orderBy(*sort_cols).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_cols))
    return df.withColumn("posicao", row_number).filter(F.col("posicao") <= count)


def first_row_per_group(
    df: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each group."""
    if not within:
        return df.orderBy(*_sort_order(order)).limit(1)
    return top_n_per_group(df, order, 1, within).drop("posicao")


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers per group. Group keys must not be null."""
    ranges = _sort_into_ranges(df, [*within, *order])
    (row_offsets,) = _collect_prefix_sums(ranges, F.count("*"))
    numbered = ranges.select(
        *df.columns, (_lookup_by_range(row_offsets, "long") + F.col("_row")).alias(name)
    )
    if not within:
        return numbered
    group_starts = numbered.groupBy(*within).agg(F.min(name).alias("_start"))
    return lookup_join(numbered, group_starts, within).select(
        *df.columns, (F.col(name) - F.col("_start") + 1).alias(name)
    )


def running_total(
    df: DataFrame, order: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total`` for a non-null count or amount column."""
    ranges = _sort_into_ranges(df, order)
    row_offsets, prefix_sums = _collect_prefix_sums(
        ranges, F.count("*"), F.sum(value_col)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges.select(
        *df.columns,
        (_lookup_by_range(row_offsets, "long") + F.col("_row")).alias("position"),
        money(
            _lookup_by_range(prefix_sums, MONEY) + F.sum(value_col).over(running_window)
        ).alias("running_total"),
        money(F.lit(prefix_sums[-1])).alias("grand_total"),
    )


def with_lag(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    value_col: str,
    name: str,
    within: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with ``value_col`` from the group's previous row, like ``lag`` but for groups of any size."""
    numbered = with_row_number(df, [*within, *order], "_position")
    lagged = numbered.select(
        *within,
        (F.col("_position") + 1).alias("_position"),
        F.col(value_col).alias(name),
    )
    return numbered.join(lagged, [*within, "_position"], "left").select(
        *df.columns, name
    )


def _sort_into_ranges(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows, adding a 0-based partition ID ``_range`` and a 1-based ``_row`` within it.

    The input partition ID is the last sort key, so even a large set of identical rows is split up.
    Range bounds are sampled; materializing the result keeps them stable across later reads and retries.
    """
    sort_cols = _sort_order(order)
    return materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_source")
        .sortWithinPartitions(*sort_cols)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            (F.monotonically_increasing_id() % _ROWS_PER_PARTITION + 1).alias("_row"),
        )
    )


def _collect_prefix_sums(ranges: DataFrame, *measures: Column) -> list[list]:
    """Return each measure's cumulative total before each range, then its grand total. Collects one row per range."""
    totals = {
        range_id: values
        for range_id, *values in ranges.groupBy("_range").agg(*measures).collect()
    }
    per_range = [
        totals.get(range_id, [0] * len(measures))
        for range_id in range(max(totals, default=0) + 1)
    ]
    return [list(accumulate(measure, initial=0)) for measure in zip(*per_range)]


def _lookup_by_range(values: Sequence, value_type: str) -> Column:
    return F.get(number_array(values, value_type), "_range")
