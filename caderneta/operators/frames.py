"""Shared helpers for creating and reshaping DataFrames."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caderneta.functions.columns import ColumnOrName
from caderneta.functions.dates import date_literal

COPIES_PER_CHUNK = 10_000


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def single_row(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_with_barrier(
    df: DataFrame, *columns: ColumnOrName, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` behind a predicate pushdown barrier, so they are evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so strings
    would be parsed once per predicate and filtered-out rows would skip validation. Filters on a
    generator's output cannot be pushed down. Pushdown and pruning still apply to the ``keep`` columns.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def combine_by_key(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames that have at most one row per key, like a full outer join in a single shuffle.

    Without keys the result is exactly one row, even if every input is empty.
    """
    unioned = union_all(*dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(
    df: DataFrame, count_col: str, per_piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are spread across tasks in chunks of ``per_piece``."""
    count = F.col(count_col)
    chunks = df.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(per_piece)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(F.lit(1), F.least(count - F.col("_first"), F.lit(per_piece)))
            ),
        )
        .drop(count_col, "_first", "_copy")
    )


def fill_missing_periods(
    totals: DataFrame, period_col: str, end_date: date, unit: str = "DAY"
) -> DataFrame:
    """Zero-fill missing days or months, from the earliest period in ``totals`` through ``end_date``.

    The unpartitioned window stays small because ``totals`` has only one row per period.
    """
    end = date_literal(end_date)
    fill_until = F.coalesce(
        F.date_sub(F.lead(period_col).over(Window.orderBy(period_col)), 1), end
    )
    has_data = F.col("_shown") == F.col(period_col)
    return (
        totals.filter(F.col(period_col) <= end)
        .withColumn("_until", fill_until)
        .withColumn(
            "_shown",
            F.explode(F.sequence(period_col, "_until", F.expr(f"INTERVAL 1 {unit}"))),
        )
        .select(
            F.col("_shown").alias(period_col),
            *(
                F.when(has_data, F.col(name)).otherwise(0).alias(name)
                for name in totals.columns
                if name != period_col
            ),
        )
    )
