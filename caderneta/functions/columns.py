"""Helpers for building columns and aggregates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def number_array(numbers: Iterable, element_type: str) -> Column:
    """Build a constant numeric array from a single literal, avoiding a JVM call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def most_common(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by lowest value.

    Expects one row per value. Unlike ``mode``, it buffers one candidate per group, not every distinct value.
    """
    value = as_column(value)
    return F.min(
        F.when(value.isNotNull(), F.struct(-as_column(count), value.alias("value")))
    )["value"]
