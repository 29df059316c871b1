"""Adding columns to tables whose other columns may have any names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null counts as the empty text, and bytes that are no UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def unused_name(frame: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the frame's."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_temp_column(frame: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """Add a working column and return its name. A generator computes it once, however often it is used."""
    name = unused_name(frame, "step")
    return frame.withColumn(name, F.explode(F.array(value))), name


def with_struct_fields(frame: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same names."""
    frame, name = with_temp_column(frame, record)
    return frame.withColumns(
        {field: F.col(name)[field] for field in frame.schema[name].dataType.names}
    ).drop(name)
