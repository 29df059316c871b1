"""Row-level change counts between consecutive exports of a sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.operators.lineage import materialize
from caderneta.operators.ordering import with_lag
from caderneta.sources.exports import (
    EXPORT_COLUMNS,
    SHEET_KEY,
    kept_rows,
    required_columns,
    usable,
)
from caderneta.sources.tables import REQUIRED_COLUMNS


def export_changes(exports: DataFrame) -> DataFrame:
    """Count added, removed and unchanged rows per usable export, using a multiset diff on the required columns.

    Consecutive exports are linked by ID only. Each export is then parsed once, and its records are
    used in two comparisons: with the previous export and with the next.
    """
    known_exports = exports.filter(F.col("aba").isin(*REQUIRED_COLUMNS))
    metadata = materialize(usable(known_exports).select(*EXPORT_COLUMNS))
    links = materialize(
        with_lag(
            metadata,
            ["baixado_em", "export_id"],
            "export_id",
            "previous_export_id",
            SHEET_KEY,
        )
    )
    successors = links.select(
        F.col("previous_export_id").alias("export_id"),
        F.col("export_id").alias("successor"),
    )
    max_columns = max(map(len, REQUIRED_COLUMNS.values()))
    cells = {f"cell_{index}": F.get("required", index) for index in range(max_columns)}
    linked = known_exports.withColumn("required", required_columns()).join(
        successors.dropna(), "export_id", "left"
    )
    records = kept_rows(linked, cells)

    is_current = F.col("comparison") == F.col("export_id")
    new_count = F.col("now")
    old_count = F.col("before")
    unchanged = F.least(new_count, old_count)
    metrics = {
        "rows_added": new_count - unchanged,
        "rows_removed": old_count - unchanged,
        "rows_unchanged": unchanged,
    }
    counts = (
        records.withColumn("comparison", F.explode(F.array("export_id", "successor")))
        .filter(F.isnotnull("comparison"))
        .groupBy("comparison", *cells)
        .agg(
            F.count_if(is_current).alias("now"), F.count_if(~is_current).alias("before")
        )
        .groupBy(F.col("comparison").alias("export_id"))
        .agg(*(F.sum(row_count).alias(name) for name, row_count in metrics.items()))
    )
    return (
        links.drop("baixado_em")
        .join(counts, "export_id", "left")
        .fillna(0, list(metrics))
    )
