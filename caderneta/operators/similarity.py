"""Fuzzy matching by edit distance, without a cross join of texts and names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.operators.joins import lookup_join


def fuzzy_match_names(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """Return the closest ``name`` (lowest on ties) and its ``edits`` for each ``text`` with a match within ``max_edits``.

    Each name is split into ``max_edits + 1`` segments, so at least one appears unchanged in a matching
    text near its original position (Li et al., "Pass-Join", 2011). Only texts and names that share
    such a segment are compared.
    """
    name_length = F.col("name_length")
    segment = F.col("piece")
    shift = F.col("shift")
    segment_ids = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    start, end = (
        F.floor(name_length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )

    def hash_segment(column: str, offset: Column) -> Column:
        return F.xxhash64(
            name_length, segment, F.substring(column, offset + 1, end - start)
        ).alias("signature")

    names_with_length = names.select("name", F.length("name").alias("name_length"))
    index = names_with_length.withColumn("piece", segment_ids).select(
        "name", hash_segment("name", start)
    )

    text_length = F.length("text")
    candidate_lengths = texts.select(
        "text",
        F.explode(F.sequence(text_length - max_edits, text_length + max_edits)).alias(
            "name_length"
        ),
    )
    probes = (
        lookup_join(
            candidate_lengths,
            names_with_length.select(name_length).distinct(),
            ["name_length"],
            "left_semi",
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
        .filter(F.abs(shift) + F.abs(text_length - name_length - shift) <= max_edits)
        .withColumn("piece", segment_ids)
        .filter(start + shift >= 0)
        .select("text", hash_segment("text", start + shift))
    )
    return (
        lookup_join(probes, index, ["signature"], "inner")
        .withColumn("edits", F.levenshtein("text", "name", max_edits))
        .filter(F.col("edits") >= 0)
        .groupBy("text")
        .agg(F.min(F.struct("edits", "name")).alias("best"))
        .select("text", "best.name", "best.edits")
    )
