"""Market basket co-occurrence counts that never collect a large basket into a single row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.operators.frames import get_shuffle_partitions
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize

ITEMS_PER_CHUNK = 64


def build_itemsets(
    items: DataFrame, basket_keys: Sequence[str], piece_items: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return arrays of distinct ``items``, each with the number of ``baskets`` that have exactly that itemset.

    Identical small baskets collapse into one row. A basket with more than ``piece_items`` items is
    hash-partitioned into chunks of about that size. Each chunk's row has the chunk index (``piece``),
    the chunk count (``pieces``) and the basket key (``large_basket``).
    """
    basket_items = materialize(
        items.select(F.struct(*basket_keys).alias("basket"), "item").distinct()
    )
    chunk_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / piece_items).alias("pieces")
    )
    num_chunks = F.col("pieces")
    itemsets = (
        lookup_join(
            basket_items, materialize(chunk_counts.filter(num_chunks > 1)), ["basket"]
        )
        .groupBy(
            "basket", num_chunks, F.pmod(F.xxhash64("item"), num_chunks).alias("piece")
        )
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    grouped = itemsets.groupBy(
        F.when(num_chunks > 1, F.col("basket")).alias("large_basket"),
        num_chunks,
        "piece",
        "items",
    )
    return materialize(grouped.agg(F.count("*").alias("baskets")))


def count_baskets(itemsets: DataFrame) -> DataFrame:
    """Return a single row with the total basket count."""
    small_basket_count = F.sum(
        F.when(F.isnull("large_basket"), F.col("baskets")).otherwise(0)
    )
    return itemsets.agg(small_basket_count + F.count_distinct("large_basket"))


def count_items(itemsets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    return (
        itemsets.withColumn("item", F.explode("items"))
        .groupBy("item")
        .agg(F.sum("baskets").alias("baskets"))
    )


def count_item_pairs(itemsets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain both ``item`` and ``partner``, where ``item < partner``.

    Large baskets are repartitioned by chunk pair to spread pair generation across tasks.
    """
    join_keys = ["large_basket", "piece", "other_piece"]
    other_chunk = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias(
        "other_piece"
    )
    left_chunks = itemsets.select(
        "large_basket", "piece", other_chunk, "items", "baskets"
    )
    right_chunks = left_chunks.drop("baskets").toDF(
        "large_basket", "other_piece", "piece", "partners"
    )
    chunk_pairs = left_chunks.repartition(
        get_shuffle_partitions(itemsets), *join_keys
    ).join(right_chunks, join_keys)
    small_baskets = itemsets.filter(F.isnull("large_basket")).select(
        "items", F.col("items").alias("partners"), "baskets"
    )
    return (
        small_baskets.unionByName(chunk_pairs.drop(*join_keys))
        .withColumn("item", F.explode("items"))
        .select("item", F.explode("partners").alias("partner"), "baskets")
        .filter(F.col("item") < F.col("partner"))
        .groupBy("item", "partner")
        .agg(F.sum("baskets").alias("baskets"))
    )
