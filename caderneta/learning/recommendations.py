"""Service recommendations using item-based collaborative filtering.

A candidate's score is the sum, over the client's services, of the share of their buyers who also
bought the candidate. A basket is the set of services a client has purchased. Training and scoring run
once per distinct basket. Only listed services are included, so the price list bounds the basket size.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.analytics.loyalty import select_purchases
from caderneta.operators.frames import get_shuffle_partitions
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize
from caderneta.operators.ordering import with_row_number, top_n_per_group

NUM_RECOMMENDATIONS = 3

# Shares are stored as fixed-point integers, so scores and ties do not depend on summation order.
_SHARE_SCALE = 1_000_000


def recommend(
    sales: DataFrame, prices: DataFrame, cutoff: date, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return up to ``top_n`` unpurchased services per client, ranked by score, using sales up to ``cutoff``."""
    purchases = lookup_join(
        select_purchases(sales, cutoff, "servico"),
        prices.select("servico"),
        ["servico"],
        "left_semi",
    )
    history = materialize(
        purchases.groupBy("cliente_id").agg(
            F.sort_array(F.collect_set("servico")).alias("tried")
        )
    )
    baskets = history.groupBy("tried").agg(F.count("*").alias("clients"))
    baskets = materialize(baskets.withColumn("taste", F.monotonically_increasing_id()))
    basket_items = baskets.repartition(
        get_shuffle_partitions(baskets), "taste"
    ).withColumn("own", F.explode("tried"))

    buyer_counts = basket_items.groupBy(F.col("own").alias("servico")).agg(
        F.sum("clients").alias("buyers")
    )
    catalogue = with_row_number(
        buyer_counts, [F.desc("buyers"), "servico"], "popularity"
    )
    related = lookup_join(
        basket_items, _compute_affinities(basket_items, catalogue), ["own"], "inner"
    )
    # The (basket size + top_n) most popular services give enough unpurchased candidates even if none is related.
    fallback_ranks = F.explode(
        F.sequence(F.lit(1), F.size("tried").cast("long") + top_n)
    )
    popular = lookup_join(
        baskets.withColumn("popularity", fallback_ranks),
        catalogue,
        ["popularity"],
        "inner",
    )

    columns = ["taste", "tried", "servico", "popularity", "affinity"]
    scores = (
        related.select(*columns)
        .union(popular.withColumn("affinity", F.lit(0)).select(*columns))
        .filter(~F.array_contains("tried", F.col("servico")))
        .groupBy("taste", "popularity", "servico")
        .agg(F.sum("affinity").alias("score"))
    )
    ranked = top_n_per_group(
        scores, [F.desc("score"), "popularity"], top_n, within=["taste"]
    ).join(baskets, "taste")
    recommendations = materialize(ranked.select("tried", "posicao", "servico"))
    return lookup_join(history, recommendations, ["tried"], "inner").select(
        "cliente_id", "posicao", "servico"
    )


def _compute_affinities(basket_items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each co-purchased pair, compute the scaled share of ``own`` buyers who also bought ``servico``."""
    pairs = (
        basket_items.withColumn("servico", F.explode("tried"))
        .groupBy("own", "servico")
        .agg(F.sum("clients").alias("both"))
    )
    affinity = F.floor(_SHARE_SCALE * (F.col("both") / F.col("buyers"))).alias(
        "affinity"
    )
    return materialize(
        pairs.join(catalogue.select(F.col("servico").alias("own"), "buyers"), "own")
        .join(catalogue.select("servico", "popularity"), "servico")
        .select("own", "servico", "popularity", affinity)
    )
