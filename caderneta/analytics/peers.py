"""Benchmark each business against peers of the same business type to identify underperformers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import BUSINESS, MISSING_AFTER_DAYS
from caderneta.functions.money import MONEY
from caderneta.models.books import Books
from caderneta.operators.frames import combine_by_key
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize
from caderneta.operators.ordering import with_row_number
from caderneta.report import periods

# Maps each metric column to the prefix of its median and rank columns.
METRICS = {"ticket_medio": "ticket", "valor_mes": "revenue", "lapsed_share": "lapsed"}


def compute_business_metrics(
    books: Books, settings: DataFrame, report_date: date
) -> DataFrame:
    """Return each business's type, average ticket, monthly revenue and lapsed share of clients with a dated visit."""
    is_lapsed = (F.col("dias_desde_ultima_visita") > MISSING_AFTER_DAYS).cast("int")
    lapsed_shares = (
        books.dashboard(report_date)
        .groupBy(BUSINESS)
        .agg(F.avg(is_lapsed).alias("lapsed_share"))
    )
    totals = periods.compute_period_totals(books.priced_sales, report_date)
    metrics = combine_by_key([books.businesses, totals, lapsed_shares], [BUSINESS])
    return metrics.join(settings, BUSINESS, "left").select(
        BUSINESS,
        "tipo_negocio",
        periods.rounded_ticket().alias("ticket_medio"),
        "valor_mes",
        "lapsed_share",
    )


def benchmark(metrics: DataFrame) -> DataFrame:
    """Add the ``peers`` count, exact peer medians and peer ranks to the output of ``compute_business_metrics``.

    Higher amounts and lower lapsed shares rank first, and ties share a rank. Null metrics are excluded from
    ranks and medians. The data may be skewed towards one business type, so row numbers come from a range sort.
    """
    metrics = materialize(
        metrics.withColumn("trade", F.to_json(F.struct("tipo_negocio")))
    )
    group_keys = ["trade", "figure"]
    rank_keys = ["trade", "figure", "amount", "share"]
    metric_structs = [
        F.struct(
            F.lit(name).alias("figure"),
            (F.lit(0) if column == "lapsed_share" else F.col(column))
            .cast(MONEY)
            .alias("amount"),
            (F.col(column) if column == "lapsed_share" else F.lit(0.0)).alias("share"),
        )
        for column, name in METRICS.items()
    ]
    unpivoted = metrics.select(
        BUSINESS, "trade", F.inline(F.array(*metric_structs))
    ).dropna()
    numbered = materialize(
        with_row_number(
            unpivoted, [F.desc("amount"), "share", BUSINESS], "position", group_keys
        )
    )
    group_sizes = materialize(numbered.groupBy(*group_keys).count())
    median_rows = lookup_join(numbered, group_sizes, group_keys).filter(
        F.abs(2 * F.col("position") - F.col("count") - 1) <= 1
    )
    ranked = lookup_join(
        numbered,
        materialize(numbered.groupBy(*rank_keys).agg(F.min("position").alias("rank"))),
        rank_keys,
    )

    def pivot_metrics(
        df: DataFrame, key: str, agg_expr: Column, suffix: str
    ) -> DataFrame:
        names = list(METRICS.values())
        return (
            df.groupBy(key)
            .pivot("figure", names)
            .agg(agg_expr)
            .toDF(key, *(name + suffix for name in names))
        )

    medians = pivot_metrics(
        median_rows,
        "trade",
        F.avg(F.col("amount").cast("double") + F.col("share")),
        "_median",
    )
    peer_stats = materialize(
        combine_by_key(
            [metrics.groupBy("trade").agg(F.count("*").alias("peers")), medians],
            ["trade"],
        )
    )
    ranks = pivot_metrics(ranked, BUSINESS, F.min("rank"), "_rank")
    benchmarks = lookup_join(metrics, peer_stats, ["trade"]).join(
        ranks, BUSINESS, "left"
    )
    return benchmarks.select(
        BUSINESS,
        "tipo_negocio",
        "peers",
        *METRICS,
        *medians.columns[1:],
        *ranks.columns[1:]
    )
