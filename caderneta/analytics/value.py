"""Client value analytics: lifetime spend, RFM scores, rankings and percentiles."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.analytics.loyalty import visit_days
from caderneta.business import client_status
from caderneta.functions.dates import days_before
from caderneta.functions.money import money, money_sum, ratio
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.lineage import materialize
from caderneta.operators.ordering import running_total, top_n_per_group
from caderneta.report.leaders import VIP_COUNT, vip_order

SCORE_LEVELS = 5

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_lifetime_spend(priced_sales: DataFrame) -> DataFrame:
    """Compute total ``spend`` per phone key, including unregistered phones."""
    sales = filter_with_phone_key(priced_sales, "valor_faturamento")
    return sales.groupBy("cliente_id").agg(F.sum("valor_faturamento").alias("spend"))


def compute_rfm_metrics(priced_sales: DataFrame, report_date: date) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``visit_days`` and ``spend`` as of the report date."""
    return (
        visit_days(priced_sales, report_date)
        .groupBy("cliente_id")
        .agg(
            days_before(F.max("day"), report_date).alias("recency_days"),
            F.count("*").alias("visit_days"),
            money_sum("spend").alias("spend"),
        )
    )


def with_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add exact RFM scores from 1 to 5, based on the share of buyers with a strictly worse value.

    A running count over the sorted distinct values gives the minimum value for each score. Only those
    fifteen thresholds are collected to the driver; scoring is then a per-row comparison.
    """
    metrics = materialize(metrics)
    # Input expression for each score. Recency is negated so that higher is always better.
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("visit_days"),
        "m_score": F.col("spend"),
    }
    unpivoted = metrics.unpivot(
        [],
        [money(value).alias(name) for name, value in measures.items()],
        "measure",
        "value",
    )
    running_counts = running_total(
        unpivoted.groupBy("measure", "value").count(), ["measure", "value"], "count"
    )
    # Each measure counts every buyer once, so the running count spans five buckets per measure.
    preceding_count = F.col("running_total") - F.col("count")
    bucket = F.call_function(
        "div", SCORE_LEVELS * len(measures) * preceding_count, F.col("grand_total")
    )
    thresholds = sorted(
        running_counts.groupBy("measure", bucket % SCORE_LEVELS + 1)
        .min("value")
        .collect()
    )

    def build_score(name: str) -> Column:
        score = F.lit(1)
        for measure, level, min_value in thresholds:
            if measure == name:
                score = F.when(measures[name] >= min_value, level).otherwise(score)
        return score

    return metrics.withColumns({name: build_score(name) for name in measures})


def compute_revenue_concentration(priced_sales: DataFrame) -> DataFrame:
    """Rank all buyers by descending lifetime spend, with cumulative spend and revenue share."""
    return running_total(
        compute_lifetime_spend(priced_sales), [F.desc("spend"), "cliente_id"], "spend"
    ).select(
        "cliente_id",
        F.col("position").alias("posicao"),
        money("spend").alias("spend"),
        F.col("running_total").alias("running_spend"),
        ratio("running_total", "grand_total").alias("running_share"),
    )


def rank_neighbourhood_vips(dashboard: DataFrame, top_n: int = VIP_COUNT) -> DataFrame:
    """Return each neighbourhood's ``top_n`` clients by lifetime value, with their status and share of its revenue."""
    buyers = materialize(dashboard.dropna(subset=["bairro", "total_gasto_ltv"]))
    totals = buyers.groupBy("bairro").agg(F.sum("total_gasto_ltv").alias("total"))
    top_clients = top_n_per_group(buyers, vip_order(), top_n, within=["bairro"])
    return top_clients.join(totals, "bairro").select(
        "bairro",
        "posicao",
        "cliente_id",
        "nome",
        "total_gasto_ltv",
        ratio("total_gasto_ltv", "total").alias("share"),
        client_status(F.col("dias_desde_ultima_visita")).alias("status"),
    )


def compute_neighbourhood_quantiles(dashboard: DataFrame) -> DataFrame:
    """Compute approximate percentiles of lifetime value per neighbourhood using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "total_gasto_ltv", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        dashboard.filter(F.isnotnull("total_gasto_ltv"))
        .groupBy("bairro")
        .agg(
            F.count("*").alias("clients"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )
