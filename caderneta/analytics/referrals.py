"""Referral graph analysis: chains, influence and attributed revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.analytics.value import compute_lifetime_spend
from caderneta.functions.dates import month_of
from caderneta.functions.money import money, money_or_zero, ratio
from caderneta.models.marts import aggregate_sales_by_phone
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.descendants import aggregate_descendants
from caderneta.operators.graphs import page_rank, find_roots
from caderneta.operators.lineage import materialize

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85


def _referrer_key() -> Column:
    """Return the referrer's phone key, or null if it is empty or a self-referral."""
    phone = F.col("tel_indicacao")
    return F.when((phone != "") & (phone != F.col("cliente_id")), phone)


def build_referral_edges(clients: DataFrame) -> DataFrame:
    """Build distinct edges from client (``node``) to referrer (``parent``), excluding self-referrals."""
    edges = filter_with_phone_key(clients, "tel_indicacao").select(
        F.col("cliente_id").alias("node"), _referrer_key().alias("parent")
    )
    return materialize(edges.dropna().distinct())


def resolve_referral_chains(clients: DataFrame) -> DataFrame:
    """Return each client's parent (the referrer with the lowest phone key) and root, which is null for circular chains."""
    by_phone = filter_with_phone_key(clients, "tel_indicacao").groupBy(
        F.col("cliente_id").alias("node")
    )
    parents = materialize(by_phone.agg(F.min(_referrer_key()).alias("parent")))
    referred_nodes = find_roots(parents.filter(F.isnotnull("parent"))).drop(
        "opens_ring"
    )
    root_nodes = parents.filter(F.isnull("parent")).withColumns(
        {"root": F.col("node"), "depth": F.lit(0)}
    )
    all_nodes = referred_nodes.unionByName(root_nodes).withColumn(
        "is_circular", F.isnull("root")
    )
    return all_nodes.withColumnsRenamed(
        {"node": "cliente_id", "parent": "parent_id", "root": "root_id"}
    )


def compute_downline_value(clients: DataFrame, priced_sales: DataFrame) -> DataFrame:
    """Aggregate client counts and revenue over each referrer's direct and indirect referrals."""
    return aggregate_descendants(
        build_referral_edges(clients),
        compute_lifetime_spend(priced_sales).toDF("node", "weight"),
    ).select(
        F.col("node").alias("telefone_padrinho"),
        F.col("children").alias("direct_clients"),
        F.col("descendants").alias("downline_clients"),
        "levels",
        money("weight").alias("downline_revenue"),
    )


def compute_pagerank(clients: DataFrame) -> DataFrame:
    """Run PageRank on client-to-referrer edges, so that referring an influential referrer raises a phone's score."""
    edges = build_referral_edges(clients).toDF("source", "target")
    return page_rank(edges, INFLUENCE_ITERATIONS, INFLUENCE_DAMPING).toDF(
        "telefone", "direct_clients", "score"
    )


def compare_referred_and_direct(
    registrations: DataFrame, priced_sales: DataFrame
) -> DataFrame:
    """Compare buyers, repeat buyers and revenue for referred and direct clients, by month of first registration."""
    return (
        filter_with_phone_key(registrations, "tel_indicacao", "signup_time")
        .groupBy("cliente_id")
        .agg(
            month_of(F.min("signup_time")).alias("signup_month"),
            (F.count(_referrer_key()) > 0).alias("is_referred"),
        )
        .join(aggregate_sales_by_phone(priced_sales), "cliente_id", "left")
        .groupBy("signup_month", "is_referred")
        .agg(
            F.count("*").alias("clients"),
            F.count("qtd").alias("buyers"),
            F.count_if(F.to_date("first_sale") < F.to_date("last_sale")).alias(
                "repeat_buyers"
            ),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("revenue_per_client", ratio("revenue", "clients"))
    )
