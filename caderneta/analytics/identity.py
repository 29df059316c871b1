"""Change history per phone and identity resolution across phones, derived from repeated registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.analytics.value import compute_lifetime_spend
from caderneta.functions.money import money_or_zero
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.graphs import connected_components
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize
from caderneta.operators.timelines import build_validity_periods
from caderneta.session import run_concurrently


def versions(registrations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each phone's name and neighbourhood, with validity periods."""
    snapshots = (
        filter_with_phone_key(registrations, "signup_time", "nome", "bairro")
        .filter(F.isnotnull("signup_time"))
        .groupBy("cliente_id", "signup_time")
        .agg(F.max(F.struct("nome", "bairro")).alias("details"))
    )
    periods = build_validity_periods(snapshots, "cliente_id", "signup_time", "details")
    return periods.select(
        "cliente_id", "version_no", "details.*", "valid_from", "valid_to"
    )


def resolve_identities(clients: DataFrame, priced_sales: DataFrame) -> DataFrame:
    """Assign one ``person_id`` to phones connected by a matching name and birth date, and sum each person's spend.

    Each phone in a matching group gets an edge to the group's lowest phone key rather than to every other phone.
    """
    match_keys = ["nome", "data_nascimento"]
    phone = F.col("cliente_id")
    registered = materialize(filter_with_phone_key(clients, *match_keys).distinct())
    candidates = registered.filter(
        (F.col("nome") != "") & F.isnotnull("data_nascimento")
    )
    groups = candidates.groupBy(*match_keys).agg(
        F.min(phone).alias("other"), F.count("*").alias("phones")
    )
    edges = lookup_join(
        candidates, groups.filter(F.col("phones") > 1), match_keys, "inner"
    ).filter(phone != F.col("other"))
    components, spend = run_concurrently(
        clients.sparkSession,
        lambda: connected_components(edges.select(phone.alias("node"), "other")),
        lambda: materialize(compute_lifetime_spend(priced_sales)),
    )
    phones = materialize(
        registered.select(phone)
        .distinct()
        .join(components.withColumnRenamed("node", "cliente_id"), "cliente_id", "left")
        .join(spend, "cliente_id", "left")
        .select(phone, F.coalesce("component", phone).alias("person_id"), "spend")
    )
    totals = phones.groupBy("person_id").agg(
        F.count("*").alias("phones"),
        money_or_zero(F.sum("spend")).alias("person_spend"),
    )
    return lookup_join(phones, totals, ["person_id"]).select(
        phone, "person_id", "phones", "person_spend"
    )
