"""Data quality audits that find spreadsheet errors and measure their impact on the marts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.dates import month_of
from caderneta.functions.money import money_sum
from caderneta.functions.parsing import (
    try_amount,
    try_date,
    try_price,
    try_time,
    try_whole_number,
)
from caderneta.functions.text import phone_key
from caderneta.models.marts import aggregate_sales_by_phone, count_registrations
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.frames import select_with_barrier, combine_by_key, union_all
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize
from caderneta.operators.similarity import fuzzy_match_names
from caderneta.operators.timelines import find_events_within_gap

# Length of the area code and number, excluding any country or carrier prefix.
LOCAL_PHONE_DIGITS = 11
MAX_SPELLING_EDITS = 3
RESUBMIT_SECONDS = 120

# The frequent-items sketch has a maximum error of 0.022% of all rows, well below this threshold.
SHARED_PHONE_SHARE = 0.0015
_MAX_TRACKED_PHONES = 10_000


def _try_phone(text: str) -> Column:
    return F.nullif(phone_key(text), F.lit(""))


# Parser for each audited column; a null result means the value could not be parsed.
_COLUMN_PARSERS = {
    "raw_clientes": {
        "telefone": _try_phone,
        "tel_indicacao": _try_phone,
        "data_nascimento": try_date,
    },
    "raw_vendas": {"telefone": _try_phone, "data_hora": try_time},
    "raw_precos": {"data_criacao": try_date, "valor": try_price},
    "raw_metas": {"mes": try_whole_number, "ano": try_whole_number, "meta": try_amount},
}


def audit_cell_quality(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count null and unparseable keys, dates and amounts, scanning each raw table once."""
    row_count, reports = F.count("*"), []
    for table, parsers in _COLUMN_PARSERS.items():
        counts = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - F.count(column)).alias("null_count"),
                (F.count(column) - F.count(parse(column))).alias("invalid_count"),
            )
            for column, parse in parsers.items()
        ]
        reports.append(
            read_raw(table)
            .agg(F.array(*counts).alias("counts"))
            .select(F.inline("counts"))
        )
    return union_all(*reports)


def audit_join_fanout(sales_with_totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Measure how fan-out in the price and registration joins inflates monthly row counts and revenue."""
    row_count = F.col("priced_rows")
    revenue = F.col("priced_revenue")
    fanout = F.coalesce("registrations", F.lit(1))
    return (
        sales_with_totals.groupBy(
            "cliente_id", month_of("data_venda").alias("month_start")
        )
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum(row_count).alias("priced_rows"),
            F.sum(revenue).alias("priced_revenue"),
        )
        .join(count_registrations(clients), "cliente_id", "left")
        .groupBy("month_start")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(row_count).alias("priced_rows"),
            money_sum(revenue).alias("priced_revenue"),
            F.sum(row_count * fanout).alias("mart_rows"),
            money_sum(revenue * fanout).alias("mart_revenue"),
            money_sum(F.when(F.isnull("registrations"), revenue).otherwise(0)).alias(
                "unmatched_revenue"
            ),
        )
    )


def find_unregistered_phones(priced_sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Find phones with sales but no registration, and suggest a registered phone that differs only by prefix."""
    phone = F.col("cliente_id")
    registered = filter_with_phone_key(clients).distinct()
    unregistered = (
        aggregate_sales_by_phone(priced_sales)
        .filter(phone != "")
        .join(registered, "cliente_id", "left_anti")
    )
    local_number = F.when(
        F.length(phone) >= LOCAL_PHONE_DIGITS, F.right(phone, F.lit(LOCAL_PHONE_DIGITS))
    ).alias("local")
    suggestions = registered.groupBy(local_number).agg(
        F.min(phone).alias("suggested_id")
    )
    return lookup_join(
        unregistered.select("*", local_number), suggestions, ["local"], costly=True
    ).drop("local")


def find_unpriced_services(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Find services sold without a valid price, and suggest the closest priced name by edit distance."""
    sale_counts = (
        select_with_barrier(sales, "servico")
        .groupBy("servico")
        .agg(F.count("*").alias("qtd"))
    )
    price_counts = prices.groupBy("servico").agg(F.count("valor").alias("prices"))
    services = materialize(
        combine_by_key([sale_counts, price_counts], ["servico"]).filter(
            F.isnotnull("servico")
        )
    )
    is_priced = F.zeroifnull("prices") > 0
    unpriced = services.filter(F.isnotnull("qtd") & ~is_priced).withColumnRenamed(
        "servico", "text"
    )
    matches = fuzzy_match_names(
        unpriced,
        services.filter(is_priced).withColumnRenamed("servico", "name"),
        MAX_SPELLING_EDITS,
    )
    return unpriced.join(matches, "text", "left").select(
        F.col("text").alias("servico"),
        F.when(F.isnull("prices"), "not_listed").otherwise("bad_price").alias("reason"),
        "qtd",
        F.col("name").alias("suggestion"),
        "edits",
    )


def find_duplicate_submissions(sales: DataFrame) -> DataFrame:
    """Find likely duplicate form submissions: sales repeating a phone and service within ``RESUBMIT_SECONDS``."""
    valid_sales = filter_with_phone_key(sales, "servico", "data_venda").dropna()
    return find_events_within_gap(
        valid_sales, ["cliente_id", "servico"], "data_venda", RESUBMIT_SECONDS
    )


def find_shared_phones(
    sales: DataFrame, min_share: float = SHARED_PHONE_SHARE
) -> DataFrame:
    """Find phone keys with an estimated ``min_share`` of sales or more, using a sketch to avoid a shuffle by phone."""
    phone = F.col("cliente_id")
    top_phones = F.call_function(
        "approx_top_k", phone, F.lit(int(1 / min_share) + 1), F.lit(_MAX_TRACKED_PHONES)
    )
    return (
        sales.agg(top_phones.alias("frequent"), F.count(phone).alias("total_rows"))
        .select(
            F.inline("frequent").alias("cliente_id", "estimated_rows"), "total_rows"
        )
        .filter(
            phone.isNotNull()
            & (F.col("estimated_rows") >= min_share * F.col("total_rows"))
        )
    )
