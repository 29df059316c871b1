"""Service analytics: revenue rollups, hourly demand, sales mix, basket analysis and as-of pricing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.functions.dates import month_of, weekday_name
from caderneta.functions.money import money, money_or_zero, money_sum, ratio
from caderneta.models.staging import (
    SALE_COLUMNS,
    filter_with_phone_key,
    price_or_zero,
    with_price_totals,
)
from caderneta.operators import baskets
from caderneta.operators.frames import select_with_barrier, single_row, union_all
from caderneta.operators.joins import lookup_join, many_to_many_join
from caderneta.operators.lineage import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def rollup(sales: DataFrame, prices: DataFrame, clients: DataFrame) -> DataFrame:
    """Roll up sale lines from month, neighbourhood and service (level 3) to the grand total (level 0).

    To avoid expanding individual lines, each phone's sale count is weighted by its registrations per
    neighbourhood, and prices are applied after aggregation. Distinct sales need no distinct count by ID:
    above the neighbourhood level, each sale is counted only under its phone's alphabetically first neighbourhood.
    """
    dimensions = ["month_start", "bairro_cliente", "servico"]
    neighbourhoods = clients.groupBy("cliente_id", "bairro").agg(
        F.count("*").alias("registrations")
    )
    first_neighbourhoods = neighbourhoods.groupBy("cliente_id").agg(
        F.min("bairro").alias("first_home")
    )
    neighbourhoods = materialize(
        lookup_join(
            neighbourhoods, first_neighbourhoods, ["cliente_id"], "inner", costly=True
        )
    )
    grouped_sales = sales.groupBy(
        "cliente_id", month_of("data_venda").alias("month_start"), "servico"
    )
    count = F.col("count")
    base_counts = (
        many_to_many_join(
            grouped_sales.count(), neighbourhoods, ["cliente_id"], costly=True
        )
        .withColumnRenamed("bairro", "bairro_cliente")
        .groupBy(*dimensions)
        .agg(
            F.sum(count * F.coalesce("registrations", F.lit(1))).alias("copies"),
            F.sum(count).alias("sales"),
            F.sum(
                F.when(F.col("bairro_cliente").eqNullSafe(F.col("first_home")), count)
            ).alias("first_home_sales"),
        )
    )

    def sum_priced_rows(count_column: str) -> Column:
        return F.zeroifnull(F.sum(F.col(count_column) * F.col("priced_rows")))

    distinct_sales = F.when(
        F.grouping("bairro_cliente") == 0, sum_priced_rows("sales")
    ).otherwise(sum_priced_rows("first_home_sales"))
    return (
        # Add an all-null row so the grand total is emitted even when there are no sales.
        union_all(
            with_price_totals(base_counts, prices), single_row(sales.sparkSession)
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            sum_priced_rows("copies").alias("line_count"),
            distinct_sales.alias("distinct_sales"),
            money_or_zero(F.sum(F.col("copies") * F.col("priced_revenue"))).alias(
                "revenue"
            ),
        )
        .filter((F.col("line_count") > 0) | (F.col("level") == 0))
        .select("level", *dimensions, "line_count", "distinct_sales", "revenue")
    )


def compute_hourly_demand(priced_sales: DataFrame) -> DataFrame:
    """Aggregate sales, revenue and distinct clients for each of the 168 hours of the week."""
    slot = F.col("slot")
    hour_of_week = (F.dayofweek("data_venda") - 1) * _HOURS_PER_DAY + F.hour(
        "data_venda"
    )
    per_phone = (
        select_with_barrier(
            priced_sales, hour_of_week.alias("slot"), "cliente_id", "valor_faturamento"
        )
        .filter(slot.isNotNull())
        .groupBy(slot, "cliente_id")
        .agg(F.count("*").alias("qtd"), F.sum("valor_faturamento").alias("revenue"))
    )
    all_slots = priced_sales.sparkSession.range(
        0, _HOURS_PER_WEEK, numPartitions=1
    ).toDF("slot")
    return (
        union_all(per_phone, all_slots)
        .groupBy(slot)
        .agg(
            F.zeroifnull(F.sum("qtd")).alias("qtd"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
            F.count_if(F.col("cliente_id") != "").alias("clients"),
        )
        .select(
            weekday_name((slot / _HOURS_PER_DAY).cast("int") + 1).alias(
                "dia_da_semana"
            ),
            (slot % _HOURS_PER_DAY).alias("hora_do_dia"),
            "qtd",
            "revenue",
            "clients",
            ratio("qtd", F.sum("qtd").over(Window.partitionBy())).alias("share"),
        )
    )


def compute_monthly_mix(priced_sales: DataFrame) -> DataFrame:
    """Compute each service's monthly sales, revenue share, sales rank and month-over-month revenue change.

    Service names are free text, so their cardinality per month is unbounded. Ranks and monthly totals are
    therefore computed over each month's distinct sale counts, which keeps window partitions small.
    """
    month = F.col("month_start")
    revenue = F.col("revenue")
    tie_count = F.col("tied")
    service_window = Window.partitionBy("servico").orderBy(month)
    month_window = Window.partitionBy(month)
    previous_revenue = F.when(
        F.add_months(F.lag(month).over(service_window), 1) == month,
        F.lag(revenue).over(service_window),
    )
    monthly_sales = materialize(
        select_with_barrier(
            priced_sales,
            month_of("data_venda").alias("month_start"),
            "servico",
            "valor_faturamento",
        )
        .dropna()
        .groupBy(month, "servico")
        .agg(F.count("*").alias("qtd"), money_sum("valor_faturamento").alias("revenue"))
        .withColumn("revenue_change", money(revenue - F.zeroifnull(previous_revenue)))
    )
    ranks = (
        monthly_sales.groupBy(month, "qtd")
        .agg(F.count("*").alias("tied"), F.sum(revenue).alias("revenue"))
        .select(
            month,
            "qtd",
            (
                F.sum(tie_count).over(month_window.orderBy(F.desc("qtd")))
                - tie_count
                + 1
            ).alias("sales_rank"),
            F.sum(revenue).over(month_window).alias("month_revenue"),
        )
    )
    share = ratio(revenue, "month_revenue").alias("revenue_share")
    ranked = lookup_join(monthly_sales, ranks, ["month_start", "qtd"])
    return ranked.select(
        month, "servico", "qtd", revenue, share, "sales_rank", "revenue_change"
    )


def compute_service_pair_lift(sales: DataFrame) -> DataFrame:
    """Compute lift for each pair of services bought together, treating each phone and day as a basket."""
    items = filter_with_phone_key(
        sales, F.to_date("data_venda").alias("day"), F.col("servico").alias("item")
    )
    itemsets = baskets.build_itemsets(
        items.filter(F.isnotnull("day") & (F.col("item") != "")), ["cliente_id", "day"]
    )
    item_counts = baskets.count_items(itemsets)
    pairs = baskets.count_item_pairs(itemsets).toDF(
        "servico_a", "servico_b", "baskets_both"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"servico_{side}", f"baskets_{side}"),
            [f"servico_{side}"],
            costly=True,
        )
    lift = ratio("baskets_both", "baskets_a") * ratio(
        baskets.count_baskets(itemsets).scalar(), "baskets_b"
    )
    return pairs.select(
        "servico_a",
        "servico_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def join_prices_as_of(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each sale to the latest price set on or before its date, defaulting to 0.00.

    Each service's prices are converted to non-overlapping validity periods, so a sale matches at most one.
    """
    periods = (
        prices.dropna()
        .groupBy("servico", F.col("data_criacao").alias("price_date"))
        .agg(F.max("valor").alias("valor"))
        .withColumn(
            "replaced_on",
            F.lead("price_date").over(
                Window.partitionBy("servico").orderBy("price_date")
            ),
        )
    )
    sale_date = F.to_date("data_venda")
    is_valid = (sale_date >= F.col("price_date")) & (
        F.isnull("replaced_on") | (sale_date < F.col("replaced_on"))
    )
    priced_sales = lookup_join(sales, periods, ["servico"], condition=is_valid)
    return priced_sales.select(
        *SALE_COLUMNS, "price_date", price_or_zero("valor").alias("valor_faturamento")
    )
