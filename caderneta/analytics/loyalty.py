"""Client retention, visit frequency and churn."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caderneta.business import MISSING_AFTER_DAYS
from caderneta.functions.columns import most_common
from caderneta.functions.dates import date_literal, days_before, month_of
from caderneta.functions.money import money_sum, ratio
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.frames import fill_missing_periods

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def select_purchases(sales: DataFrame, end_date: date, *columns: str) -> DataFrame:
    """Select ``cliente_id``, ``day`` and ``columns`` from sales with a phone key, dated on or before ``end_date``."""
    return filter_with_phone_key(
        sales, F.to_date("data_venda").alias("day"), *columns
    ).filter(F.col("day") <= date_literal(end_date))


def visit_days(priced_sales: DataFrame, end_date: date) -> DataFrame:
    """Aggregate ``spend`` by buyer and ``day`` through ``end_date``, limiting each buyer to one row per day."""
    purchases = select_purchases(priced_sales, end_date, "valor_faturamento")
    return purchases.groupBy("cliente_id", "day").agg(
        F.sum("valor_faturamento").alias("spend")
    )


def lapsed(
    clients: DataFrame, sales_with_totals: DataFrame, report_date: date
) -> DataFrame:
    """Return registered clients who have lapsed, with their spend and most purchased service."""
    buyers = (
        filter_with_phone_key(
            sales_with_totals, "data_venda", "servico", "priced_revenue"
        )
        .groupBy("cliente_id", "servico")
        .agg(
            F.count("*").alias("qtd"),
            F.sum("priced_revenue").alias("spend"),
            F.max("data_venda").alias("last_sale"),
        )
        .groupBy("cliente_id")
        .agg(
            F.to_date(F.max("last_sale")).alias("last_visit"),
            days_before(F.max("last_sale"), report_date).alias("days_away"),
            money_sum("spend").alias("spend"),
            most_common("servico", "qtd").alias("usual_service"),
        )
    )
    names = (
        filter_with_phone_key(clients, "nome")
        .groupBy("cliente_id")
        .agg(F.max("nome").alias("nome"))
    )
    return names.join(
        buyers.filter(F.col("days_away") > MISSING_AFTER_DAYS), "cliente_id"
    )


def compute_visit_intervals(sales: DataFrame, report_date: date) -> DataFrame:
    """Compute visit interval statistics and the expected next visit date for each returning client.

    Deduplicating by client and day bounds each window partition, regardless of how many sales a phone has.
    """
    median_gap = F.median("gap")
    return (
        select_purchases(sales, report_date)
        .distinct()
        .withColumn(
            "gap",
            F.datediff(
                "day",
                F.lag("day").over(Window.partitionBy("cliente_id").orderBy("day")),
            ),
        )
        .filter(F.isnotnull("gap"))
        .groupBy("cliente_id")
        .agg(
            (F.count("*") + 1).alias("visits"),
            F.avg("gap").alias("mean_gap"),
            median_gap.alias("median_gap"),
            F.max("gap").cast("long").alias("max_gap"),
            F.date_add(F.max("day"), F.ceil(median_gap).cast("int")).alias("next_due"),
        )
    )


def compute_cohort_activity(priced_sales: DataFrame, report_date: date) -> DataFrame:
    """Compute monthly active clients, retention and revenue for cohorts defined by month of first purchase."""
    month = F.col("month")
    cohort = F.col("cohort_month")
    report_month = F.col("shown")
    activity = (
        select_purchases(priced_sales, report_date, "valor_faturamento")
        .groupBy("cliente_id", month_of("day").alias("month"))
        .agg(F.sum("valor_faturamento").alias("revenue"))
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("cliente_id")))
        .groupBy(cohort, month)
        .agg(F.count("*").alias("clients"), F.sum("revenue").alias("revenue"))
    )
    # Explode each cohort's first month across all later months to propagate its size and fill inactive months.
    end_date = F.when(month == cohort, date_literal(report_date)).otherwise(month)
    cohort_size = F.sum(F.when(month == cohort, F.col("clients")))
    active_clients = F.sum(F.when(report_month == month, F.col("clients")).otherwise(0))
    cohort_age = (
        12 * (F.year(report_month) - F.year(cohort))
        + F.month(report_month)
        - F.month(cohort)
    )
    return (
        activity.withColumn(
            "shown", F.explode(F.sequence(month, end_date, F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy(cohort, cohort_age.alias("months_since"))
        .agg(
            cohort_size.alias("cohort_size"),
            active_clients.alias("active_clients"),
            ratio(active_clients, cohort_size).alias("retention"),
            money_sum(
                F.when(report_month == month, F.col("revenue")).otherwise(0)
            ).alias("revenue"),
        )
    )


def compute_monthly_retention(sales: DataFrame, report_date: date) -> DataFrame:
    """Count new, retained, reactivated and churned buyers month over month."""
    month = F.col("month_start")
    expected_month = F.col("expected")
    monthly_counts = (
        select_purchases(sales, report_date)
        .select("cliente_id", month_of("day").alias("month_start"))
        .distinct()
        .withColumn(
            "expected",
            F.add_months(
                F.lag(month).over(Window.partitionBy("cliente_id").orderBy(month)), 1
            ),
        )
        .groupBy(month)
        .agg(
            F.count("*").alias("active_clients"),
            F.count_if(expected_month.isNull()).alias("new_clients"),
            F.count_if(expected_month == month).alias("retained_clients"),
            F.count_if(expected_month < month).alias("returned_clients"),
        )
    )
    churned_count = F.lag("active_clients", 1, 0).over(Window.orderBy(month)) - F.col(
        "retained_clients"
    )
    return fill_missing_periods(
        monthly_counts, "month_start", report_date, "MONTH"
    ).withColumn("lost_clients", churned_count)


def estimate_active_clients(sales: DataFrame, report_date: date) -> DataFrame:
    """Estimate distinct buyers and active (non-lapsed) clients for each day.

    Builds one HyperLogLog sketch per day. The rolling count merges these sketches instead of client rows.
    """
    daily_buyers = F.when(
        F.col("day") == F.col("on_date"), F.hll_sketch_estimate("buyers")
    ).otherwise(0)
    estimates = (
        select_purchases(sales, report_date)
        .groupBy("day")
        .agg(F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("buyers"))
        .withColumn(
            "on_date",
            F.explode(F.sequence("day", F.date_add("day", MISSING_AFTER_DAYS))),
        )
        .groupBy("on_date")
        .agg(
            F.max(daily_buyers).alias("day_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_clients"),
        )
    )
    return fill_missing_periods(estimates, "on_date", report_date)
