"""Revenue and sale counts for yesterday, this week and this month."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.dates import date_literal, is_midnight, month_of
from caderneta.functions.money import (
    money,
    money_or_zero,
    money_sum,
    ratio,
    rounded_ratio,
)
from caderneta.operators.frames import fill_missing_periods, select_with_barrier
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize

# Column suffix and label of each period, in report order.
PERIODS = {"ontem": "Ontem", "semana": "Semana Atual", "mes": "Mês Atual"}
PERIOD_COLUMNS = tuple(
    f"{measure}_{period}" for period in PERIODS for measure in ("valor", "qtd")
)


def compute_period_totals(priced_sales: DataFrame, report_date: date) -> DataFrame:
    """Aggregate ``period_measures`` per business in a single pass."""
    keys = business_key(priced_sales)
    sales = select_with_barrier(
        priced_sales, "data_venda", "valor_faturamento", keep=keys
    )
    return sales.groupBy(*keys).agg(*period_measures(report_date))


def roll_up_totals(subtotals: DataFrame) -> DataFrame:
    """Roll up finer-grained ``period_measures`` to the per-business totals of ``compute_period_totals``."""
    amount_cols = ["faturamento_total", *(f"valor_{period}" for period in PERIODS)]
    count_cols = ["total_vendas", *(f"qtd_{period}" for period in PERIODS)]
    return subtotals.groupBy(*business_key(subtotals)).agg(
        *(money_sum(name).alias(name) for name in amount_cols),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
    )


def period_measures(report_date: date) -> list[Column]:
    """Build aggregates over priced sales: ``total_vendas``, ``faturamento_total``, and revenue and count per period.

    "Yesterday" matches only yesterday's midnight timestamp, not the whole day, so it counts sales
    entered without a time. ``backfill`` also reports the full-day totals. Weeks start on
    Monday, and the week and month include prepaid sales dated after the report.
    """
    sold_at = F.col("data_venda")
    revenue = F.col("valor_faturamento")
    week_start = report_date - timedelta(days=report_date.weekday())
    period_filters = {
        "ontem": sold_at
        == date_literal(report_date - timedelta(days=1)).cast("timestamp_ntz"),
        "semana": F.datediff(F.to_date(sold_at), date_literal(week_start)).between(
            0, 6
        ),
        "mes": month_of(sold_at) == date_literal(report_date.replace(day=1)),
    }
    measures = [
        F.count("*").alias("total_vendas"),
        money_sum(revenue).alias("faturamento_total"),
    ]
    for period, condition in period_filters.items():
        measures.append(
            money_sum(F.when(condition, revenue).otherwise(0)).alias(f"valor_{period}")
        )
        measures.append(F.count_if(condition).alias(f"qtd_{period}"))
    return measures


def rounded_ticket() -> Column:
    """Return the average ticket from ``compute_period_totals``, rounded to cents as shown in the report."""
    return money(
        rounded_ratio(
            F.col("faturamento_total"), F.col("total_vendas").cast("decimal(16,0)"), 2
        )
    )


def select_wide_totals(totals: DataFrame) -> DataFrame:
    """Select the unrounded average ticket and the period columns from the output of ``compute_period_totals``."""
    ticket = ratio("faturamento_total", "total_vendas").alias("ticket_medio")
    return totals.select(*business_key(totals), ticket, *PERIOD_COLUMNS)


def long(totals: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_period_totals`` to one labelled row per period."""
    period_structs = [
        F.struct(
            F.lit(label).alias("periodo"),
            F.lit(position).alias("posicao"),
            F.col(f"valor_{period}").alias("valor"),
            F.col(f"qtd_{period}").alias("qtd"),
        )
        for position, (period, label) in enumerate(PERIODS.items(), start=1)
    ]
    return totals.select(*business_key(totals), F.inline(F.array(*period_structs)))


def compute_daily_totals(priced_sales: DataFrame) -> DataFrame:
    """Aggregate ``qtd`` and ``valor`` per ``day`` with sales, plus subtotals for sales timestamped at midnight."""
    revenue = F.col("valor_faturamento")
    at_midnight = is_midnight("data_venda")
    return (
        select_with_barrier(priced_sales, "data_venda", revenue)
        .filter(F.isnotnull("data_venda"))
        .groupBy(F.to_date("data_venda").alias("day"))
        .agg(
            F.count("*").alias("qtd"),
            F.sum(revenue).alias("valor"),
            F.count_if(at_midnight).alias("midnight_qtd"),
            F.sum(F.when(at_midnight, revenue).otherwise(0)).alias("midnight_valor"),
        )
    )


def with_restated_totals(log: DataFrame, priced_sales: DataFrame) -> DataFrame:
    """Add ``restated_`` period totals, recomputed from current sales for each row's ``data_referencia``.

    They follow the rules of ``period_measures``, so they differ from the logged ones only if the sales have changed.
    """
    daily_totals = materialize(compute_daily_totals(priced_sales))
    report_date = F.col("data_referencia")
    periods = {
        "ontem": (F.date_sub(report_date, 1), F.col("day"), "midnight_"),
        "semana": (F.trunc(report_date, "week"), F.trunc("day", "week"), ""),
        "mes": (F.trunc(report_date, "month"), F.trunc("day", "month"), ""),
    }
    for period, (logged_start, start, prefix) in periods.items():
        totals = daily_totals.groupBy(start.alias("start")).agg(
            *(F.sum(prefix + name).alias(name) for name in ("valor", "qtd"))
        )
        log = lookup_join(
            log.withColumn("start", logged_start), totals, ["start"]
        ).select(
            *log.columns,
            money_or_zero("valor").alias(f"restated_valor_{period}"),
            F.zeroifnull("qtd").alias(f"restated_qtd_{period}"),
        )
    return log


def backfill(priced_sales: DataFrame, report_date: date) -> DataFrame:
    """Compute period metrics for every day up to ``report_date``, using only sales dated before that day.

    The windows run over one row per calendar day.
    """

    def sum_preceding(measure: str, *partition_cols: Column) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(measure).over(window)

    periods = {
        "ontem": lambda measure: F.lag(f"midnight_{measure}").over(
            Window.orderBy("day")
        ),
        "dia_anterior": lambda measure: F.lag(measure).over(Window.orderBy("day")),
        "semana": lambda measure: sum_preceding(measure, F.trunc("day", "week")),
        "mes": lambda measure: sum_preceding(measure, F.trunc("day", "month")),
    }
    columns = [
        F.col("day").alias("data_referencia"),
        ratio(sum_preceding("valor"), sum_preceding("qtd")).alias("ticket_medio"),
    ]
    for period, compute_total in periods.items():
        columns.append(money_or_zero(compute_total("valor")).alias(f"valor_{period}"))
        columns.append(F.zeroifnull(compute_total("qtd")).alias(f"qtd_{period}"))
    return fill_missing_periods(
        compute_daily_totals(priced_sales), "day", report_date
    ).select(*columns)
