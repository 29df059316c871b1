"""Forecast each service's daily revenue four weeks ahead.

A linear trend is fitted to each service's weekly totals by exponentially weighted least squares, and
its slope is shrunk towards zero according to its signal-to-noise ratio. A single service's daily
revenue is too noisy to estimate weekly seasonality, so seasonality is pooled across all services.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.dates import date_literal, days_before
from caderneta.functions.money import money_or_zero
from caderneta.operators.frames import select_with_barrier
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize

DAYS_PER_WEEK = 7
FORECAST_WEEKS = 4
BASELINE_WEEKS = 4

# Half-lives, in weeks, of the observation weights for the trend and the weekly seasonality.
TREND_HALF_LIFE = 4
PATTERN_HALF_LIFE = 26

# A slope this many standard errors from zero is shrunk by half.
SLOPE_EVIDENCE = 2.0


def forecast_service_revenue(
    priced_sales: DataFrame, prices: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``forecast``, same-weekday ``baseline`` and ``actual`` per listed service and day after ``cutoff``."""
    age, days_ahead = F.col("age"), F.col("ahead")
    sales = select_with_barrier(
        priced_sales,
        "servico",
        days_before("data_venda", cutoff).alias("age"),
        "valor_faturamento",
    )
    totals = (
        sales.dropna()
        .groupBy("servico", age)
        .agg(F.sum("valor_faturamento").alias("revenue"))
    )
    daily_revenue = materialize(
        lookup_join(totals, prices.select("servico"), ["servico"], "left_semi")
    )
    history = daily_revenue.filter(age >= 0)

    baseline_totals = _sum_by_weekday(
        F.when(age < BASELINE_WEEKS * DAYS_PER_WEEK, F.col("revenue"))
    )
    services = history.groupBy("servico").agg(
        (F.max(age) + 1).alias("days_known"), baseline_totals.alias("by_weekday")
    )
    forecast_days = (
        services.join(_fit_trends(history, services), "servico")
        .withColumn("pattern", _compute_weekly_seasonality(history).scalar())
        .withColumn(
            "ahead",
            F.explode(F.sequence(F.lit(1), F.lit(FORECAST_WEEKS * DAYS_PER_WEEK))),
        )
        .withColumn("age", -days_ahead.cast("long"))
    )
    # Weeks are indexed backwards in time; the midpoint of week 0 is three days before the cutoff.
    weekly_trend = F.col("level") + F.col("slope") * (
        (age - DAYS_PER_WEEK // 2) / DAYS_PER_WEEK - F.col("centre")
    )
    weekday = F.pmod(-days_ahead, DAYS_PER_WEEK)
    return forecast_days.join(daily_revenue, ["servico", "age"], "left").select(
        "servico",
        F.date_add(date_literal(cutoff), days_ahead).alias("forecast_date"),
        money_or_zero("revenue").alias("actual"),
        (F.get("by_weekday", weekday) / BASELINE_WEEKS).alias("baseline"),
        (F.greatest(weekly_trend, F.lit(0)) * F.get("pattern", weekday)).alias(
            "forecast"
        ),
    )


def _sum_by_weekday(amount: Column) -> Column:
    """Aggregate ``amount`` into an array of seven totals, starting at the cutoff's weekday and going backwards."""
    totals = (
        F.sum(F.when(F.col("age") % DAYS_PER_WEEK == day, amount))
        for day in range(DAYS_PER_WEEK)
    )
    return F.array(*(F.zeroifnull(total).cast("double") for total in totals))


def _compute_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Return a single row with each weekday's share of the recency-weighted revenue."""
    weighted = F.greatest("revenue", F.lit(0)) * F.pow(
        F.lit(0.5), F.floor(F.col("age") / DAYS_PER_WEEK) / PATTERN_HALF_LIFE
    )
    totals = history.agg(
        _sum_by_weekday(weighted).alias("days"), F.sum(weighted).alias("week")
    )
    return totals.select(
        F.transform(
            "days", lambda day_total: F.zeroifnull(F.try_divide(day_total, "week"))
        )
    )


def _fit_trends(history: DataFrame, services: DataFrame) -> DataFrame:
    """Fit each service's weekly revenue ``level`` at week ``centre`` and its shrunk ``slope`` per week back in time.

    All weeks since the first sale are included, with 0 for those without sales. The earliest week may
    be partial, in which case it is down-weighted.
    """
    week = F.col("week")
    days_known = F.col("days_known")
    weight = F.col("weight")
    rate = F.col("rate")
    totals = history.groupBy(
        "servico", F.floor(F.col("age") / DAYS_PER_WEEK).alias("week")
    ).agg(F.sum("revenue").alias("revenue"))
    weeks = services.withColumn(
        "week",
        F.explode(F.sequence(F.lit(0), F.floor((days_known - 1) / DAYS_PER_WEEK))),
    )
    coverage = F.least(days_known / DAYS_PER_WEEK - week, F.lit(1.0))
    points = weeks.join(totals, ["servico", "week"], "left").withColumns(
        {
            "rate": F.zeroifnull("revenue") / coverage,
            "weight": coverage**2 * F.pow(F.lit(0.5), week / TREND_HALF_LIFE),
        }
    )

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def covariance(x: Column, y: Column) -> Column:
        return mean(x * y) - mean(x) * mean(y)

    slope = F.try_divide(covariance(week, rate), covariance(week, week))
    explained_variance = slope * covariance(week, rate)
    signal = explained_variance * F.greatest(F.sum(weight) / mean(weight) - 2, F.lit(0))
    noise = SLOPE_EVIDENCE**2 * F.greatest(
        covariance(rate, rate) - explained_variance, F.lit(0)
    )
    shrunk_slope = F.zeroifnull(slope * F.try_divide(signal, signal + noise))
    return points.groupBy("servico").agg(
        mean(rate).alias("level"),
        mean(week).alias("centre"),
        shrunk_slope.alias("slope"),
    )
