"""Progress toward the monthly revenue goals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.money import money, money_or_zero, ratio
from caderneta.operators.frames import union_all
from caderneta.report.periods import rounded_ticket

# Colours of the progress bar.
REACHED_COLOUR = "#4caf50"
PENDING_COLOUR = "#ff9800"

PROGRESS_COLUMNS = (
    "meta",
    "faturamento_mes",
    "percentual",
    "falta_valor",
    "cortes_restantes",
    "largura_barra",
    "cor_barra",
)


def percent_reached(revenue: Column) -> Column:
    """Return ``revenue`` as an unrounded percentage of the ``meta`` column."""
    return ratio(100 * revenue, "meta")


def get_current_goal(goals: DataFrame, report_date: date) -> DataFrame:
    """Return the report month's maximum ``meta``, with ``goal_unreadable`` set if all its amounts are null."""
    return (
        goals.filter(
            (F.col("mes") == report_date.month) & (F.col("ano") == report_date.year)
        )
        .groupBy(*business_key(goals))
        .agg(
            F.max("meta").alias("meta"),
            F.bool_and(F.isnull("meta")).alias("goal_unreadable"),
        )
    )


def with_progress(metrics: DataFrame) -> DataFrame:
    """Add ``ticket_medio``, ``meta_status`` and the progress columns to period totals and a current goal.

    The number of sales still needed uses the average ticket as shown in the report, rounded to cents.
    """
    goal = F.col("meta")
    revenue = F.col("faturamento_mes")
    ticket = F.col("ticket_medio")
    with_status = metrics.withColumns(
        {
            "ticket_medio": rounded_ticket(),
            "faturamento_mes": money_or_zero("valor_mes"),
            "meta_status": F.when(F.col("goal_unreadable"), "error")
            .when(goal > 0, "ok")
            .otherwise("undefined"),
        }
    )
    shortfall = F.greatest(goal - revenue, F.lit(0))
    percent = percent_reached(revenue)
    progress = {
        "percentual": percent,
        "falta_valor": money(shortfall),
        "cortes_restantes": F.when(
            ticket > 0, F.call_function("div", shortfall, ticket)
        ).otherwise(0),
        "largura_barra": F.least(percent, F.lit(100.0)),
        "cor_barra": F.when(revenue >= goal, REACHED_COLOUR).otherwise(PENDING_COLOUR),
    }
    has_goal = F.col("meta_status") == "ok"
    return with_status.withColumns(
        {name: F.when(has_goal, value) for name, value in progress.items()}
    )


def get_monthly_goals(goals: DataFrame) -> DataFrame:
    """Return the maximum positive ``meta`` for each valid calendar month."""
    valid_goals = goals.filter(
        F.col("mes").between(1, 12)
        & F.col("ano").between(1, 9999)
        & (F.col("meta") > 0)
    )
    return valid_goals.groupBy("ano", "mes").agg(F.max("meta").alias("meta"))


def compute_monthly_attainment(daily_totals: DataFrame, goals: DataFrame) -> DataFrame:
    """Compare revenue to the goal for every month that has either, and find the day the goal was reached."""
    month_window = Window.partitionBy("ano", "mes")
    goal = F.col("meta")
    revenue = F.col("revenue")
    daily_revenue = daily_totals.select(
        F.year("day").alias("ano"), F.month("day").alias("mes"), "day", "valor"
    )
    return (
        union_all(daily_revenue, get_monthly_goals(goals))
        .withColumns(
            {
                "meta": F.max(goal).over(month_window),
                "so_far": F.sum("valor").over(month_window.orderBy("day")),
            }
        )
        .groupBy("ano", "mes", goal)
        .agg(
            money_or_zero(F.sum("valor")).alias("revenue"),
            F.min(F.when(F.col("so_far") >= goal, F.col("day"))).alias("reached_on"),
        )
        .select(
            "ano",
            "mes",
            goal,
            revenue,
            percent_reached(revenue).alias("percentual"),
            money(F.when(revenue >= goal, 0).otherwise(goal - revenue)).alias(
                "falta_valor"
            ),
            "reached_on",
        )
    )
