"""Streaming aggregations of priced sales: daily revenue, client metrics and monthly goal progress."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.business import client_status
from caderneta.functions.dates import day_period, days_before
from caderneta.functions.money import money_sum
from caderneta.models.marts import aggregate_sales_by_phone
from caderneta.operators.frames import select_with_barrier
from caderneta.report.goals import get_monthly_goals, percent_reached
from caderneta.streaming.runner import (
    LARGE_STATE_CONFIG,
    SMALL_STATE_CONFIG,
    StreamRunner,
)

DAILY_TABLE = "live_daily_revenue"
CLIENTS_TABLE = "live_client_totals"
PROGRESS_TABLE = "live_goal_progress"
GOAL_ALERTS_TABLE = "live_goal_alerts"

_MONTH_KEYS = ["ano", "mes"]


def maintain_daily_revenue(runner: StreamRunner, priced_sales: DataFrame) -> DataFrame:
    """Maintain and return sale counts and revenue per day and period of day. The date range bounds the table size."""
    table = runner.warehouse.table(DAILY_TABLE)
    totals = (
        select_with_barrier(priced_sales, "data_venda", "valor_faturamento")
        .groupBy(
            F.to_date("data_venda").alias("sale_date"),
            day_period(F.hour("data_venda")).alias("periodo_dia"),
        )
        .agg(F.count("*").alias("qtd"), money_sum("valor_faturamento").alias("revenue"))
    )
    runner.run(table.name, totals, table.replace, "complete", SMALL_STATE_CONFIG)
    return table.read()


def maintain_client_metrics(
    runner: StreamRunner, priced_sales: DataFrame, report_date: date
) -> DataFrame:
    """Upsert sales totals per phone number and return them with each client's status as of ``report_date``."""
    table = runner.warehouse.table(CLIENTS_TABLE, keys=["cliente_id"])
    totals = aggregate_sales_by_phone(priced_sales).filter(F.isnotnull("cliente_id"))
    metrics = totals.toDF(
        "cliente_id",
        "frequencia_visitas",
        "total_gasto_ltv",
        "primeira_visita",
        "ultima_visita",
    )
    # A replayed batch has the same totals. Write it anyway: the state store only updates when the batch is consumed.
    runner.run(
        table.name,
        metrics,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
        LARGE_STATE_CONFIG,
    )
    return table.read().withColumn(
        "status", client_status(days_before("ultima_visita", report_date))
    )


def maintain_goal_progress(
    runner: StreamRunner, priced_sales: DataFrame, goals: DataFrame
) -> DataFrame:
    """Maintain monthly goal progress, store one alert per goal reached, and return progress with alert counts."""
    progress = runner.warehouse.table(PROGRESS_TABLE)
    alerts = runner.warehouse.table(GOAL_ALERTS_TABLE)
    monthly_revenue = (
        select_with_barrier(priced_sales, "data_venda", "valor_faturamento")
        .dropna()
        .groupBy(F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes"))
        .agg(money_sum("valor_faturamento").alias("revenue"))
    )

    def update_progress(batch_df: DataFrame, batch_id: str) -> None:
        with_goals = batch_df.join(get_monthly_goals(goals), _MONTH_KEYS, "left")
        snapshot = progress.replace(
            with_goals.withColumn("percentual", percent_reached(F.col("revenue"))),
            batch_id,
        )
        reached_goals = snapshot.filter(F.col("revenue") >= F.col("meta"))
        if alerts.exists():
            reached_goals = reached_goals.join(alerts.read(), _MONTH_KEYS, "left_anti")
            if reached_goals.isEmpty():
                return
        alerts.append(reached_goals, batch_id)

    runner.run(
        progress.name, monthly_revenue, update_progress, "complete", SMALL_STATE_CONFIG
    )
    alert_counts = alerts.read().groupBy(*_MONTH_KEYS).agg(F.count("*").alias("alerts"))
    return progress.read().join(alert_counts, _MONTH_KEYS, "left").fillna(0, "alerts")
