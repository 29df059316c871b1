"""Combine all report figures into one row per business."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.business import MISSING, business_key
from caderneta.functions.dates import date_literal
from caderneta.functions.money import money_sum
from caderneta.models import marts
from caderneta.models.books import Books
from caderneta.operators.frames import select_with_barrier, combine_by_key
from caderneta.operators.lineage import materialize
from caderneta.report import goals, leaders, periods
from caderneta.session import run_concurrently


def combine_figures(
    report_date: date,
    vips: DataFrame,
    parts: Sequence[DataFrame],
    businesses: DataFrame | None,
) -> DataFrame:
    """Combine period totals, top performers, goal progress and VIP totals into one row per business.

    ``parts`` holds the results of ``compute_period_totals`` and ``get_current_goal``, plus the top neighbourhood,
    time slot and referrer, in any order. Every business in ``businesses`` gets a row, even if its tabs are empty.
    """
    keys = business_key(vips)
    vip_totals = vips.groupBy(*keys).agg(
        money_sum("total_gasto_ltv").alias("vip_total"),
        F.count_if(F.col("status") == MISSING).alias("vips_sumidos"),
    )
    combined = combine_by_key(
        [*parts, vip_totals, *([] if businesses is None else [businesses])], keys
    )
    count_columns = [
        "total_vendas",
        "vips_sumidos",
        *(f"qtd_{period}" for period in periods.PERIODS),
    ]
    return goals.with_progress(combined.fillna(0, count_columns)).select(
        *keys,
        date_literal(report_date).alias("data_referencia"),
        "total_vendas",
        "faturamento_total",
        "ticket_medio",
        *periods.PERIOD_COLUMNS,
        leaders.neighbourhood_label(),
        leaders.slot_label(),
        leaders.referrer_label(),
        "meta_status",
        *goals.PROGRESS_COLUMNS,
        "vip_total",
        "vips_sumidos",
    )


def compute_from_books(books: Books, report_date: date) -> tuple[DataFrame, DataFrame]:
    """Compute the figures and the VIP list directly from the raw tables, without publishing any model.

    Sales are scanned once and aggregated by phone number and time slot; all sales figures derive from those totals.
    """
    spark = books.clients.sparkSession
    phone_keys = [*business_key(books.clients), "cliente_id"]
    sales_by_slot = (
        select_with_barrier(
            books.priced_sales, *phone_keys, "data_venda", "valor_faturamento"
        )
        .groupBy(*phone_keys, *leaders.slot_columns())
        .agg(
            F.max("data_venda").alias("last_sale"),
            *periods.period_measures(report_date),
        )
    )
    clients, slot_totals = run_concurrently(
        spark, lambda: materialize(books.clients), lambda: materialize(sales_by_slot)
    )
    phone_totals = slot_totals.groupBy(*phone_keys).agg(
        F.sum("total_vendas").alias("qtd"),
        money_sum("faturamento_total").alias("revenue"),
        F.max("last_sale").alias("last_sale"),
    )
    dashboard, peak_slot = run_concurrently(
        spark,
        lambda: materialize(
            marts.build_dashboard_from_totals(clients, phone_totals, report_date)
        ),
        lambda: leaders.get_peak_slot_from_totals(slot_totals, clients),
    )
    parts = [
        periods.roll_up_totals(slot_totals),
        goals.get_current_goal(books.goals, report_date),
        leaders.get_top_neighbourhood(dashboard),
        leaders.best_referrer(marts.build_referrer_mart(clients, dashboard)),
        peak_slot,
    ]
    vips = leaders.get_vips(dashboard)
    return combine_figures(report_date, vips, parts, books.businesses), vips
