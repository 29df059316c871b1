"""Report rankings: top neighbourhood, peak time slot, top referrer and highest-value clients.

The neighbourhood, slot and referrer rankings return at most one row per business. Once those rows
are combined, the ``_label`` expressions give each top entry's label, or a placeholder if there is none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key, client_status
from caderneta.functions.columns import ColumnOrName
from caderneta.functions.dates import day_period, weekday_name
from caderneta.functions.money import money_sum
from caderneta.functions.text import fill_template
from caderneta.models.marts import count_registrations
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize
from caderneta.operators.ordering import first_row_per_group, top_n_per_group

VIP_COUNT = 5

# Placeholders shown when a ranking is empty or its upstream model cannot be read.
NO_NEIGHBOURHOOD = "Indefinido"
NO_DATA = "Sem dados"
NO_REFERRER = "Nenhum"
UNAVAILABLE = "N/A"


def get_top_neighbourhood(dashboard: DataFrame) -> DataFrame:
    """Return the ``bairro`` whose clients have the highest ``total`` lifetime value."""
    keys = business_key(dashboard)
    with_neighbourhood = dashboard.filter(F.isnotnull("bairro"))
    totals = with_neighbourhood.groupBy(*keys, "bairro").agg(
        money_sum("total_gasto_ltv").alias("total")
    )
    return first_row_per_group(totals, [F.desc("total"), "bairro"], keys)


def neighbourhood_label() -> Column:
    """Build the ``top_bairro`` label from the output of ``get_top_neighbourhood``."""
    return F.coalesce("bairro", F.lit(NO_NEIGHBOURHOOD)).alias("top_bairro")


def best_slot(sale_lines: DataFrame) -> DataFrame:
    """Return the ``slot`` (weekday and period) with the most ``slot_lines``. Undated lines form the null slot."""
    return _select_peak_slot(
        sale_lines.groupBy(
            *business_key(sale_lines), "dia_da_semana", "periodo_dia"
        ).count()
    )


def slot_columns() -> list[Column]:
    """Derive the weekday and period-of-day columns from the sale timestamp."""
    weekday = F.dayofweek("data_venda")
    hour = F.hour("data_venda")
    return [
        weekday_name(weekday).alias("dia_da_semana"),
        day_period(hour).alias("periodo_dia"),
    ]


def get_peak_slot_from_sales(priced_sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute ``best_slot`` without building sale lines, weighting each sale by its phone's registration count."""
    keys = business_key(priced_sales)
    hourly_counts = (
        _with_registration_counts(priced_sales, clients)
        .groupBy(
            *keys,
            F.dayofweek("data_venda").alias("weekday"),
            F.hour("data_venda").alias("hour")
        )
        .agg(F.sum("registrations").alias("count"))
    )
    labels = {
        "dia_da_semana": weekday_name(F.col("weekday")),
        "periodo_dia": day_period(F.col("hour")),
    }
    return _select_peak_slot(hourly_counts.withColumns(labels))


def get_peak_slot_from_totals(slot_totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute ``best_slot`` from ``total_vendas`` pre-aggregated by phone and ``slot_columns``."""
    line_count = F.col("total_vendas") * F.col("registrations")
    return _select_peak_slot(
        _with_registration_counts(slot_totals, clients).withColumn("count", line_count)
    )


def _with_registration_counts(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``registrations``, the number of sale lines produced by each sale for the row's phone (at least 1)."""
    duplicate_counts = materialize(
        count_registrations(clients).filter(F.col("registrations") > 1)
    )
    return lookup_join(
        sales, duplicate_counts, [*business_key(sales), "cliente_id"]
    ).fillna(1, "registrations")


def _select_peak_slot(counts: DataFrame) -> DataFrame:
    keys = business_key(counts)
    slot = fill_template("{} - {}", "dia_da_semana", "periodo_dia").alias("slot")
    slot_counts = counts.groupBy(*keys, slot).agg(F.sum("count").alias("slot_lines"))
    return first_row_per_group(slot_counts, [F.desc("slot_lines"), "slot"], keys)


def slot_label() -> Column:
    """Build the ``top_horario`` label from the output of ``best_slot``."""
    return (
        F.when(F.isnull("slot_lines"), NO_DATA)
        .otherwise(F.col("slot"))
        .alias("top_horario")
    )


def best_referrer(referrers: DataFrame) -> DataFrame:
    """Return the referral mart row with the most referrals, with a formatted ``referrer`` label."""
    keys = business_key(referrers)
    top_referrer = first_row_per_group(
        referrers,
        [F.desc("total_indicados"), "nome_padrinho", "telefone_padrinho"],
        keys,
    )
    label = fill_template("{} ({} inds)", "nome_padrinho", "total_indicados")
    return top_referrer.select(
        *keys, label.alias("referrer"), "telefone_padrinho", "total_indicados"
    )


def referrer_label() -> Column:
    """Build the ``top_indicador`` label from the output of ``best_referrer``."""
    return F.coalesce("referrer", F.lit(NO_REFERRER)).alias("top_indicador")


def vip_order() -> list[ColumnOrName]:
    """Return the sort keys that order client mart rows by descending lifetime value."""
    return [F.desc("total_gasto_ltv"), "cliente_id", "nome"]


def get_vips(dashboard: DataFrame, count: int = VIP_COUNT) -> DataFrame:
    """Return the clients with the highest lifetime value, each marked as active or lapsed."""
    keys = business_key(dashboard)
    days_since_visit = F.col("dias_desde_ultima_visita")
    return top_n_per_group(dashboard, vip_order(), count, keys).select(
        *keys,
        "posicao",
        "cliente_id",
        "nome",
        "total_gasto_ltv",
        days_since_visit,
        client_status(days_since_visit).alias("status")
    )
