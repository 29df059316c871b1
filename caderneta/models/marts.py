"""Data marts for the dashboard and the report.

Registrations are not deduplicated: a sale counts once per registration with the same phone key, and
phones without digits all match on the empty key ''. Totals are computed by multiplying per-phone
aggregates to avoid this join fan-out. Only ``build_sale_lines`` produces the individual
(sale, registration) pairs, since that is its grain.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.columns import most_common
from caderneta.functions.dates import age_in, day_period, days_before, weekday_name
from caderneta.functions.money import money, money_sum, ratio
from caderneta.operators.frames import select_with_barrier, union_all
from caderneta.operators.joins import lookup_totals, many_to_many_join

PROFILE_COLUMNS = ("cliente_id", "nome", "bairro", "data_nascimento")

# Placeholder for a referrer with no registered name.
UNKNOWN_REFERRER = "Desconhecido"

_MAX_LONG_DIGITS = 18


def build_client_profiles(clients: DataFrame) -> DataFrame:
    """Count ``registrations`` per distinct phone, name, neighbourhood and birth date."""
    return clients.groupBy(*business_key(clients), *PROFILE_COLUMNS).agg(
        F.count("*").alias("registrations")
    )


def count_registrations(clients: DataFrame) -> DataFrame:
    """Count ``registrations`` per phone key."""
    return clients.groupBy(*business_key(clients), "cliente_id").agg(
        F.count("*").alias("registrations")
    )


def aggregate_sales_by_phone(priced_sales: DataFrame) -> DataFrame:
    """Compute ``qtd``, ``revenue``, ``first_sale`` and ``last_sale`` per phone key."""
    client_keys = [*business_key(priced_sales), "cliente_id"]
    return (
        select_with_barrier(
            priced_sales, *client_keys, "data_venda", "valor_faturamento"
        )
        .groupBy(*client_keys)
        .agg(
            F.count("*").alias("qtd"),
            money_sum("valor_faturamento").alias("revenue"),
            F.min("data_venda").alias("first_sale"),
            F.max("data_venda").alias("last_sale"),
        )
    )


def dashboard(
    clients: DataFrame, priced_sales: DataFrame, report_date: date
) -> DataFrame:
    """Build the client mart: frequency, lifetime value, last visit, recency and age per client profile."""
    return build_dashboard_from_totals(
        clients, aggregate_sales_by_phone(priced_sales), report_date
    )


def build_dashboard_from_totals(
    clients: DataFrame, sales_totals: DataFrame, report_date: date
) -> DataFrame:
    """Build the client mart from sales pre-aggregated by ``aggregate_sales_by_phone``."""
    client_keys = [*business_key(clients), "cliente_id"]
    return build_dashboard_as_of(
        lookup_totals(build_client_profiles(clients), sales_totals, client_keys),
        report_date,
    )


def build_dashboard_as_of(
    profiles: DataFrame, report_date: date, *extra_cols: str
) -> DataFrame:
    """Build the client mart as of ``report_date``, passing through ``extra_cols``.

    ``profiles`` is the output of ``build_client_profiles`` joined to that of ``aggregate_sales_by_phone``.
    """
    registrations = F.col("registrations")
    return profiles.select(
        *business_key(profiles),
        "cliente_id",
        "nome",
        "bairro",
        F.zeroifnull(registrations * F.col("qtd")).alias("frequencia_visitas"),
        money(registrations * F.col("revenue")).alias("total_gasto_ltv"),
        F.col("last_sale").alias("ultima_visita"),
        days_before("last_sale", report_date).alias("dias_desde_ultima_visita"),
        age_in("data_nascimento", report_date).alias("idade"),
        *extra_cols,
    )


def build_finance_mart(
    priced_sales: DataFrame, businesses: DataFrame | None = None
) -> DataFrame:
    """Compute total revenue, average ticket, best-selling service (first by name on ties) and sales count.

    Every business in ``businesses`` gets a row, even without sales.
    """
    business_cols = business_key(priced_sales)
    service_totals = priced_sales.groupBy(*business_cols, "servico").agg(
        F.count("*").alias("qtd"), F.sum("valor_faturamento").alias("revenue")
    )
    if businesses is not None:
        service_totals = union_all(service_totals, businesses)
    return service_totals.groupBy(*business_cols).agg(
        money_sum("revenue").alias("faturamento_total"),
        ratio(F.sum("revenue"), F.sum("qtd")).alias("ticket_medio"),
        most_common("servico", "qtd").alias("servico_mais_vendido"),
        F.zeroifnull(F.sum("qtd")).alias("total_vendas"),
    )


def build_referrer_mart(clients: DataFrame, client_mart: DataFrame) -> DataFrame:
    """Return each referrer's name, referral count and total lifetime value of referred clients.

    A referred registration counts once per matching row in ``client_mart``.
    """
    business_cols = business_key(clients)
    client_keys = [*business_cols, "cliente_id"]
    referrer_keys = [*business_cols, "telefone_padrinho"]
    registrations = F.col("registrations")
    referrals = (
        select_with_barrier(
            clients, *client_keys, F.col("tel_indicacao").alias("telefone_padrinho")
        )
        .filter(F.col("telefone_padrinho") != "")
        .groupBy(*client_keys, "telefone_padrinho")
        .agg(F.count("*").alias("registrations"))
    )
    ltv = client_mart.groupBy(*client_keys).agg(
        F.count("*").alias("profiles"), F.sum("total_gasto_ltv").alias("spend")
    )
    referrer_totals = (
        lookup_totals(referrals, ltv, client_keys)
        .groupBy(*referrer_keys)
        .agg(
            F.zeroifnull(F.sum(registrations * F.col("profiles"))).alias(
                "total_indicados"
            ),
            money_sum(registrations * F.col("spend")).alias(
                "valor_gerado_pelos_indicados"
            ),
        )
    )
    names = clients.groupBy(
        *business_cols, F.col("cliente_id").alias("telefone_padrinho")
    ).agg(F.max("nome").alias("nome"))
    return referrer_totals.join(names, referrer_keys, "left").select(
        *referrer_keys,
        F.coalesce("nome", F.lit(UNKNOWN_REFERRER)).alias("nome_padrinho"),
        "total_indicados",
        "valor_gerado_pelos_indicados",
    )


def build_referrer_mart_without_sales(clients: DataFrame) -> DataFrame:
    """Build the referrer mart with null amounts, avoiding a sales scan when only the counts are needed."""
    return build_referrer_mart(
        clients,
        build_client_profiles(clients).withColumn(
            "total_gasto_ltv", money(F.lit(None))
        ),
    )


def build_sale_lines(priced_sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Join priced sales to every registration with the same phone, adding weekday, hour and period of day."""
    business_cols = business_key(priced_sales)
    hour = F.hour("data_venda")
    id_cols = ["venda_id"] if "venda_id" in priced_sales.columns else []
    sales = priced_sales.select(
        *business_cols,
        *id_cols,
        "data_venda",
        *_encode_phone_key(),
        "servico",
        "valor_faturamento",
    )
    registrations = select_with_barrier(
        clients,
        *_encode_phone_key(),
        keep=[*business_cols, "indicacao", "bairro", "nome"],
    )
    return many_to_many_join(
        sales, registrations, [*business_cols, "phone_number", "phone_rest"]
    ).select(
        *business_cols,
        *id_cols,
        "data_venda",
        weekday_name(F.dayofweek("data_venda")).alias("dia_da_semana"),
        hour.cast("long").alias("hora_do_dia"),
        day_period(hour).alias("periodo_dia"),
        "servico",
        "valor_faturamento",
        F.col("nome").alias("nome_cliente"),
        F.col("bairro").alias("bairro_cliente"),
        F.col("indicacao").alias("veio_por_indicacao"),
    )


def _encode_phone_key() -> list[Column]:
    """Encode the phone key as a long plus a string of overflow digits to reduce shuffle size.

    Prefixing a 1 preserves leading zeros.
    """
    number = F.concat(F.lit("1"), F.left("cliente_id", F.lit(_MAX_LONG_DIGITS))).cast(
        "long"
    )
    return [
        number.alias("phone_number"),
        F.substr("cliente_id", F.lit(_MAX_LONG_DIGITS + 1)).alias("phone_rest"),
    ]


def deduplicate_clients(clients: DataFrame) -> DataFrame:
    """Deduplicate by phone, keeping the row whose name sorts last, and add registration and profile counts."""
    business_cols = business_key(clients)
    record = F.struct(
        "nome",
        "data_nascimento",
        "bairro",
        "answers.indicacao",
        "answers.tel_indicacao",
    )
    return (
        clients.groupBy(*business_cols, *PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("registrations"),
            F.max(F.struct("indicacao", "tel_indicacao")).alias("answers"),
        )
        .groupBy(*business_cols, "cliente_id")
        .agg(
            F.max(record).alias("chosen"),
            F.sum("registrations").alias("registrations"),
            F.count("*").alias("variants"),
        )
        .select(*business_cols, "cliente_id", "chosen.*", "registrations", "variants")
    )
