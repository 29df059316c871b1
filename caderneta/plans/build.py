"""Transform job that builds four staging models and four marts from the raw tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.functions.money import money, money_sum
from caderneta.models import marts, staging
from caderneta.models.books import Books, filter_by_businesses
from caderneta.operators.frames import union_all
from caderneta.operators.lineage import scratch_scope
from caderneta.session import run_for_each
from caderneta.sources.warehouse import Warehouse

# Maps each model to the amount column that is summed in its summary.
MODELS = {
    "stg_clientes": None,
    "stg_precos": "valor",
    "stg_metas": "meta",
    "stg_vendas": "valor_faturamento",
    "mart_dashboard": "total_gasto_ltv",
    "mart_financeiro": "faturamento_total",
    "mart_indicacoes": "valor_gerado_pelos_indicados",
    "mart_vendas_analitica": "valor_faturamento",
}

# Models in the same stage are built in parallel from the outputs of earlier stages.
_BUILD_STAGES = (
    ("stg_clientes", "stg_precos", "stg_metas", "stg_vendas"),
    ("mart_dashboard", "mart_financeiro"),
    ("mart_indicacoes", "mart_vendas_analitica"),
)

# Marts that must stay consistent with an upstream model, which is therefore rebuilt with them.
_REBUILT_WITH = {
    "mart_indicacoes": "mart_dashboard",
    "mart_vendas_analitica": "stg_vendas",
}


def build(
    books: Books,
    warehouse: Warehouse,
    report_date: date,
    models: Collection[str] = MODELS,
    batch: str | None = None,
) -> None:
    """Build and publish the given models (all by default) from the current raw tables.

    A missing raw column or an unparseable sale timestamp fails the job before any mart is overwritten.
    Models that already have the ``batch`` label are skipped. If ``books`` is scoped to specific
    businesses, only their rows are replaced.
    """
    if unknown := set(models) - set(MODELS):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    selected = {
        *models,
        *(_REBUILT_WITH[name] for name in models if name in _REBUILT_WITH),
    }
    built: dict[str, DataFrame] = {}

    def get_clients() -> DataFrame:
        return built["stg_clientes"] if "stg_clientes" in built else books.clients

    def get_sales() -> DataFrame:
        return built["stg_vendas"] if "stg_vendas" in built else books.priced_sales

    builders = {
        "stg_clientes": lambda: books.clients,
        "stg_precos": lambda: books.prices,
        "stg_metas": lambda: books.goals,
        "stg_vendas": lambda: staging.assign_sale_ids(books.priced_sales),
        "mart_dashboard": lambda: marts.dashboard(
            get_clients(), get_sales(), report_date
        ),
        "mart_financeiro": lambda: marts.build_finance_mart(
            get_sales(), books.businesses
        ),
        "mart_indicacoes": lambda: marts.build_referrer_mart(
            get_clients(), built["mart_dashboard"]
        ),
        "mart_vendas_analitica": lambda: marts.build_sale_lines(
            get_sales(), get_clients()
        ),
    }

    def publish(name: str) -> DataFrame:
        table = warehouse.table(name)
        if not table.is_from(batch):
            with scratch_scope(warehouse.spark, compact=True):
                table.replace_groups(builders[name](), books.businesses, batch)
        return filter_by_businesses(table.read(), books.businesses)

    with alerts.on_failure(warehouse, "build"):
        for stage in _BUILD_STAGES:
            built.update(
                run_for_each(
                    warehouse.spark,
                    publish,
                    [name for name in stage if name in selected],
                )
            )


def summarize_models(
    warehouse: Warehouse, models: Collection[str] = MODELS
) -> DataFrame:
    """Return the row count and total amount of each published model."""
    summaries = [
        warehouse.read(name).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            money_sum(MODELS[name] or money(F.lit(None))).alias("amount_total"),
        )
        for name in models
    ]
    return union_all(*summaries)
