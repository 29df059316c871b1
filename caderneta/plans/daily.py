"""Daily pipeline: run the load, build and report stages, each reading the previous stage's tables.

A failed stage records an error and aborts the downstream stages. Rerunning with the same arguments
resumes from the point of failure, unless the inputs have changed since.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.business import BUSINESS
from caderneta.ingest import sheets
from caderneta.models.books import Books
from caderneta.operators.frames import combine_by_key, union_all
from caderneta.plans import load
from caderneta.plans.build import build
from caderneta.plans.report import FIGURES_TABLE, ReportOptions, publish_report
from caderneta.report import history
from caderneta.report.periods import PERIOD_COLUMNS
from caderneta.sources.tables import RAW_TABLES
from caderneta.sources.warehouse import Warehouse

OUTCOMES_TABLE = "business_outcomes"

_LEADER_COLUMNS = ("top_bairro", "top_horario", "top_indicador")


def run_daily(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    options: ReportOptions,
    report: bool = True,
) -> None:
    """Run the daily pipeline for one business from a CSV folder per tab. Stop after the marts if ``report`` is false."""
    load.load_csv_folders(warehouse, folders, require_columns=True)
    build(
        Books(warehouse.read),
        warehouse,
        options.report_date,
        batch=_build_label(warehouse, options.report_date),
    )
    if report:
        publish_report(warehouse, options)


def run_all_businesses(
    warehouse: Warehouse, exports: DataFrame, options: ReportOptions
) -> None:
    """Run the daily pipeline for every business from its latest sheet exports.

    All businesses share the same Spark jobs, keyed by business id. A business with invalid exports
    gets an alert and keeps its previous models, without affecting the others. Alerts and history rows
    are tied to each business's own exports, so a new export from another does not duplicate them.
    """
    tab_statuses = load.load_sheets(warehouse, exports)
    batch = _build_label(warehouse, options.report_date)
    with alerts.on_failure(warehouse, "build"):
        outcomes = sheets.business_outcomes(tab_statuses, warehouse.read("raw_vendas"))
        alerts.save_alerts(
            warehouse, sheets.model_build_alerts(outcomes, options.report_date), batch
        )
    businesses = sheets.select_reportable_businesses(outcomes)
    build(
        Books(warehouse.read, businesses), warehouse, options.report_date, batch=batch
    )
    publish_report(
        warehouse, options, sheets.select_reportable_businesses(outcomes, "source")
    )
    warehouse.table(OUTCOMES_TABLE).replace(outcomes, batch)


def _build_label(warehouse: Warehouse, report_date: date) -> str:
    return f"build/{report_date}/{warehouse.versions(list(RAW_TABLES.values()))}"


def summarize_run(warehouse: Warehouse) -> DataFrame:
    """Return a one-row summary of the tables published by ``run_daily``."""
    tables_by_metric = {
        "raw_rows": list(RAW_TABLES.values()),
        "dashboard_rows": ["mart_dashboard"],
        "sale_line_rows": ["mart_vendas_analitica"],
        "referrer_rows": ["mart_indicacoes"],
        "history_rows": [history.TABLE],
    }
    row_counts = [
        union_all(*(warehouse.read(table).select() for table in tables)).agg(
            F.count("*").alias(name)
        )
        for name, tables in tables_by_metric.items()
    ]
    report = warehouse.read(FIGURES_TABLE).drop("faturamento_total")
    revenue = warehouse.read("mart_financeiro").select("faturamento_total")
    return combine_by_key([report, revenue, *row_counts]).select(
        "data_referencia",
        "raw_rows",
        "dashboard_rows",
        "sale_line_rows",
        "referrer_rows",
        "faturamento_total",
        "valor_mes",
        "qtd_mes",
        *_LEADER_COLUMNS,
        "cortes_restantes",
        "history_rows",
    )


def summarize_businesses(warehouse: Warehouse, settings: DataFrame) -> DataFrame:
    """Return each business's name and ``run_all_businesses`` status, with its report figures if available."""
    return (
        warehouse.read(OUTCOMES_TABLE)
        .join(settings.select(BUSINESS, "nome_empresa"), BUSINESS, "left")
        .join(warehouse.read(FIGURES_TABLE), BUSINESS, "left")
        .select(
            BUSINESS,
            "nome_empresa",
            "status",
            "total_vendas",
            "faturamento_total",
            "ticket_medio",
            *PERIOD_COLUMNS,
            *_LEADER_COLUMNS,
            "meta",
            "cortes_restantes",
        )
    )
