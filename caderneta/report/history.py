"""The append-only log of report runs: each day's hint and its metrics as JSON."""

import json
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.columns import ColumnOrName
from caderneta.functions.money import MONEY, money_text
from caderneta.functions.text import fill_template
from caderneta.operators.frames import empty_frame, union_all
from caderneta.operators.ordering import top_n_per_group
from caderneta.report.periods import PERIODS
from caderneta.sources.tables import SCHEMAS
from caderneta.sources.warehouse import Warehouse

TABLE = "historico_ia"

# Input table with the run history of multiple businesses.
BUSINESSES_TABLE = "historico_empresas"

# Placeholder logged when no hint generator is used.
NO_HINT = "IA indisponível."

RECENT_HINT_COUNT = 3

_METRICS_SCHEMA = (
    "ticket_medio STRING, periodos MAP<STRING, STRUCT<valor: STRING, qtd: STRING>>"
)


def due_time(report_date: date) -> datetime:
    """Return the report's scheduled time, which is the default log timestamp for a run."""
    return datetime.combine(report_date, time(11))


def create_if_missing(
    warehouse: Warehouse, per_business: bool = False, earlier: DataFrame | None = None
) -> None:
    """Create the log table, optionally seeded with ``earlier`` rows. Does nothing if it already exists."""
    table = warehouse.table(TABLE)
    if not table.exists():
        empty_log = _empty_log(
            warehouse, per_business if earlier is None else bool(business_key(earlier))
        )
        table.append(empty_log if earlier is None else union_all(empty_log, earlier))


def read(warehouse: Warehouse, per_business: bool = False) -> DataFrame:
    """Read the log, or return an empty DataFrame if the table does not exist yet."""
    table = warehouse.table(TABLE)
    return table.read() if table.exists() else _empty_log(warehouse, per_business)


def _empty_log(warehouse: Warehouse, per_business: bool) -> DataFrame:
    """Return an empty log. The multi-business schema adds ``source``, which identifies each row's input exports."""
    schema = (
        f"{SCHEMAS[BUSINESSES_TABLE]}, source STRING"
        if per_business
        else SCHEMAS[TABLE]
    )
    return empty_frame(warehouse.spark, schema)


def newest_first() -> list[ColumnOrName]:
    """Return the sort keys that order a business's log rows from newest to oldest."""
    return [F.desc("data_referencia"), F.desc("criado_em"), "insight_gerado"]


def get_recent_hints(log: DataFrame, count: int = RECENT_HINT_COUNT) -> DataFrame:
    """Return the latest hints, ranked newest first, which today's hint must not repeat."""
    keys = business_key(log)
    latest_runs = top_n_per_group(log, newest_first(), count, keys)
    return latest_runs.select(*keys, "posicao", "data_referencia", "insight_gerado")


def build_log_entries(metrics: DataFrame, logged_at: datetime) -> DataFrame:
    """Build log rows from report metrics that include a hint in ``insight_gerado``.

    The JSON matches the format of existing log rows (spaces, ASCII escapes, amounts as
    strings), which ``to_json`` cannot produce.
    """
    periods_template = ", ".join(
        json.dumps(label) + ': {"valor": "{}", "qtd": {}}' for label in PERIODS.values()
    )
    template = '{"ticket_medio": "{}", "periodos": {' + periods_template + "}}"
    values = [
        value
        for period in PERIODS
        for value in (money_text(f"valor_{period}"), f"qtd_{period}")
    ]
    return metrics.select(
        *business_key(metrics),
        "data_referencia",
        "insight_gerado",
        fill_template(template, money_text("ticket_medio"), *values).alias(
            "metricas_json"
        ),
        F.lit(logged_at.isoformat()).cast("timestamp_ntz").alias("criado_em"),
    )


def parse_logged_metrics(log: DataFrame) -> DataFrame:
    """Parse each run's metrics JSON into typed columns. Unparseable values, such as 'nan', become null."""
    metrics = F.col("metrics")
    columns = [metrics["ticket_medio"].try_cast(MONEY).alias("ticket_medio")]
    for period, label in PERIODS.items():
        period_metrics = metrics["periodos"][label]
        columns.append(period_metrics["valor"].try_cast(MONEY).alias(f"valor_{period}"))
        columns.append(period_metrics["qtd"].try_cast("long").alias(f"qtd_{period}"))
    parsed = log.withColumn("metrics", F.from_json("metricas_json", _METRICS_SCHEMA))
    return parsed.select(*business_key(log), "data_referencia", "criado_em", *columns)
