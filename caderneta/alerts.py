"""Record warnings and errors in the alerts table for the notifier to deliver."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import BUSINESS
from caderneta.functions.text import fill_template
from caderneta.operators.frames import single_row
from caderneta.operators.joins import lookup_join
from caderneta.sources.settings import display_name
from caderneta.sources.warehouse import Warehouse

TABLE = "alerts"
WARNING, ERROR = "warning", "error"

# Event types. FAILED is an error; the rest are warnings.
FAILED = "failed"
EMPTY = "empty"
SKIPPED_RECORDS = "skipped_records"
INCOMPLETE = "incomplete"

# Chat labels for each severity level, and the message template for report failures.
_CHAT_LEVELS = {WARNING: "⚠️ ATENÇÃO", ERROR: "🚨 FALHA CRÍTICA"}
_FAILED_REPORT = "Erro SQL: {}"

_log = logging.getLogger(__name__)


def build_alerts_from_rows(
    df: DataFrame, stage: str, event: Column, message: Column, input_id: Column
) -> DataFrame:
    """Build one alert per row with a non-null ``message``, including the business and sheet tab when present.

    ``input_id`` identifies the triggering input. The same event on the same input yields the same ``alert_id``.
    """
    business, tab = (
        F.col(name) if name in df.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in ((BUSINESS, "long"), ("aba", "string"))
    )
    key_columns = business, F.lit(stage).alias("stage"), tab, event.alias("event")
    return df.select(
        F.sha2(
            F.to_json(F.struct(*key_columns, input_id.alias("occasion"))), 256
        ).alias("alert_id"),
        *key_columns,
        F.when(event == FAILED, ERROR).otherwise(WARNING).alias("level"),
        message.alias("message"),
    ).filter(F.isnotnull("message"))


def with_timestamp(alerts: DataFrame) -> DataFrame:
    """Add a ``raised_at`` column with the current local timestamp."""
    return alerts.withColumn("raised_at", F.localtimestamp())


def save_alerts(warehouse: Warehouse, alerts: DataFrame, batch_id: str) -> None:
    """Append new alerts, skipping any ``alert_id`` already stored, even by a batch with different inputs."""
    table = warehouse.table(TABLE)
    new_alerts = (
        alerts.join(table.read(), "alert_id", "left_anti") if table.exists() else alerts
    )
    table.append(with_timestamp(new_alerts), batch_id)


def save_alert(
    warehouse: Warehouse,
    stage: str,
    event: str,
    message: str,
    batch_id: str | None = None,
    tab: str | None = None,
) -> None:
    """Log and store a single alert not tied to a business. The write is idempotent only if ``batch_id`` is given."""
    _log.log(
        logging.ERROR if event == FAILED else logging.WARNING, "%s: %s", stage, message
    )
    idempotency_key = f"{batch_id or uuid4()}/{message}"
    row_df = single_row(warehouse.spark).withColumn("aba", F.lit(tab).cast("string"))
    alert = build_alerts_from_rows(
        row_df, stage, F.lit(event), F.lit(message), F.lit(idempotency_key)
    )
    warehouse.table(TABLE).append(with_timestamp(alert), idempotency_key)


@contextmanager
def on_failure(warehouse: Warehouse, stage: str) -> Iterator[None]:
    """Record an error alert if the block raises an exception, then re-raise it."""
    try:
        yield
    except Exception as error:
        save_alert(warehouse, stage, FAILED, format_error(error))
        raise


def format_error(error: Exception) -> str:
    """Return the exception type and message without the JVM stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"


def format_chat_messages(alerts: DataFrame, settings: DataFrame) -> DataFrame:
    """Add a ``heading`` with the severity and business name, and the full message as ``chat_text``.

    ``settings`` has one row per business, or a single row if all alerts belong to the same business.
    """
    if BUSINESS in settings.columns:
        enriched = lookup_join(
            alerts, settings.select(BUSINESS, "nome_empresa"), [BUSINESS], costly=True
        )
    else:
        enriched = alerts.withColumn(
            "nome_empresa", settings.select("nome_empresa").scalar()
        )
    is_error = F.col("level") == ERROR
    message = F.col("message")
    heading = fill_template(
        "*{}: {}*",
        F.when(is_error, _CHAT_LEVELS[ERROR]).otherwise(_CHAT_LEVELS[WARNING]),
        display_name(),
    )
    body = F.when(
        is_error & (F.col("stage") == "report"), fill_template(_FAILED_REPORT, message)
    ).otherwise(message)
    return enriched.select(
        *alerts.columns,
        heading.alias("heading"),
        fill_template("{}\n\n{}", heading, body).alias("chat_text"),
    )
