"""Notifier job: format stored alerts as chat messages and queue them in an outbox for delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta import alerts
from caderneta.operators.frames import single_row
from caderneta.operators.lineage import scratch_scope
from caderneta.sources.warehouse import Warehouse

OUTBOX_TABLE = "chat_outbox"


def queue_alerts(warehouse: Warehouse, settings: DataFrame) -> DataFrame:
    """Append new alerts from the load, build and report jobs to the outbox, and return the outbox.

    Alerts are deduplicated against the outbox itself, so a failure or rerun never drops or duplicates a message.
    """
    alerts_table = warehouse.table(alerts.TABLE)
    outbox = warehouse.table(OUTBOX_TABLE)
    batch = warehouse.versions([alerts.TABLE])
    if not outbox.has_batch(batch):
        pending_alerts = (
            alerts_table.read() if alerts_table.exists() else _empty_alerts(warehouse)
        )
        if outbox.exists():
            pending_alerts = pending_alerts.join(outbox.read(), "alert_id", "left_anti")
        with scratch_scope(warehouse.spark):
            outbox.append(
                alerts.format_chat_messages(pending_alerts, settings).drop("message"),
                batch,
            )
    return outbox.read()


def _empty_alerts(warehouse: Warehouse) -> DataFrame:
    null_string = F.lit(None).cast("string")
    return alerts.with_timestamp(
        alerts.build_alerts_from_rows(
            single_row(warehouse.spark), "", null_string, null_string, null_string
        )
    )
