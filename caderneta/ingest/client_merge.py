"""Incrementally merge successive full exports into one current client table for all businesses.

A client's stored state is a min and a max over the exports containing their phone number. The merge
is therefore idempotent and order-independent, so duplicate and late-arriving exports are safe.

An active client's last export is the business's latest, which is derived from the ledger instead of
stored per client. A merge therefore writes only new, changed, deleted or reactivated clients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.business import BUSINESS
from caderneta.models.staging import clean_clients, filter_with_phone_key
from caderneta.operators.frames import union_all
from caderneta.operators.joins import lookup_join
from caderneta.operators.lineage import materialize, materialize_measured, scratch_scope
from caderneta.sources.exports import export_order, kept_rows, filter_by_tab, usable
from caderneta.sources.tables import REQUIRED_COLUMNS
from caderneta.sources.warehouse import Warehouse

CLIENTS_TABLE = "current_clients"
LEDGER_TABLE = "merged_client_exports"

_MERGE_KEY = (BUSINESS, "cliente_id")
_STATE_COLUMNS = ("first_export", "nome", "bairro", "deleted_after")


def merge_new_exports(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Merge usable client exports not yet in the ledger, in daily batches, and return the client table."""
    ledger = warehouse.table(LEDGER_TABLE)
    pending = filter_by_tab(exports, "clientes")
    if ledger.exists():
        pending = pending.join(
            ledger.read().select("export_id"), "export_id", "left_anti"
        )
    export_day = F.unix_date(F.to_date("baixado_em"))
    pending, pending_days = materialize_measured(
        usable(pending).select(*exports.columns), F.collect_set(export_day)
    )
    for epoch_day in sorted(pending_days):
        _merge(warehouse, pending.filter(export_day == epoch_day))
    if not ledger.exists():
        _merge(warehouse, pending)
    return _with_last_export(
        warehouse.read(CLIENTS_TABLE), _get_latest_exports(ledger.read())
    ).select(
        BUSINESS,
        "cliente_id",
        "nome",
        "bairro",
        F.col("first_export.export_id").alias("first_export_id"),
        F.col("last_export.export_id").alias("last_export_id"),
        "is_deleted",
    )


def _get_latest_exports(ledger_entries: DataFrame) -> DataFrame:
    return ledger_entries.groupBy(BUSINESS).agg(F.max(export_order()).alias("newest"))


def _with_last_export(clients: DataFrame, latest_exports: DataFrame) -> DataFrame:
    derived_columns = {
        "last_export": F.coalesce("deleted_after", "newest"),
        "is_deleted": F.isnotnull("deleted_after"),
    }
    return lookup_join(clients, latest_exports, [BUSINESS], costly=True).withColumns(
        derived_columns
    )


def _merge(warehouse: Warehouse, exports: DataFrame) -> None:
    """Upsert clients, reading only the affected businesses. The ledger is written last so a failed merge is retried."""
    clients = warehouse.table(CLIENTS_TABLE, keys=_MERGE_KEY)
    ledger = warehouse.table(LEDGER_TABLE)
    state = F.struct(*_STATE_COLUMNS)
    last_export = F.col("last_export")
    with scratch_scope(warehouse.spark):
        new_entries = materialize(exports.select("export_id", BUSINESS, "baixado_em"))
        businesses = new_entries.select(BUSINESS).distinct()
        applied_entries = (
            ledger.read(among=businesses) if ledger.exists() else new_entries.limit(0)
        )

        cleaned = clean_clients(
            kept_rows(exports, REQUIRED_COLUMNS["clientes"]),
            export_order().alias("last_export"),
        )
        incoming = filter_with_phone_key(
            cleaned,
            BUSINESS,
            "nome",
            "bairro",
            last_export,
            last_export.alias("first_export"),
        )
        empty_clients = incoming.withColumnRenamed(
            "last_export", "deleted_after"
        ).limit(0)
        existing = _with_last_export(
            clients.read(among=businesses) if clients.exists() else empty_clients,
            _get_latest_exports(applied_entries),
        )
        merged = (
            union_all(
                incoming, existing.select(*incoming.columns, state.alias("stored"))
            )
            .groupBy(*_MERGE_KEY)
            .agg(
                F.min("first_export").alias("first_export"),
                F.max(F.struct("last_export", "nome", "bairro")).alias("latest"),
                F.max("stored").alias("stored"),
            )
        )
        current = (
            lookup_join(
                merged,
                _get_latest_exports(new_entries.unionByName(applied_entries)),
                [BUSINESS],
                costly=True,
            )
            .select("*", "latest.*")
            .withColumn(
                "deleted_after", F.when(last_export < F.col("newest"), last_export)
            )
        )
        clients.upsert(
            current.filter(~state.eqNullSafe(F.col("stored"))).select(
                *_MERGE_KEY, *_STATE_COLUMNS
            )
        )
        ledger.append(new_entries)
