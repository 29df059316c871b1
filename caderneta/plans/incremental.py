"""Incremental refreshes whose cost scales with new sales rather than the full history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.functions.dates import date_literal, month_of
from caderneta.functions.money import money, money_sum
from caderneta.models import marts
from caderneta.operators.frames import select_with_barrier, union_all
from caderneta.operators.joins import lookup_join, many_to_many_join
from caderneta.operators.lineage import materialize, scratch_scope
from caderneta.session import run_concurrently
from caderneta.sources.warehouse import Warehouse

_PHONE_KEY = "cliente_id"
_TOTAL_COLUMNS = ("qtd", "revenue", "last_sale")


class IncrementalDashboard:
    """Client mart maintained by upserting batches of sales and registrations.

    Recency and age change daily for every client, so they are computed on read and a batch only
    writes the affected clients. Sales for an unregistered phone number are stored with null
    ``registrations``, so they are counted once it is registered. Merges are idempotent per batch
    label. ``first_batch`` holds the lowest batch number that registered each client row; the
    initial load is batch 0.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table = warehouse.table("running_dashboard", keys=marts.PROFILE_COLUMNS)

    def start(self, clients: DataFrame, priced_sales: DataFrame) -> None:
        """Write the initial mart if it does not exist."""
        if self._table.exists():
            return
        with scratch_scope(self._spark):
            profiles, totals = run_concurrently(
                self._spark,
                lambda: _materialize_profiles(clients, 0),
                lambda: _materialize_totals(priced_sales),
            )
            unmatched_totals = totals.join(
                profiles.select(_PHONE_KEY).distinct(), _PHONE_KEY, "left_anti"
            )
            self._table.replace(
                union_all(lookup_join(profiles, totals, [_PHONE_KEY]), unmatched_totals)
            )

    def merge_sales(self, priced_sales: DataFrame, batch: str) -> None:
        """Merge a batch of new or late-arriving sales without rereading earlier sales."""
        if self._table.has_batch(batch):
            return
        updated_totals = {
            "qtd": F.zeroifnull("qtd") + F.col("added.qtd"),
            "revenue": money(F.zeroifnull("revenue") + F.col("added.revenue")),
            "last_sale": F.greatest("last_sale", "added.last_sale"),
        }
        with scratch_scope(self._spark):
            batch_totals = _materialize_totals(priced_sales).select(
                _PHONE_KEY, F.struct(*_TOTAL_COLUMNS).alias("added")
            )
            affected_clients = many_to_many_join(
                batch_totals,
                self._table.read(among=batch_totals.select(_PHONE_KEY)),
                [_PHONE_KEY],
            )
            self._table.upsert(
                affected_clients.withColumns(updated_totals).drop("added"), batch
            )

    def merge_clients(self, clients: DataFrame, batch_number: int) -> None:
        """Merge a numbered batch of registrations. Each inherits the existing sales totals for its phone number."""
        batch = f"registrations/{batch_number}"
        if self._table.has_batch(batch):
            return
        with scratch_scope(self._spark):
            batch_profiles = _materialize_profiles(clients, batch_number)
            existing_rows = materialize(
                self._table.read(among=batch_profiles.select(_PHONE_KEY).distinct())
            )
            totals = existing_rows.select(_PHONE_KEY, *_TOTAL_COLUMNS).distinct()
            merged_profiles = (
                union_all(
                    batch_profiles.withColumn("is_new", F.lit(True)),
                    existing_rows,
                    self._table.read(where=F.isnull(_PHONE_KEY)),
                )
                .groupBy(*marts.PROFILE_COLUMNS)
                .agg(
                    F.sum("registrations").alias("registrations"),
                    F.min("first_batch").alias("first_batch"),
                    F.bool_or("is_new").alias("is_new"),
                )
                .filter("is_new")
                .drop("is_new")
            )
            self._table.upsert(
                lookup_join(merged_profiles, totals, [_PHONE_KEY], costly=True), batch
            )

    def read(self, report_date: date, *extra_columns: str) -> DataFrame:
        """Return the mart as of a date, optionally appending ``data_nascimento``, ``registrations`` or ``first_batch``."""
        return marts.build_dashboard_as_of(
            self._table.read().filter(F.isnotnull("registrations")),
            report_date,
            *extra_columns,
        )


def _materialize_profiles(clients: DataFrame, batch_number: int) -> DataFrame:
    return materialize(
        marts.build_client_profiles(clients).withColumn(
            "first_batch", F.lit(batch_number)
        )
    )


def _materialize_totals(priced_sales: DataFrame) -> DataFrame:
    return materialize(
        marts.aggregate_sales_by_phone(priced_sales)
        .filter(F.isnotnull(_PHONE_KEY))
        .select(_PHONE_KEY, *_TOTAL_COLUMNS)
    )


class MonthlySales:
    """Priced sales partitioned by month, so late-arriving rows only require rewriting their partitions."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table("sales_by_month", partition_by="month_start")

    def load(self, priced_sales: DataFrame, load_no: int) -> None:
        """Overwrite the whole table. Sales with a null date go to a separate partition."""
        self._table.replace(self._by_month(priced_sales, load_no))

    def refresh(
        self,
        priced_sales: DataFrame,
        load_no: int,
        first_month: date,
        last_month: date = date.max,
    ) -> None:
        """Overwrite the partitions from ``first_month`` through ``last_month`` with their rows in ``priced_sales``."""
        start_date = first_month.replace(day=1)
        in_range = F.col("month_start").between(
            date_literal(start_date), date_literal(last_month)
        )
        sales_in_range = self._by_month(priced_sales, load_no).filter(in_range)
        self._table.replace_partitions(
            sales_in_range,
            lambda month: month is not None and start_date <= month <= last_month,
        )

    def totals(self) -> DataFrame:
        """Return the row count, revenue and load number of each monthly partition."""
        sales_by_month = self._table.read().groupBy("month_start")
        return sales_by_month.agg(
            F.count("*").alias("qtd"),
            money_sum("valor_faturamento").alias("revenue"),
            F.max("load_no").alias("load_no"),
        )

    @staticmethod
    def _by_month(priced_sales: DataFrame, load_no: int) -> DataFrame:
        parsed_sales = select_with_barrier(priced_sales, *priced_sales.columns)
        return parsed_sales.withColumns(
            {"load_no": F.lit(load_no), "month_start": month_of("data_venda")}
        )
