"""Queries that build the staging models and marts from the raw tables in a data directory.

Mart queries write to ``warehouse_dir`` (scratch space by default) and return the published table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.business import DEFAULT_REPORT_DATE
from caderneta.models import marts, staging
from caderneta.models.books import Books
from caderneta.operators.lineage import scratch_scope
from caderneta.sources.warehouse import Warehouse


def stg_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned client registrations."""
    return Books.from_folder(spark, data_dir).clients


def stg_precos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned price list."""
    return Books.from_folder(spark, data_dir).prices


def stg_metas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed monthly revenue goals."""
    return Books.from_folder(spark, data_dir).goals


def stg_vendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced sales with sequential IDs assigned in chronological order."""
    return staging.assign_sale_ids(Books.from_folder(spark, data_dir).priced_sales)


def mart_dashboard(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build and publish the client mart: frequency, lifetime value, last visit, recency and age."""
    mart = Books.from_folder(spark, data_dir).dashboard(report_date)
    return Warehouse(spark, warehouse_dir).table("mart_dashboard").replace(mart)


def mart_financeiro(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish the finance mart: revenue, average ticket, best-selling service and sales count."""
    mart = marts.build_finance_mart(Books.from_folder(spark, data_dir).priced_sales)
    return Warehouse(spark, warehouse_dir).table("mart_financeiro").replace(mart)


def mart_indicacoes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish the referrer mart: referral count and referred revenue per referrer."""
    books = Books.from_folder(spark, data_dir)
    mart = marts.build_referrer_mart(
        books.clients, books.dashboard(DEFAULT_REPORT_DATE)
    )
    return Warehouse(spark, warehouse_dir).table("mart_indicacoes").replace(mart)


def mart_vendas_analitica(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and publish the sale-line mart: priced sales enriched with time-of-day and client attributes."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope(spark):
        mart = marts.build_sale_lines(
            staging.assign_sale_ids(books.priced_sales), books.clients
        )
        return warehouse.table("mart_vendas_analitica").replace(mart)


def clientes_unicos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per phone, with counts that expose duplicate and conflicting registrations."""
    return marts.deduplicate_clients(Books.from_folder(spark, data_dir).clients)
