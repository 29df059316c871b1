"""Single entry point to the staging models for a set of raw tables."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caderneta.business import BUSINESS
from caderneta.models import marts, staging
from caderneta.operators.joins import lookup_join
from caderneta.sources.tables import read_table


def filter_by_businesses(df: DataFrame, businesses: DataFrame | None) -> DataFrame:
    """Filter to the given businesses, or return all rows if ``businesses`` is None."""
    return (
        df
        if businesses is None
        else lookup_join(df, businesses, [BUSINESS], "left_semi")
    )


class Books:
    """Lazy staging models over raw tables, which ``table_loader`` loads by name on first use.

    For multi-tenant tables, ``businesses`` lists the distinct businesses to process.
    """

    def __init__(
        self,
        table_loader: Callable[[str], DataFrame],
        businesses: DataFrame | None = None,
    ):
        self._open_table = table_loader
        self.businesses = businesses

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Books":
        """Create an instance that reads each raw table from ``<table>.parquet`` in ``data_dir``."""
        return cls(lambda table_name: read_table(spark, data_dir, table_name))

    def read_raw(self, table_name: str) -> DataFrame:
        """Read a raw table, filtered to the selected businesses."""
        return filter_by_businesses(self._open_table(table_name), self.businesses)

    @cached_property
    def clients(self) -> DataFrame:
        """Cleaned registrations."""
        return staging.clean_clients(self.read_raw("raw_clientes"))

    @cached_property
    def registrations(self) -> DataFrame:
        """Cleaned registrations with their ``signup_time``."""
        return staging.clean_registrations(self.read_raw("raw_clientes"))

    @cached_property
    def prices(self) -> DataFrame:
        """The cleaned price list."""
        return staging.clean_prices(self.read_raw("raw_precos"))

    @cached_property
    def goals(self) -> DataFrame:
        """Typed monthly goals."""
        return staging.clean_goals(self.read_raw("raw_metas"))

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned sales without prices, one row per sale."""
        return staging.clean_sales(self.read_raw("raw_vendas"))

    @cached_property
    def priced_sales(self) -> DataFrame:
        """The rows of ``stg_vendas`` without ``venda_id``, which requires a sort and is rarely needed."""
        return staging.price_sales(self.sales, self.prices)

    def dashboard(self, report_date: date) -> DataFrame:
        """Build the client mart as of ``report_date``."""
        return marts.dashboard(self.clients, self.priced_sales, report_date)
