"""Staging models that clean and type the all-string raw tables. Duplicate rows are always preserved."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.business import business_key
from caderneta.functions.columns import ColumnOrName
from caderneta.functions.parsing import (
    sale_time,
    try_amount,
    try_date,
    try_price,
    try_time,
    try_whole_number,
)
from caderneta.functions.text import client_text, phone_key, service_name
from caderneta.operators.frames import select_with_barrier
from caderneta.operators.joins import lookup_join
from caderneta.operators.ordering import with_row_number

SALE_COLUMNS = ("cliente_id", "data_venda", "servico")

# The phone key packed two digits per byte (right-padded with a zero), plus its original length.
# Together, these columns preserve the key's equality and sort order.
PACKED_PHONE_COLUMNS = ("phone_bytes", "phone_length")

# Table -> output column -> (parser, raw source column).
_CLEANING_RULES = {
    "clients": {
        "cliente_id": (phone_key, "telefone"),
        "nome": (client_text, "nome"),
        "data_nascimento": (try_date, "data_nascimento"),
        "bairro": (client_text, "bairro"),
        "indicacao": (client_text, "indicacao"),
        "tel_indicacao": (phone_key, "tel_indicacao"),
    },
    "sales": {
        "cliente_id": (phone_key, "telefone"),
        "data_venda": (sale_time, "data_hora"),
        "servico": (service_name, "servico"),
    },
    "prices": {
        "servico": (service_name, "servico"),
        "data_criacao": (try_date, "data_criacao"),
        "valor": (try_price, "valor"),
    },
    "goals": {
        "mes": (try_whole_number, "mes"),
        "ano": (try_whole_number, "ano"),
        "meta": (try_amount, "meta"),
    },
}


@cache
def _get_cleaning_expressions(table: str) -> list[Column]:
    """Return the column expressions that clean ``table``.

    Cached because building them takes hundreds of JVM calls, and every query and micro-batch needs them.
    """
    return [
        parse(source_col).alias(name)
        for name, (parse, source_col) in _CLEANING_RULES[table].items()
    ]


def _clean_table(raw_df: DataFrame, table: str, *extra_cols: Column) -> DataFrame:
    return raw_df.select(
        *business_key(raw_df), *_get_cleaning_expressions(table), *extra_cols
    )


def clean_clients(raw_clientes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Clean registrations: key by phone digits, uppercase the text fields and parse the birth date."""
    return _clean_table(raw_clientes, "clients", *extra_cols)


def clean_registrations(raw_clientes: DataFrame) -> DataFrame:
    """Apply ``clean_clients`` and add ``signup_time``, which is null if the timestamp cannot be parsed."""
    return clean_clients(raw_clientes, try_time("data_hora").alias("signup_time"))


def clean_prices(raw_precos: DataFrame) -> DataFrame:
    """Clean the price list and normalise service names. Unparseable dates and prices become null."""
    return _clean_table(raw_precos, "prices")


def clean_goals(raw_metas: DataFrame) -> DataFrame:
    """Parse monthly revenue goals. Unparseable values become null; ranges are not validated."""
    return _clean_table(raw_metas, "goals")


def clean_sales(raw_vendas: DataFrame) -> DataFrame:
    """Return one cleaned, unpriced row per sale. An unparseable non-null timestamp fails the job."""
    return _clean_table(raw_vendas, "sales")


def price_or_zero(price: ColumnOrName) -> Column:
    """Default a null price to 0.00."""
    return F.coalesce(price, F.lit(Decimal("0.00")))


def price_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each sale to every price row for its service, regardless of date. Missing prices default to 0.00."""
    business_cols = business_key(sales)
    priced_sales = lookup_join(
        sales, prices.drop("data_criacao"), [*business_cols, "servico"]
    )
    return priced_sales.select(
        *business_cols, *SALE_COLUMNS, price_or_zero("valor").alias("valor_faturamento")
    )


def with_price_totals(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the row count and revenue that ``price_sales`` would produce for each sale, without the fan-out."""
    join_keys = [*business_key(sales), "servico"]
    price_totals = prices.groupBy(*join_keys).agg(
        F.count("*").alias("prices"), F.sum("valor").alias("valor")
    )
    return lookup_join(sales, price_totals, join_keys).select(
        *sales.columns,
        F.coalesce("prices", F.lit(1)).alias("priced_rows"),
        price_or_zero("valor").alias("priced_revenue"),
    )


def with_packed_phone(df: DataFrame) -> DataFrame:
    """Replace ``cliente_id`` with ``PACKED_PHONE_COLUMNS`` to reduce shuffle size.

    Phone numbers compress poorly, so they go last to keep the compressible columns contiguous.
    """
    length = F.octet_length("cliente_id")
    packed = F.unhex(F.rpad("cliente_id", length + length % 2, "0"))
    other_cols = df.drop("cliente_id").columns
    return select_with_barrier(
        df, packed.alias("phone_bytes"), length.alias("phone_length"), keep=other_cols
    )


def assign_sale_ids(priced_sales: DataFrame) -> DataFrame:
    """Assign a sequential ``venda_id`` in chronological order, starting at 1.

    All other columns act as tie-breakers, so only identical rows can swap IDs and the output
    is deterministic.
    """
    business_cols = business_key(priced_sales)
    sort_cols = ["data_venda", *PACKED_PHONE_COLUMNS, "servico", "valor_faturamento"]
    numbered = with_row_number(
        with_packed_phone(priced_sales), sort_cols, "venda_id", within=business_cols
    )
    numbered = numbered.withColumn(
        "cliente_id", F.left(F.hex("phone_bytes"), "phone_length")
    )
    return numbered.select(
        *business_cols, "venda_id", *SALE_COLUMNS, "valor_faturamento"
    )


def filter_with_phone_key(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``cliente_id`` and ``columns`` from the sales or registrations with a non-empty phone key."""
    return select_with_barrier(df, "cliente_id", *columns).filter(
        F.col("cliente_id") != ""
    )
