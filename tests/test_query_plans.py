"""Tests for physical plan properties that affect performance at scale."""

import re
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from caderneta.business import DEFAULT_REPORT_DATE
from caderneta.cli import query_functions
from caderneta.models import marts, staging
from caderneta.models.books import Books
from caderneta.operators import lineage, ordering
from tests.support import assert_matches_sql_definition, get_physical_plan, write_tables


@pytest.fixture
def similar_phones(tmp_path) -> str:
    # Synthetic phone numbers, many of which differ only by leading or trailing zeros.
    short_phones = [
        "".join(digits)
        for length in range(5)
        for digits in product("019", repeat=length)
    ]
    phones = [*short_phones, "9" * 41, "9" * 41 + "0", None]
    return write_tables(
        tmp_path,
        raw_clientes=[
            (None, f"Ana {phone}", phone, None, None, None, None) for phone in phones
        ],
        raw_vendas=[
            ("16/06/2026 10:00:00", service, phone)
            for phone in phones
            for service in ("Corte", "Barba")
        ],
        raw_precos=[("Corte", None, "40"), ("Corte", None, "45")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_clientes",
        "lapsed_clients",
        "sales_at_dated_price",
        "unpriced_services",
        "ingest_client_rows",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    shuffling_spark, awkward_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_physical_plan(query_functions()[name](shuffling_spark, awkward_dir)),
    )


def test_assign_sale_ids_avoids_single_partition_shuffle(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return lineage.materialize(df)

    monkeypatch.setattr(ordering, "materialize", record_plan_and_materialize)
    plans.append(
        get_physical_plan(
            staging.assign_sale_ids(Books.from_folder(spark, awkward_dir).priced_sales)
        )
    )
    assert re.findall(r"\bExchange (\w+)", "".join(plans)) == ["rangepartitioning"]


def test_packed_phone_sort_key_preserves_lexicographic_order(
    shuffling_spark, similar_phones
):
    with patch.object(
        ordering, "materialize", wraps=lineage.materialize
    ) as materialize_spy:
        numbered_df = staging.assign_sale_ids(
            Books.from_folder(shuffling_spark, similar_phones).priced_sales
        )
    assert_matches_sql_definition(numbered_df, "stg_vendas", similar_phones)
    assert re.search(
        r"Exchange rangepartitioning\(.*phone_bytes",
        get_physical_plan(materialize_spy.call_args.args[0]),
    )


def test_numeric_phone_join_key_matches_sales_to_correct_clients(
    shuffling_spark, similar_phones
):
    books = Books.from_folder(shuffling_spark, similar_phones)
    sale_lines_df = marts.build_sale_lines(
        staging.assign_sale_ids(books.priced_sales), books.clients
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(phone_number",
                get_physical_plan(sale_lines_df),
            )
        )
        == 2
    )
    assert_matches_sql_definition(
        sale_lines_df, "mart_vendas_analitica", similar_phones
    )


def test_sales_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, awkward_dir
):
    books = Books.from_folder(spark, awkward_dir)
    assert (
        get_physical_plan(books.dashboard(DEFAULT_REPORT_DATE)).count(
            "unreadable sale time"
        )
        == 1
    )
    after_shuffle, before_shuffle = re.split(
        r"\bExchange ",
        get_physical_plan(marts.aggregate_sales_by_phone(books.priced_sales)),
    )
    assert "partial_sum" in before_shuffle and "Join" not in after_shuffle


def test_double_submitted_sales_does_not_buffer_input_splits(spark, awkward_dir):
    *_, scan_stage = re.split(
        r"\bExchange ",
        get_physical_plan(
            query_functions()["double_submitted_sales"](spark, awkward_dir)
        ),
    )
    assert "FileScan" in scan_stage and not re.search(
        "Aggregate|Sort|Window", scan_stage
    )


def test_finance_mart_prunes_sales_scan_to_one_column(spark, awkward_dir):
    plan = get_physical_plan(
        marts.build_finance_mart(Books.from_folder(spark, awkward_dir).priced_sales)
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == [
        "servico:string",
        "servico:string,valor:string",
    ]
