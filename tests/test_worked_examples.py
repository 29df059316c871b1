"""Tests for the analytics queries on a small salon dataset, with manually derived results and column types."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from caderneta.analytics import peers
from caderneta.cli import query_functions
from caderneta.sources.tables import TAB_COLUMNS
from tests import made_up
from tests.support import (
    assert_same_rows,
    create_dataframe,
    rows,
    submit_selected_checks,
    write_tables,
)

# Phone 1 is registered twice and phone 9 is unregistered. "Barba" has two prices, so each sale of it counts twice and totals 30.
INPUT_TABLES = {
    "raw_precos": [
        ("Corte", "1/1/2026", "40"),
        ("Barba", "1/1/2026", "10"),
        ("Barba", "1/6/2026", "20"),
    ],
    "raw_metas": [("4", "2026", "50"), ("6", "2026", "60")],
    "raw_clientes": [
        ("01/04/2026 08:00:00", "Ana", "1", "1/1/1990", "Sé", None, None),
        ("01/05/2026 08:00:00", "Ana", "1", "1/1/1990", "Luz", None, None),
        ("02/04/2026 08:00:00", "Bia", "2", "ontem", "Sé", "Sim", "1"),
        ("02/05/2026 08:00:00", "Ana", "3", "1/1/1990", "Sé", "Sim", "2"),
    ],
    "raw_vendas": [
        ("06/04/2026 10:00:00", "Corte", "1"),
        ("06/04/2026 10:30:00", "Barba", "2"),
        ("04/05/2026 10:00:00", "Corte", "2"),
        ("04/05/2026 10:01:00", "Corte", "2"),
        ("15/06/2026 00:00:00", "Barba", "1"),
        ("16/06/2026 10:00:00", "Cortes", "9"),
    ],
}
JANUARY, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (1, 4, 5, 6))
LAST_SALE = datetime(2026, 6, 16, 10)
TYPE_NAMES = {
    "decimal(38,2)": "money",
    "decimal(10,2)": "price",
    "timestamp_ntz": "time",
    "bigint": "long",
}

# Query name -> (expected column types, row filter, expected rows).
EXAMPLES = {
    "rfm_scores": (
        "string long long money int int int",
        "true",
        [
            ("1", 2, 2, 70, 2, 2, 2),
            ("2", 44, 2, 110, 1, 2, 4),
            ("9", 1, 1, 0, 4, 1, 1),
        ],
    ),
    "cohort_retention": (
        "date int long long double money",
        "true",
        [
            (APRIL, 0, 2, 2, 1.0, 70),
            (APRIL, 1, 2, 1, 0.5, 80),
            (APRIL, 2, 2, 1, 0.5, 30),
            (JUNE, 0, 1, 1, 1.0, 0),
        ],
    ),
    "revenue_rollup": (
        "int date string string long long money",
        "level < 2 OR month(month_start) = 4",
        [
            (0, None, None, None, 11, 8, 250),
            (1, APRIL, None, None, 4, 3, 110),
            (1, MAY, None, None, 2, 2, 80),
            (1, JUNE, None, None, 5, 3, 60),
            (2, APRIL, "LUZ", None, 1, 1, 40),
            (2, APRIL, "SÉ", None, 3, 3, 70),
            (3, APRIL, "LUZ", "corte", 1, 1, 40),
            (3, APRIL, "SÉ", "barba", 2, 2, 30),
            (3, APRIL, "SÉ", "corte", 1, 1, 40),
        ],
    ),
    "kpi_backfill": (
        "date double" + 4 * " money long",
        "data_referencia >= '2026-06-15'",
        [
            (date(2026, 6, 15), 150 / 5, 0, 0, 0, 0, 0, 0, 0, 0),
            (date(2026, 6, 16), 180 / 7, 30, 2, 30, 2, 30, 2, 30, 2),
            (date(2026, 6, 17), 180 / 8, 0, 0, 0, 1, 30, 3, 30, 3),
        ],
    ),
    "lapsed_clients": (
        "string string date long money string",
        "true",
        [
            ("2", "BIA", date(2026, 5, 4), 44, 110, "corte"),
        ],
    ),
    "visit_intervals": (
        "string long double double long date",
        "true",
        [
            ("1", 2, 70.0, 70.0, 70, date(2026, 8, 24)),
            ("2", 2, 28.0, 28.0, 28, JUNE),
        ],
    ),
    "monthly_client_flow": (
        "date" + 5 * " long",
        "true",
        [
            (APRIL, 2, 2, 0, 0, 0),
            (MAY, 1, 0, 1, 0, 1),
            (JUNE, 2, 1, 0, 1, 1),
        ],
    ),
    "top_clients_per_bairro": (
        "string int string string money double string",
        "true",
        [
            ("LUZ", 1, "1", "ANA", 70, 1.0, "Ativo"),
            ("SÉ", 1, "2", "BIA", 110, 110 / 180, "Sumido"),
            ("SÉ", 2, "1", "ANA", 70, 70 / 180, "Ativo"),
        ],
    ),
    "referred_vs_direct": (
        "date boolean long long long money double",
        "true",
        [
            (APRIL, False, 1, 1, 1, 70, 70.0),
            (APRIL, True, 1, 1, 1, 110, 110.0),
            (MAY, True, 1, 0, 0, 0, 0.0),
        ],
    ),
    "ltv_concentration": (
        "string long money money double",
        "true",
        [
            ("2", 1, 110, 110, 110 / 180),
            ("1", 2, 70, 180, 1.0),
            ("9", 3, 0, 180, 1.0),
        ],
    ),
    "monthly_goal_attainment": (
        "int int price money double money date",
        "true",
        [
            (2026, 4, 50, 70, 140.0, 0, date(2026, 4, 6)),
            (2026, 5, None, 80, None, None, None),
            (2026, 6, 60, 30, 50.0, 30, None),
        ],
    ),
    "demand_by_hour": (
        "string long long money long double",
        "qtd > 0",
        [
            ("Segunda", 0, 2, 30, 1, 2 / 8),
            ("Segunda", 10, 5, 150, 2, 5 / 8),
            ("Terça", 10, 1, 0, 1, 1 / 8),
        ],
    ),
    "service_mix_monthly": (
        "date string long money double long money",
        "true",
        [
            (APRIL, "barba", 2, 30, 3 / 7, 1, 30),
            (APRIL, "corte", 1, 40, 4 / 7, 2, 40),
            (MAY, "corte", 2, 80, 1.0, 1, 40),
            (JUNE, "barba", 2, 30, 1.0, 1, 30),
            (JUNE, "cortes", 1, 0, 0.0, 2, 0),
        ],
    ),
    "sales_at_dated_price": (
        "string time string date price",
        "servico <> 'corte'",
        [
            ("1", datetime(2026, 6, 15), "barba", JUNE, 20),
            ("2", datetime(2026, 4, 6, 10, 30), "barba", JANUARY, 10),
            ("9", LAST_SALE, "cortes", None, 0),
        ],
    ),
    "client_versions": (
        "string int string string time time",
        "cliente_id = '1'",
        [
            ("1", 1, "ANA", "SÉ", datetime(2026, 4, 1, 8), datetime(2026, 5, 1, 8)),
            ("1", 2, "ANA", "LUZ", datetime(2026, 5, 1, 8), None),
        ],
    ),
    "mart_inflation_audit": (
        "date long long money long money money",
        "true",
        [
            (APRIL, 2, 3, 70, 4, 110, 0),
            (MAY, 2, 2, 80, 2, 80, 0),
            (JUNE, 2, 3, 30, 5, 60, 0),
        ],
    ),
    "unregistered_phones": (
        "string long money time time string",
        "true",
        [("9", 1, 0, LAST_SALE, LAST_SALE, None)],
    ),
    "unpriced_services": (
        "string string long string int",
        "true",
        [("cortes", "not_listed", 1, "corte", 1)],
    ),
    "double_submitted_sales": (
        "string string time long",
        "true",
        [("2", "corte", datetime(2026, 5, 4, 10, 1), 60)],
    ),
    "referral_chains": (
        "string string string long boolean",
        "true",
        [
            ("1", None, "1", 0, False),
            ("2", "1", "1", 1, False),
            ("3", "2", "1", 2, False),
        ],
    ),
    "referral_downline_value": (
        "string long long long money",
        "true",
        [("1", 1, 2, 2, 110), ("2", 1, 1, 1, 0)],
    ),
    "client_identities": (
        "string string long money",
        "true",
        [
            ("1", "1", 2, 70),
            ("2", "2", 1, 110),
            ("3", "1", 2, 70),
        ],
    ),
    "qualidade_dados": (
        "string string long long long",
        "null_count + invalid_count > 0",
        [
            ("raw_clientes", "data_nascimento", 4, 0, 1),
            ("raw_clientes", "tel_indicacao", 4, 2, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_checks(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("salon"), **INPUT_TABLES)

    def check_example(name: str) -> None:
        result_df, (expected_types, row_filter, expected_rows) = (
            query_functions()[name](spark, data_dir),
            EXAMPLES[name],
        )
        assert [
            TYPE_NAMES.get(dtype, dtype) for _, dtype in result_df.dtypes
        ] == expected_types.split()
        assert_same_rows(rows(result_df.filter(row_filter)), expected_rows)

    yield from submit_selected_checks(request, check_example, "name")


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_worked_example(example_checks, name):
    example_checks[name,].result()


def test_lift_includes_single_service_baskets(spark, tmp_path):
    purchases = [
        ("1", "Corte"),
        ("1", "Corte"),
        ("1", "Barba"),
        ("2", "Corte"),
        ("3", "Pé"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_vendas=[
            ("16/06/2026 10:00:00", service, phone) for phone, service in purchases
        ],
    )
    assert rows(query_functions()["services_bought_together"](spark, data_dir)) == [
        ("barba", "corte", 1, 1, 2, 1.5)
    ]


def test_peer_benchmark_ranks_ties_equally_and_ignores_null_metrics(shuffling_spark):
    ten, thirty = Decimal(10), Decimal(30)
    spa_metrics = [
        (1, "spa", ten, ten, 0.5),
        (2, "spa", thirty, ten, 0.25),
        (3, "spa", thirty, None, None),
    ]
    schema = "empresa_id long, tipo_negocio string, ticket_medio decimal(38,2), valor_mes decimal(38,2)"
    metrics_df = create_dataframe(
        shuffling_spark,
        f"{schema}, lapsed_share double",
        [*spa_metrics, (4, None, ten, None, 1.0)],
    )
    assert rows(peers.benchmark(metrics_df)) == [
        (1, "spa", 3, 10, 10, 0.5, 30, 10, 0.375, 3, 1, 2),
        (2, "spa", 3, 30, 10, 0.25, 30, 10, 0.375, 1, 1, 1),
        (3, "spa", 3, 30, None, None, 30, 10, 0.375, 1, None, None),
        (4, None, 1, 10, None, 1, 10, None, 1, 1, None, 1),
    ]


def test_peer_benchmark_computes_metrics_from_sheet_exports(spark, tmp_path):
    csv_by_tab = {
        tab: made_up.build_csv(columns, INPUT_TABLES[f"raw_{tab}"])
        for tab, columns in TAB_COLUMNS.items()
    }
    exports = [
        (export_id, 7, tab, LAST_SALE, csv_text)
        for export_id, (tab, csv_text) in enumerate(csv_by_tab.items())
    ]
    data_dir = write_tables(
        tmp_path,
        sheet_exports=exports,
        config_empresas=[(7, '{"tipo_negocio": "spa"}')],
    )
    result_df = query_functions()["peer_benchmark"](spark, data_dir)
    assert rows(result_df) == [(7, "spa", 1, 22.5, 30, 1 / 3, 22.5, 30, 1 / 3, 1, 1, 1)]
    expected_types = (
        "long string long money money double double double double long long long"
    )
    assert [
        TYPE_NAMES.get(dtype, dtype) for _, dtype in result_df.dtypes
    ] == expected_types.split()
