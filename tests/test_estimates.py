"""Test that sketch estimates and iterative scores stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from caderneta.analytics import queries
from caderneta.business import DEFAULT_REPORT_DATE
from tests.support import assert_same_rows, run_sql_definition, rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_clients_are_within_five_percent(spark, data_dir):
    buyers_by_day = defaultdict(set)
    for phone, day, *_ in run_sql_definition("past_purchases", data_dir).fetchall():
        buyers_by_day[day].add(phone)
    days = (
        [
            min(buyers_by_day) + timedelta(n)
            for n in range((DEFAULT_REPORT_DATE - min(buyers_by_day)).days + 1)
        ]
        if buyers_by_day
        else []
    )
    actual = rows(queries.approx_active_clients(spark, data_dir))
    assert [day for day, *_ in actual] == days
    for day, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 31)):
            exact_count = len(
                set().union(
                    *(
                        buyers_by_day[day - timedelta(offset)]
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    ltv_by_bairro = defaultdict(list)
    for bairro, ltv in (
        run_sql_definition("mart_dashboard", data_dir)
        .select("bairro", "total_gasto_ltv")
        .fetchall()
    ):
        if ltv is not None:
            ltv_by_bairro[bairro].append(ltv)
    actual = rows(queries.approx_ltv_quantiles(spark, data_dir))
    assert dict(row[:2] for row in actual) == {
        bairro: len(values) for bairro, values in ltv_by_bairro.items()
    }
    for bairro, client_count, *quantiles in actual:
        for quantile, probability in zip(quantiles, (0.25, 0.5, 0.9, 0.99)):
            assert quantile in ltv_by_bairro[bairro]
            assert (
                sum(ltv < quantile for ltv in ltv_by_bairro[bairro])
                <= (probability + 0.005) * client_count + 1
            )
            assert (
                sum(ltv <= quantile for ltv in ltv_by_bairro[bairro])
                >= (probability - 0.005) * client_count - 1
            )


def assert_shared_phones(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        phone for phone, count in exact_counts.items() if count >= 0.002 * total
    } <= {phone for phone, *_ in actual}
    for phone, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[phone] >= 0.001 * total
        assert abs(estimate - exact_counts[phone]) <= max(0.0005 * total, 1)


def test_all_shared_phones_are_detected_with_counts_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        phone
        for phone, *_ in run_sql_definition("cleaned_sales", data_dir).fetchall()
        if phone is not None
    )
    assert_shared_phones(
        rows(queries.approx_shared_phones(spark, data_dir)), exact_counts
    )


def test_shared_phones_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    phone_expr = "CAST(CASE WHEN id % 500 = 0 THEN 0 WHEN id % 1100 = 1 THEN 1 ELSE id END AS STRING) AS telefone"
    sales_df = spark.range(400_000).selectExpr(
        "CAST(NULL AS STRING) AS data_hora", "'Corte' AS servico", phone_expr
    )
    sales_df.write.parquet(str(tmp_path / "raw_vendas.parquet"))
    exact_counts = Counter(sales_df.toArrow()["telefone"].to_pylist())
    assert_shared_phones(
        rows(queries.approx_shared_phones(spark, str(tmp_path))), exact_counts
    )


def test_referral_influence_matches_twenty_pagerank_iterations(spark, data_dir):
    edges = run_sql_definition("referral_pairs", data_dir).fetchall()
    phones = {phone for edge in edges for phone in edge}
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    scores = {phone: 1 / len(phones) for phone in phones}
    for _ in range(20):
        dangling_mass = sum(
            score for phone, score in scores.items() if not out_degree[phone]
        )
        contributions = {phone: dangling_mass / len(phones) for phone in phones}
        for client, referrer in edges:
            contributions[referrer] += scores[client] / out_degree[client]
        scores = {
            phone: 0.15 / len(phones) + 0.85 * contributions[phone] for phone in phones
        }
    expected = [(phone, in_degree[phone], score) for phone, score in scores.items()]
    assert_same_rows(rows(queries.referral_influence(spark, data_dir)), expected)
