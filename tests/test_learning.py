"""Test that the ML models outperform simple baselines on the holdout period without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from caderneta.learning import churn, queries, spend
from caderneta.learning.habits import HabitModel
from tests import plain_exports
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    create_dataframe,
    sort_rows,
    rows,
    submit_selected_checks,
    read_table_rows,
    write_tables,
)

# Maps each predictive query to its cutoff date and the columns that must not depend on later data.
PREDICTIONS = {
    "churn_risk": (date(2026, 5, 17), ["cliente_id", "risk"]),
    "future_spend": (date(2026, 3, 18), ["cliente_id", "predicted_spend"]),
    "revenue_forecast": (date(2026, 5, 19), ["servico", "forecast_date", "forecast"]),
    "service_recommendations": (
        date(2026, 3, 18),
        ["cliente_id", "posicao", "servico"],
    ),
}


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    results = {}
    return lambda name: results.get(name) or results.setdefault(
        name, getattr(queries, name)(spark, sample_dir)
    )


def get_sales_relative_to_cutoff(data_dir: str, query_name: str) -> list[tuple]:
    """Return priced sales with a non-null timestamp as (phone, days after the query's cutoff, service, value)."""
    cutoff = PREDICTIONS[query_name][0]
    priced_sales = run_sql_definition("stg_vendas", data_dir).fetchall()
    return [
        (phone, (time.date() - cutoff).days, service, value)
        for _, phone, time, service, value in priced_sales
        if time
    ]


def get_listed_services(data_dir: str) -> set[str]:
    return {
        service for service, *_ in run_sql_definition("stg_precos", data_dir).fetchall()
    } - {None}


def group_sales_by_client(data_dir: str, query_name: str) -> dict[str, list[tuple]]:
    sales_by_client = defaultdict(list)
    for phone, *sale in get_sales_relative_to_cutoff(data_dir, query_name):
        if phone:
            sales_by_client[phone].append(sale)
    return sales_by_client


def get_services_by_client(data_dir: str) -> dict[str, set[str]]:
    listed_services = get_listed_services(data_dir)
    sales_by_client = group_sales_by_client(data_dir, "service_recommendations")
    services_by_client = {
        phone: {service for day, service, _ in sales if day <= 0} & listed_services
        for phone, sales in sales_by_client.items()
    }
    return {
        phone: services for phone, services in services_by_client.items() if services
    }


def check_churn_risk(result, data_dir):
    days_by_client = {
        phone: [day for day, *_ in sales]
        for phone, sales in group_sales_by_client(data_dir, "churn_risk").items()
    }
    expected = [
        (
            phone,
            -max(day for day in sale_days if day <= 0),
            not any(0 < day <= 30 for day in sale_days),
        )
        for phone, sale_days in days_by_client.items()
        if any(-90 < day <= 0 for day in sale_days)
    ]
    assert_same_rows(rows(result.drop("risk")), expected)
    assert all(0 <= risk <= 1 for (risk,) in rows(result, "risk"))


def check_future_spend(result, data_dir):
    expected = [
        (
            phone,
            *(
                sum(value for day, _, value in sales if start < day <= start + 90)
                for start in (-90, 0)
            ),
        )
        for phone, sales in group_sales_by_client(data_dir, "future_spend").items()
        if any(day <= 0 for day, *_ in sales)
    ]
    assert_same_rows(rows(result.drop("predicted_spend")), expected)
    assert all(0 <= value < np.inf for (value,) in rows(result, "predicted_spend"))


def check_revenue_forecast(result, data_dir):
    revenue = Counter()
    for _, day, service, value in get_sales_relative_to_cutoff(
        data_dir, "revenue_forecast"
    ):
        revenue[service, day] += value
    expected = [
        (
            service,
            PREDICTIONS["revenue_forecast"][0] + timedelta(horizon),
            revenue[service, horizon],
            float(
                sum(
                    revenue[service, day]
                    for day in range(-27, 1)
                    if (horizon - day) % 7 == 0
                )
            )
            / 4,
        )
        for service in {service for service, day in revenue if day <= 0}
        & get_listed_services(data_dir)
        for horizon in range(1, 29)
    ]
    assert_same_rows(rows(result.drop("forecast")), expected)
    assert all(0 <= value < np.inf for (value,) in rows(result, "forecast"))


def check_service_recommendations(result, data_dir):
    services_by_client = get_services_by_client(data_dir)
    recommendations = rows(result)
    known_services = set().union(*services_by_client.values())
    expected_ranks = [
        (phone, i + 1)
        for phone, purchased in services_by_client.items()
        for i in range(min(3, len(known_services - purchased)))
    ]
    assert [row[:2] for row in recommendations] == sort_rows(expected_ranks)
    assert len(
        {
            (phone, service)
            for phone, _, service in recommendations
            if service in known_services - services_by_client[phone]
        }
    ) == len(expected_ranks)


def check_client_segments(result, data_dir):
    assert_same_rows(
        rows(result.drop("segment")),
        [row[:4] for row in run_sql_definition("rfm_scores", data_dir).fetchall()],
    )
    assert {segment for (segment,) in rows(result, "segment")} <= set(range(5))


CHECKS = {
    "churn_risk": check_churn_risk,
    "future_spend": check_future_spend,
    "revenue_forecast": check_revenue_forecast,
    "service_recommendations": check_service_recommendations,
    "client_segments": check_client_segments,
}


@pytest.fixture(scope="module")
def learning_checks(
    request, spark, shuffling_spark, awkward_dir, empty_dir, tmp_path_factory
):
    single_sale_tables = {
        "raw_vendas": [("18/03/2026 10:00:00", "Corte", "1")],
        "raw_precos": [("Corte", None, "-1")],
    }
    single_dir = write_tables(tmp_path_factory.mktemp("single"), **single_sale_tables)
    inputs = {
        "awkward": (shuffling_spark, awkward_dir),
        "single": (spark, single_dir),
        "empty": (spark, empty_dir),
    }

    def run_check(tables: str, name: str) -> None:
        session, data_dir = inputs[tables]
        CHECKS[name](getattr(queries, name)(session, data_dir), data_dir)

    yield from submit_selected_checks(request, run_check, "tables", "name")


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("tables", ["awkward", "single", "empty"])
def test_rows_and_labels_match_reference_on_edge_cases(learning_checks, tables, name):
    learning_checks[tables, name].result()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_churn_risk_outperforms_recency_and_constant_baselines(on_sample, sample_dir):
    check_churn_risk(on_sample("churn_risk"), sample_dir)
    churn_pdf = on_sample("churn_risk").toPandas()
    assert area_under_curve(churn_pdf.risk, churn_pdf.went_missing) > area_under_curve(
        churn_pdf.days_away, churn_pdf.went_missing
    )
    assert (
        (churn_pdf.risk - churn_pdf.went_missing) ** 2
    ).mean() <= 0.85 * churn_pdf.went_missing.var(ddof=0)


def test_predicted_spend_outperforms_prior_period_baseline(on_sample, sample_dir):
    check_future_spend(on_sample("future_spend"), sample_dir)
    prior, actual, predicted = np.array(
        rows(on_sample("future_spend").drop("cliente_id")), float
    ).T
    assert abs(predicted - actual).mean() < abs(prior - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_forecast_outperforms_weekday_mean_baseline(on_sample, sample_dir):
    check_revenue_forecast(on_sample("revenue_forecast"), sample_dir)
    forecast_rows = rows(
        on_sample("revenue_forecast"), "actual", "baseline", "forecast"
    )
    actual, baseline, forecast = np.array(forecast_rows, float).T
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_forecast_fits_trend_per_service(spark, tmp_path):
    cutoff = PREDICTIONS["revenue_forecast"][0]
    sales_rows = [
        (f"{cutoff + timedelta(day):%d/%m/%Y} 10:00:00", service, "1")
        for day in range(-200, 29)
        for service, count in (
            ("sobe", 60 + day // 4),
            ("desce", 20 - day // 4),
            ("parado", int(day < -100)),
        )
        for _ in range(count)
    ]
    prices = [(service, None, "10") for service in ("sobe", "desce", "parado")]
    forecast_df = queries.revenue_forecast(
        spark, write_tables(tmp_path, raw_vendas=sales_rows, raw_precos=prices)
    )
    totals = rows(forecast_df.groupBy("servico").sum("actual", "baseline", "forecast"))
    for service, actual, baseline, forecast in totals:
        assert abs(forecast - float(actual)) <= (
            10 if service == "parado" else abs(baseline - float(actual)) / 5
        )


def test_spend_model_trains_on_every_historical_period(spark):
    cutoff = PREDICTIONS["future_spend"][0]
    visits = [
        ("1", cutoff - timedelta(days_ago), 10, None) for days_ago in range(0, 700, 20)
    ]
    timeline_df = create_dataframe(
        spark, "cliente_id string, day date, spend long, signup_day date", visits
    )
    with patch.object(spend, "snapshots", wraps=spend.snapshots) as snapshots_spy:
        spend.train(timeline_df, cutoff)
    assert snapshots_spy.call_args.args[1] == [
        cutoff - timedelta(days_ago) for days_ago in range(90, 700, 90)
    ]


def test_recommendations_outperform_popularity_baseline(on_sample, sample_dir):
    check_service_recommendations(on_sample("service_recommendations"), sample_dir)
    services_by_client = get_services_by_client(sample_dir)
    buyer_counts = Counter(
        service for purchased in services_by_client.values() for service in purchased
    )
    ranked_services = sorted(
        buyer_counts, key=lambda service: (-buyer_counts[service], service)
    )
    baseline = {
        (phone, service)
        for phone, purchased in services_by_client.items()
        for service in [s for s in ranked_services if s not in purchased][:3]
    }
    sales = get_sales_relative_to_cutoff(sample_dir, "service_recommendations")
    holdout_purchases = {
        (phone, service) for phone, day, service, _ in sales if day > 0
    }
    recommendations = set(
        rows(on_sample("service_recommendations"), "cliente_id", "servico")
    )
    assert len(recommendations & holdout_purchases) >= 1.5 * len(
        baseline & holdout_purchases
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, on_sample, sample_dir, tmp_path, name
):
    cutoff, columns = PREDICTIONS[name]

    def is_available_at_cutoff(time: str | None) -> bool:
        return (
            not plain_exports.is_time(time or "")
            or datetime.strptime(time.split()[0], "%d/%m/%Y").date() <= cutoff
        )

    dated_tables = "raw_vendas", "raw_clientes"
    snapshot = {
        table: [
            row
            for row in read_table_rows(sample_dir, table)
            if is_available_at_cutoff(row[0])
        ]
        for table in dated_tables
    }
    snapshot_dir = write_tables(
        tmp_path, raw_precos=read_table_rows(sample_dir, "raw_precos"), **snapshot
    )
    assert_same_rows(
        rows(getattr(queries, name)(spark, snapshot_dir), *columns),
        rows(on_sample(name), *columns),
    )


def test_segments_have_lower_inertia_than_any_single_rfm_score(
    spark, sample_dir, warehouse
):
    segments_df = queries.client_segments(
        spark, sample_dir, warehouse_dir=warehouse.root
    )
    rfm_pdf = (
        run_sql_definition("rfm_scores", sample_dir)
        .df()
        .merge(segments_df.select("cliente_id", "segment").toPandas())
    )
    features = pd.concat(
        [
            rfm_pdf.recency_days,
            np.log(rfm_pdf.visit_days),
            np.log1p(rfm_pdf.spend.clip(lower=0)),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(rfm_pdf.segment) < min(
        compute_inertia(rfm_pdf[score]) for score in ("r_score", "f_score", "m_score")
    )
    centroids = features.groupby(rfm_pdf.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 5 and (nearest_centroid == rfm_pdf.segment).mean() >= 0.95
    assert rows(warehouse.read("segment_profiles"), "segment", "clients") == sorted(
        Counter(rfm_pdf.segment).items()
    )


def test_daily_scoring_reuses_saved_model_and_trains_missing_model(
    spark, awkward_dir, warehouse
):
    risks_df = queries.churn_risk(spark, awkward_dir, date(2026, 6, 16), warehouse.root)
    scores_df = queries.score_clients(
        spark, awkward_dir, date(2026, 6, 17), warehouse.root
    )
    assert_same_rows(
        rows(scores_df.dropna(), "cliente_id", "risk"),
        rows(risks_df, "cliente_id", "risk"),
    )
    assert warehouse.table(churn.MODEL_TABLE).manifest().version == 1
    assert "intercept" in HabitModel.load(warehouse, spend.MODEL_TABLE).coefficients
