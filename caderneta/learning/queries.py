"""Entry points for the ML models, each trained on the raw tables in a data directory.

Predictive models use no data after their ``cutoff``. The default cutoffs are chosen so that the
prediction horizon has just ended, and actuals are returned alongside the predictions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caderneta.analytics.loyalty import visit_days
from caderneta.analytics.value import compute_rfm_metrics
from caderneta.business import DEFAULT_REPORT_DATE, MISSING_AFTER_DAYS
from caderneta.learning import churn, forecast, recommendations, segments, spend
from caderneta.learning.habits import HabitModel, with_signups
from caderneta.models.books import Books
from caderneta.sources.warehouse import Warehouse


def _cutoff_for(horizon_days: int) -> date:
    """Return the cutoff whose horizon ends the day before the default report date."""
    return DEFAULT_REPORT_DATE - timedelta(days=horizon_days + 1)


CHURN_CUTOFF = _cutoff_for(MISSING_AFTER_DAYS)
SPEND_CUTOFF = _cutoff_for(spend.HORIZON_DAYS)
FORECAST_CUTOFF = _cutoff_for(forecast.FORECAST_WEEKS * forecast.DAYS_PER_WEEK)


def _load_timeline(spark: SparkSession, data_dir: str, until: date) -> DataFrame:
    books = Books.from_folder(spark, data_dir)
    return with_signups(visit_days(books.priced_sales, until), books.registrations)


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CHURN_CUTOFF,
    warehouse_dir: str | None = None,
    periods: int = 1,
) -> DataFrame:
    """Train the churn model on the latest 30-day ``periods``, save it, and return each recent buyer's churn risk."""
    timeline = _load_timeline(
        spark, data_dir, cutoff + timedelta(days=MISSING_AFTER_DAYS)
    )
    model = churn.train(timeline, cutoff, periods)
    model.save(Warehouse(spark, warehouse_dir), churn.MODEL_TABLE)
    return churn.score(timeline, model, cutoff)


def future_spend(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SPEND_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train and save the spend model, and predict each client's spend over the next 90 days."""
    timeline = _load_timeline(
        spark, data_dir, cutoff + timedelta(days=spend.HORIZON_DAYS)
    )
    model = spend.train(timeline, cutoff)
    model.save(Warehouse(spark, warehouse_dir), spend.MODEL_TABLE)
    return spend.score(timeline, model, cutoff)


def score_clients(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run daily scoring: predict spend for every buyer and churn risk for recent buyers.

    Models are loaded from the warehouse. A missing model is trained and saved first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cutoff = report_date - timedelta(days=1)
    timeline = _load_timeline(spark, data_dir, cutoff)
    scores = []
    for task in (spend, churn):
        if not warehouse.table(task.MODEL_TABLE).exists():
            task.train(timeline, cutoff).save(warehouse, task.MODEL_TABLE)
        scores.append(
            task.score(timeline, HabitModel.load(warehouse, task.MODEL_TABLE), cutoff)
        )
    spend_df, churn_df = scores
    return spend_df.join(churn_df, "cliente_id", "left").select(
        "cliente_id", "prior_spend", "predicted_spend", "risk"
    )


def client_segments(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each buyer's behavioural segment, and write segment sizes and means to ``segment_profiles``."""
    segmented = segments.with_segments(
        compute_rfm_metrics(
            Books.from_folder(spark, data_dir).priced_sales, report_date
        )
    )
    Warehouse(spark, warehouse_dir).table("segment_profiles").replace(
        segments.profiles(segmented)
    )
    return segmented


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each service's daily revenue four weeks ahead, to assess whether the revenue goal is achievable."""
    books = Books.from_folder(spark, data_dir)
    return forecast.forecast_service_revenue(books.priced_sales, books.prices, cutoff)


def service_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = SPEND_CUTOFF
) -> DataFrame:
    """Recommend up to three services each client has not purchased, based on what similar clients buy."""
    books = Books.from_folder(spark, data_dir)
    return recommendations.recommend(books.sales, books.prices, cutoff)
