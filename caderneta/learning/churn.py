"""Churn prediction for recent buyers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.business import MISSING_AFTER_DAYS
from caderneta.learning.habits import HabitModel, snapshots

MODEL_TABLE = "churn_model"

# Only clients who bought within this many days are at risk; the rest have already churned.
RECENT_DAYS = 90


def _label_recent_buyers(timeline: DataFrame, *cutoffs: date) -> DataFrame:
    recent_buyers = snapshots(timeline, cutoffs, MISSING_AFTER_DAYS).filter(
        F.col("days_away") < RECENT_DAYS
    )
    return recent_buyers.withColumn("went_missing", F.col("later_visits") == 0)


def train(timeline: DataFrame, cutoff: date, periods: int = 1) -> HabitModel:
    """Fit a logistic regression on a bounded sample: the latest 30-day ``periods`` with labels known by ``cutoff``."""
    period_starts = (
        cutoff - timedelta(days=MISSING_AFTER_DAYS * offset)
        for offset in range(1, periods + 1)
    )
    training_data = _label_recent_buyers(timeline, *period_starts)
    return HabitModel.fit(
        training_data, F.col("went_missing").cast("double"), "binomial"
    )


def score(timeline: DataFrame, model: HabitModel, cutoff: date) -> DataFrame:
    """Predict each recent buyer's ``risk`` of no purchase in the next 30 days, with the outcome observed so far."""
    risk = 1 / (1 + F.exp(-model.linear_score()))
    return _label_recent_buyers(timeline, cutoff).select(
        "cliente_id", "days_away", "went_missing", risk.alias("risk")
    )
