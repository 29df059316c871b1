"""Predict each client's spend over the next 90 days as expected visits times the client's average ticket."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.columns import number_array
from caderneta.functions.dates import days_before
from caderneta.learning.habits import HabitModel, snapshots, mean_visit_gap

MODEL_TABLE = "spend_model"

HORIZON_DAYS = 90

# Number of horizon-length periods in a year.
_SEASONS = 4


def _log_expected_visits() -> Column:
    return F.log(HORIZON_DAYS / mean_visit_gap())


def train(timeline: DataFrame, cutoff: date) -> HabitModel:
    """Fit a Poisson regression of visits, relative to each client's usual rate, on the periods before ``cutoff``.

    The label is visits rather than spend, so a shared phone's revenue cannot dominate the fit. Periods
    are weighted so that each season has the same total weight and none biases the predictions.
    """
    # Train on each period that follows one with visits. The date range bounds how many are collected.
    period_index = F.floor(days_before("day", cutoff) / HORIZON_DAYS)
    periods = sorted(
        period
        for (period,) in timeline.filter(period_index > 0)
        .select(period_index)
        .distinct()
        .collect()
    ) or [1]
    periods_per_season = Counter(period % _SEASONS for period in periods)
    season_weights = number_array(
        (1 / max(periods_per_season[season], 1) for season in range(_SEASONS)), "double"
    )
    weight = F.get(
        season_weights,
        (days_before("cutoff", cutoff) / HORIZON_DAYS).cast("int") % _SEASONS,
    )
    examples = snapshots(
        timeline,
        [cutoff - timedelta(days=HORIZON_DAYS * period) for period in periods],
        HORIZON_DAYS,
    )
    return HabitModel.fit(
        examples,
        F.col("later_visits"),
        "poisson",
        offset=_log_expected_visits(),
        weight=weight,
    )


def score(timeline: DataFrame, model: HabitModel, cutoff: date) -> DataFrame:
    """Return each client's ``predicted_spend`` after the cutoff, with the prior and actual spend."""
    predicted_visits = F.least(
        F.exp(model.linear_score() + _log_expected_visits()), F.lit(HORIZON_DAYS)
    )
    return snapshots(timeline, [cutoff], HORIZON_DAYS).select(
        "cliente_id",
        "prior_spend",
        F.col("later_spend").alias("actual_spend"),
        (predicted_visits * F.greatest("ticket", F.lit(0))).alias("predicted_spend"),
    )
