"""Regression models that predict a client's future visits from past visit recency and frequency.

A snapshot holds a client's features as of a cutoff date and, separately, the outcomes over the
horizon after it. Models are trained on snapshots whose horizon has fully elapsed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.dates import date_literal
from caderneta.functions.money import money_or_zero, ratio
from caderneta.models.staging import filter_with_phone_key
from caderneta.operators.frames import single_row, union_all
from caderneta.operators.lineage import materialize
from caderneta.sources.warehouse import Warehouse

# A typical gap between visits, added as one pseudo-observation so single-visit clients also have a mean gap.
PRIOR_GAP_DAYS = 28

# Lookback window for the average ticket. Clients with no visits in it fall back to their full history.
TICKET_DAYS = 180

_HABIT_COLUMNS = ("days_away", "days_known", "visits", "is_registered")
_INTERCEPT = "intercept"
_RIDGE = 1e-4
_PRIOR_WEIGHT = 1e-3


def with_signups(visits: DataFrame, registrations: DataFrame) -> DataFrame:
    """Union the visit days with one row per phone holding its first registration date.

    The result is partitioned by client, so ``snapshots`` can pre-aggregate before its shuffle.
    """
    by_client = filter_with_phone_key(registrations, "signup_time").groupBy(
        "cliente_id"
    )
    signups = by_client.agg(F.to_date(F.min("signup_time")).alias("signup_day"))
    return materialize(union_all(visits, signups).repartition("cliente_id"))


def snapshots(
    timeline: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return one row per cutoff and client with a purchase on or before that cutoff.

    ``later_visits`` and ``later_spend`` cover the horizon after the cutoff; ``prior_spend`` covers a
    window of the same length ending on it. No other column depends on data after the cutoff.
    """
    age, spend = F.col("age"), F.col("spend")
    in_history = age >= 0
    in_horizon = age.between(-horizon_days, -1)

    def spend_per_visit(condition: Column) -> Column:
        return ratio(F.sum(F.when(condition, spend)), F.count_if(condition))

    return (
        timeline.withColumn("cutoff", F.explode(F.array(*map(date_literal, cutoffs))))
        .withColumn("age", F.datediff("cutoff", "day"))
        .groupBy("cliente_id", "cutoff")
        .agg(
            F.min(F.when(in_history, age)).cast("long").alias("days_away"),
            F.max(age).alias("days_known"),
            F.count_if(in_history).alias("visits"),
            (F.count_if(F.col("signup_day") <= F.col("cutoff")) > 0).alias(
                "is_registered"
            ),
            F.coalesce(
                spend_per_visit(age.between(0, TICKET_DAYS - 1)),
                spend_per_visit(in_history),
            ).alias("ticket"),
            money_or_zero(F.sum(F.when(age.between(0, horizon_days - 1), spend))).alias(
                "prior_spend"
            ),
            F.count_if(in_horizon).alias("later_visits"),
            money_or_zero(F.sum(F.when(in_horizon, spend))).alias("later_spend"),
        )
        .filter(F.col("visits") > 0)
    )


def mean_visit_gap() -> Column:
    """Return a snapshot's mean number of days between visits, smoothed with ``PRIOR_GAP_DAYS``."""
    return (F.col("days_known") - F.col("days_away") + PRIOR_GAP_DAYS) / F.col("visits")


def _build_features() -> dict[str, Column]:
    """Build the features. The main predictor, recency divided by the mean gap, gets piecewise-linear terms."""
    overdue_ratio = F.col("days_away") / mean_visit_gap()
    log_days_away = F.log1p("days_away")
    inverse_visits = 1 / F.col("visits")
    is_registered = F.col("is_registered").cast("double")
    is_single_visit = (F.col("visits") == 1).cast("double")
    return {
        "log_days_away": log_days_away,
        "log_gap": F.log(F.greatest(mean_visit_gap(), F.lit(7.0))),
        "log_overdue": F.log1p(overdue_ratio),
        **{
            f"overdue_up_to_{knot}": F.least(overdue_ratio, F.lit(float(knot)))
            for knot in (1, 2, 4)
        },
        "novelty": inverse_visits,
        "registered_novelty": is_registered * inverse_visits,
        "only_visit": is_single_visit,
        "only_visit_days_away": is_single_visit * log_days_away,
        "registered_only_visit": is_registered * is_single_visit,
    }


def _build_prior_examples(spark: SparkSession, num_features: int) -> DataFrame:
    """Build negligible-weight pseudo-observations for a zero-effect prior: each feature is +1 in one and -1 in another.

    They keep the fit well defined when a feature is constant or there is no history yet.
    """
    row_id = F.col("id")
    indices = F.sequence(F.lit(1), F.lit(num_features))
    values = F.transform(
        indices,
        lambda index: F.when(index == F.abs(row_id), F.signum(row_id)).otherwise(0.0),
    )
    columns = {
        "label": F.lit(0.5),
        "weight": F.lit(_PRIOR_WEIGHT),
        "offset": F.lit(0.0),
        "features": values,
    }
    return (
        spark.range(-num_features, num_features + 1, numPartitions=1)
        .withColumns(columns)
        .drop("id")
    )


@dataclass(frozen=True)
class HabitModel:
    """Generalised linear model coefficients, keyed by feature name. Scoring is a plain column expression."""

    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: Column,
        family: str,
        offset: Column | float = 0.0,
        weight: Column | float = 1.0,
    ) -> "HabitModel":
        """Fit a 'binomial' or 'poisson' model to all snapshots.

        Snapshots with identical feature inputs are aggregated into one weighted example, so the
        training set size is bounded by the date range rather than the number of clients.
        """
        features = _build_features()
        grouped = examples.groupBy(*_HABIT_COLUMNS).agg(
            (F.sum(label * weight) / F.sum(F.lit(weight))).alias("label"),
            F.sum(F.lit(weight)).alias("weight"),
        )
        observed = grouped.select(
            "label",
            "weight",
            F.lit(offset).alias("offset"),
            F.array(*features.values()).alias("features"),
        )
        training = materialize(
            observed.unionByName(
                _build_prior_examples(examples.sparkSession, len(features))
            )
        )
        model = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            offsetCol="offset",
            regParam=_RIDGE,
            tol=1e-3,
        ).fit(training.withColumn("features", array_to_vector("features")))
        # Round away the floating-point noise caused by nondeterministic summation order.
        values = [
            round(float(value), 6) for value in (model.intercept, *model.coefficients)
        ]
        return cls(dict(zip([_INTERCEPT, *features], values)))

    def linear_score(self) -> Column:
        """Return the linear predictor for a snapshot."""
        terms = (
            self.coefficients[name] * feature
            for name, feature in _build_features().items()
        )
        return sum(terms, F.lit(self.coefficients[_INTERCEPT]))

    def save(self, warehouse: Warehouse, table_name: str) -> None:
        """Overwrite ``table_name`` with a single row of coefficients."""
        columns = {
            feature: F.lit(value) for feature, value in self.coefficients.items()
        }
        warehouse.table(table_name).replace(
            single_row(warehouse.spark).withColumns(columns)
        )

    @classmethod
    def load(cls, warehouse: Warehouse, table_name: str) -> "HabitModel":
        """Load the model last saved to ``table_name``."""
        return cls(warehouse.read(table_name).first().asDict())
