"""Audit the report log for silent failures that trigger no alert."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.business import BUSINESS
from caderneta.functions.dates import date_literal, days_before
from caderneta.operators.ordering import with_row_number
from caderneta.report import history

# Values logged when no hint could be generated.
PLACEHOLDERS = ("", history.NO_HINT, "Sem análise disponível hoje.", "Dica não gerada.")

MAX_HINT_LINES = 3


def audit_log(log: DataFrame, report_date: date) -> DataFrame:
    """Count missed days before the report, duplicate runs, and missing, overlong and repeated hints per business.

    A hint is repeated if it exactly matches one of the recent hints that were passed to its generator.
    """
    day = F.col("data_referencia")
    hint = F.col("insight_gerado")
    position = F.col("position")
    runs = with_row_number(
        log.drop("metricas_json"), [BUSINESS, *history.newest_first()], "position"
    )
    has_hint = F.coalesce(~hint.isin(*PLACEHOLDERS), F.lit(False))
    later_position = F.explode(
        F.sequence(position - history.RECENT_HINT_COUNT, position - 1)
    ).alias("position")
    recent_hints = (
        runs.filter(has_hint)
        .select(BUSINESS, hint, later_position, F.lit(True).alias("is_repeated"))
        .distinct()
    )
    is_too_long = has_hint & (F.regexp_count(hint, F.lit(r"[^\n]+")) > MAX_HINT_LINES)
    checks = {
        "missing_hints": ~has_hint,
        "long_hints": is_too_long,
        "repeated_hints": F.col("is_repeated"),
    }
    expected_days = F.greatest(days_before(F.min(day), report_date), F.lit(0))
    return (
        runs.join(recent_hints, [BUSINESS, "insight_gerado", "position"], "left")
        .groupBy(BUSINESS, day)
        .agg(
            F.count("*").alias("runs"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .groupBy(BUSINESS)
        .agg(
            F.sum("runs").alias("runs"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            (expected_days - F.count_if(day < date_literal(report_date))).alias(
                "missed_days"
            ),
            (F.sum("runs") - F.count("*")).alias("extra_runs"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
