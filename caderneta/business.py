"""Business rules shared across jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report date used when the caller does not provide one. Scheduled jobs pass their own.
DEFAULT_REPORT_DATE = date(2026, 6, 17)

# A client is considered lapsed after more than this many days without a visit.
MISSING_AFTER_DAYS = 30
MISSING, ACTIVE = "Sumido", "Ativo"

BUSINESS = "empresa_id"


def business_key(df: DataFrame) -> list[str]:
    """Return the tenant key columns: ``empresa_id`` if the DataFrame has it, otherwise an empty list.

    Models and reports prepend this to all join and grouping keys, so the same code handles
    a single chain or thousands of small businesses at once.
    """
    return [BUSINESS] if BUSINESS in df.columns else []


def client_status(days_since_visit: Column) -> Column:
    """Classify a client as lapsed (``MISSING``) or ``ACTIVE``. Clients with no dated visit count as active."""
    return F.when(days_since_visit > MISSING_AFTER_DAYS, MISSING).otherwise(ACTIVE)
