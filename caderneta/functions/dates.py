"""Calendar expressions for dates and timestamps without a time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions.columns import ColumnOrName, as_column

# Weekday labels, starting on Sunday.
WEEKDAYS = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    """Return ``day`` as a literal. Casting from a string avoids the JVM's time zone and Julian calendar."""
    return F.lit(day.isoformat()).cast("date")


def is_in_dates(day: ColumnOrName, iso_dates: Collection[str | None]) -> Column:
    """Check whether a date is in ``iso_dates``, where None or '' matches a null date."""
    is_match = as_column(day).isin(
        [F.lit(iso_date).cast("date") for iso_date in iso_dates if iso_date]
    )
    return is_match if all(iso_dates) else is_match | F.isnull(day)


def month_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def days_before(time: ColumnOrName, day: date) -> Column:
    """Count the calendar days from ``time`` to ``day``; negative if ``time`` is on a later date."""
    return F.datediff(date_literal(day), F.to_date(time)).cast("long")


def age_in(birth_date: ColumnOrName, day: date) -> Column:
    """Return the age reached in the year of ``day``, whether or not the birthday has passed."""
    return (day.year - F.year(birth_date)).cast("long")


def is_midnight(time: ColumnOrName) -> Column:
    """Check whether a timestamp is exactly 00:00:00, which indicates a sale entered with only a date."""
    return as_column(time) == F.to_date(time).cast("timestamp_ntz")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock seconds since 1970-01-01."""
    return F.to_unix_timestamp(time)


def weekday_name(weekday: Column) -> Column:
    """Map a ``dayofweek`` number to its label, preserving nulls."""
    return F.get(F.lit(list(WEEKDAYS)), weekday - 1)


def day_period(hour: Column) -> Column:
    """Bucket an hour into morning, afternoon or evening. A null hour counts as evening."""
    return F.when(hour < 12, "Manhã").when(hour < 18, "Tarde").otherwise("Noite")
