"""Exact arithmetic and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions.columns import ColumnOrName, as_column

# Decimal types: AMOUNT for individual prices and goals, MONEY for all published totals.
AMOUNT = "decimal(10,2)"
MONEY = "decimal(38,2)"


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for published totals."""
    return as_column(amount).cast(MONEY)


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY``, replacing null with 0.00."""
    return money(F.zeroifnull(amount))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts as ``MONEY``, returning null if there are none."""
    return money(F.sum(amount))


def money_text(amount: ColumnOrName) -> Column:
    """Format a decimal of scale 2 as a string, using 'nan' for null."""
    return F.coalesce(as_column(amount).cast("string"), F.lit("nan"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(amount: Column, divisor: Column, scale: int) -> Column:
    """Divide an amount by a decimal of up to 16 digits, rounding half away from zero; null if the divisor is 0.

    At this precision the intermediate quotient keeps enough decimal places to avoid double-rounding errors.
    """
    return F.round(F.try_divide(amount.cast("decimal(21,2)"), divisor), scale)
