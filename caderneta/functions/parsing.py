"""Parse day-first dates, timestamps and numbers from spreadsheet text.

Regexes define the accepted formats. Dates are then reordered to ISO format and cast, which
validates them against the calendar without involving a time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions.columns import ColumnOrName, as_column
from caderneta.functions.money import AMOUNT

_DATE_PATTERN = r"(\d{1,2})/(\d{1,2})/(?!0+\b)(\d{1,4})"
_DATE_ONLY_PATTERN = rf"^\s*{_DATE_PATTERN}\s*\z"
_TIMESTAMP_PATTERN = rf"^\s*{_DATE_PATTERN}\s+(\d{{1,2}}:\d{{1,2}}:\d{{1,2}})\s*\z"
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def _reorder_to_iso(text: Column, pattern: str, suffix_template: str) -> Column:
    year = F.lpad(F.regexp_extract(text, pattern, 3), 4, "0")
    return F.when(
        text.rlike(pattern),
        F.concat(year, F.regexp_replace(text, pattern, suffix_template)),
    )


def try_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year date, returning null if invalid. No century is inferred: 94 is the year 94."""
    return _reorder_to_iso(as_column(text), _DATE_ONLY_PATTERN, "-$2-$1").try_cast(
        "date"
    )


def try_time(text: ColumnOrName) -> Column:
    """Parse day/month/year hour:minute:second as ``timestamp_ntz``, returning null if invalid."""
    text = as_column(text)
    iso_candidates = _reorder_padded_to_iso(text), _reorder_to_iso(
        text, _TIMESTAMP_PATTERN, "-$2-$1 $4"
    )
    return F.coalesce(*(iso.try_cast("timestamp_ntz") for iso in iso_candidates))


def _reorder_padded_to_iso(text: Column) -> Column:
    """Reorder dd/mm/yyyy hh:mm:ss to ISO format, as a fast path for nearly all form timestamps.

    Slicing bytes by position is several times faster than a regex. Once the separators and final
    digit are validated, the cast rejects non-digits in the remaining positions.
    """
    raw_bytes = text.cast("binary")
    day, month, year, time_part = (
        raw_bytes.substr(start, size)
        for start, size in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    separators = F.concat(
        *(raw_bytes.substr(position, 1) for position in (3, 6, 11, 14, 17))
    )
    is_padded = (
        (F.length(raw_bytes) == 19)
        & (separators == b"// ::")
        & raw_bytes.substr(19, 1).between(b"0", b"9")
    )
    dash = F.lit(b"-")
    return F.when(
        is_padded & (year != b"0000"),
        F.concat(year, dash, month, dash, day, time_part).cast("string"),
    )


def sale_time(text: ColumnOrName) -> Column:
    """Parse like ``try_time``, but fail the job on invalid text so revenue is never left out of its period."""
    parse_error = F.raise_error(F.concat(F.lit("unreadable sale time: "), text))
    return F.when(F.isnotnull(text), F.coalesce(try_time(text), parse_error))


def _try_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude as a double first, so that an exponent such as 1e-999999999 is never expanded.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(magnitude < 1e-3, "0").when(magnitude < 1e12, text),
    ).try_cast(decimal_type)


def try_amount(text: ColumnOrName) -> Column:
    """Parse an amount with '.' as the decimal separator, rounding half away from zero to cents; null if invalid."""
    return _try_decimal(as_column(text), AMOUNT)


def try_price(text: ColumnOrName) -> Column:
    """Parse like ``try_amount``, but also accept a comma as the decimal separator."""
    return try_amount(F.translate(text, ",", "."))


def try_whole_number(text: ColumnOrName) -> Column:
    """Parse a number and round it to a 32-bit integer ('7.0' becomes 7), returning null if invalid."""
    return _try_decimal(as_column(text), "decimal(13,0)").try_cast("int")
