"""String normalization and formatting expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions.columns import ColumnOrName, as_column

# Unicode category Zs, which excludes tabs and line breaks.
UNICODE_SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# HTML special characters. The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def phone_key(phone: ColumnOrName) -> Column:
    """Normalize a phone number to its ASCII digits ('' if it has none), preserving nulls."""
    return F.regexp_replace(phone, r"\D+", "")


def trim_unicode(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode spaces, using the cheaper ``trim`` for ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(UNICODE_SPACES))
    )


def client_text(text: ColumnOrName) -> Column:
    """Normalize a name, neighbourhood or form answer by trimming and uppercasing it."""
    return F.upper(trim_unicode(text))


def service_name(text: ColumnOrName) -> Column:
    """Normalize a service name for use as the join key between sales and the price list."""
    return F.lower(trim_unicode(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace, including line breaks, to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\s\v]+", " "))


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use in an HTML element or quoted attribute."""
    escaped = as_column(text)
    for character, entity in HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Replace each ``{}`` in ``template`` with the next value, returning null if any value is null."""
    first, *rest = template.split("{}")
    parts = [F.lit(first)]
    for value, text in zip(values, rest, strict=True):
        parts += [as_column(value).cast("string"), F.lit(text)]
    return F.concat(*parts)


def concat_ordered(text: Column, position: ColumnOrName, separator: str) -> Column:
    """Concatenate a group's non-null strings in ``position`` order. Intended for small groups."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(position, text.alias("text"))))["text"],
        separator,
    )
