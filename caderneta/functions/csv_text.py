"""Parse CSV text stored in a column into records, fields and cell values.

Spark's CSV reader expects files and ``from_csv`` expects one record with a known schema, so neither
can split a whole export stored as a single value. The regexes use possessive quantifiers to avoid
backtracking and stack overflows on long cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions.columns import ColumnOrName
from caderneta.functions.text import ascii_lower

# Strings that spreadsheets and data tools use for missing values.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Prefix that identifies a download as an HTML sign-in or error page.
HTML_MARK = "<!DOCTYPE"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BLANK_LINES = rf"(?:{_BYTE_ORDER_MARK})?+(?:[ \t]*+\r?\n)*+"
_IGNORED = rf"{_BLANK_LINES}(?![ \t]*+\z)"
_RECORD = rf"\G{_IGNORED}({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def header_record(document: ColumnOrName) -> Column:
    """Return the raw first record of a CSV document, or '' if there is none."""
    return F.regexp_extract(document, _RECORD, 1)


def split_data_records(document: ColumnOrName) -> Column:
    """Return the raw records after the header, excluding line endings and blank lines."""
    return F.slice(
        F.regexp_extract_all(document, F.lit(_RECORD), 1), 2, F.octet_length(document)
    )


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record, splitting it only if it contains quotes."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (
        F.when(record.contains('"'), F.size(fields(record)))
        .otherwise(comma_count + 1)
        .cast("long")
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    """Replace an unquoted value with null if it is a missing-value token."""
    return F.when(~text.isin(*MISSING_VALUE_TOKENS), text)


def column_names(header: Column) -> Column:
    """Return the column names in a header record, lowercased for matching."""
    return F.transform(fields(header), lambda field: ascii_lower(unquote_field(field)))


def column_index(name: str | Column, names: ColumnOrName) -> Column:
    """Return the zero-based index of the first matching column for ``get``, or -1 (out of range) if absent."""
    return F.array_position(names, name).cast("int") - 1


def header_error(header: Column) -> Column:
    """Return the header's error code ('no_header' or 'html'), or null if the export can be loaded."""
    return F.when(header.isNull() | (header == ""), "no_header").when(
        fields(header)[0].contains(HTML_MARK), "html"
    )


def strip_record(text: Column) -> Column:
    """Strip any BOM, leading blank lines and trailing CR from a record that was split on LF."""
    needs_strip = F.ascii(text).isin(
        [ord(char) for char in "\ufeff \t\r\n"]
    ) | text.endswith("\r")
    return F.when(
        needs_strip, F.regexp_replace(text, rf"\A{_BLANK_LINES}|\r\z", "")
    ).otherwise(text)


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and line endings."""
    return F.btrim(line, F.lit(" \t\r\n")) == ""


def has_runaway_quote(record: Column) -> Column:
    """Check for an unterminated quoted field, or a multiline record with text directly after a closing quote.

    Both indicate an unclosed quote, which extends the field to the next quote or the end of the file.
    """

    def all_fields_match(pattern: str) -> Column:
        return record.rlike(rf"\A(?:{pattern})(?:,(?:{pattern}))*+\z")

    unquoted_pattern = r'(?!")[^,\n]*+'
    is_well_formed = all_fields_match(f'"{_QUOTED_TEXT}"|{unquoted_pattern}')
    is_recoverable = ~record.contains("\n") & all_fields_match(
        f'"{_QUOTED_TEXT}"[^,]*+|{unquoted_pattern}'
    )
    return record.contains('"') & ~is_well_formed & ~is_recoverable
