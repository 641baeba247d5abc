"""Strict parsers for string columns. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    when,
)

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Matches quoted segments (an escaped "" just starts the next segment), then any remaining text up to the comma.
_CSV_FIELD_PATTERN = r'(?:"[^"\n]*"?)*+[^,\n]*'
_NON_BLANK_LINE_START_PATTERN = r"\n(?=[^\S\n]*\S)"
_FIELD_END_PATTERN = r"(?=,|\r?\n|\r?\z)"


def to_finite_double(text: Column) -> Column:
    """Cast a decimal string to a finite double, returning null on overflow."""
    number = text.try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return to_finite_double(when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), text))


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits."""
    return when(text.rlike(r"\A\d{4}\z"), text).cast("int")


def parse_csv_header(text: Column) -> Column:
    """Extract the column names from the first line of a CSV string, stripping quotes and any byte-order mark."""
    header = regexp_replace(
        substring_index(text, "\n", 1), "\\A\N{BYTE ORDER MARK}|\r\\z", ""
    )
    fields = regexp_extract_all(header, lit(f"({_CSV_FIELD_PATTERN}),?"))
    return transform(fields, lambda field: regexp_replace(field, r'\A"(.*)"\z', "$1"))


def extract_csv_column(text: Column, position: Column, value_pattern: str) -> Column:
    """Extract one column of a CSV string as an array, with an element per non-blank line after the header.

    ``position`` is 1-based. Each element is the field stripped of quotes and padding if it matches the regex
    ``value_pattern``, and an empty string otherwise. All fields are extracted and validated in a single pass,
    which is several times faster than splitting the text into lines and then fields.
    """
    target_pattern = rf'(?:{_CSV_FIELD_PATTERN},){{%d}}+("?) *({value_pattern}) *\1{_FIELD_END_PATTERN}'
    line_pattern = format_string(
        rf"(?d){_NON_BLANK_LINE_START_PATTERN}(?:{target_pattern})?.*", position - 1
    )
    return regexp_extract_all(text, line_pattern, 2)
