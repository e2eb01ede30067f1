"""Strict parsers for manually entered strings. Invalid values never fail the job.

Spark's casts accept likely data-entry errors (`1e2`, `2014-3`, a trailing tab), so each string
is validated against a regex before casting. Leading and trailing spaces are ignored.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, lit, trim, when

from starkeep.functions.text import first_matching_label

# Accepted formats. Timestamps are yyyyMMdd, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss.SSS, with year >= 1.
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
TIME = r"\A(?!0000)(\d{8}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d\.\d{3})?)\z"


class ParseResult(NamedTuple):
    """A parsed value and its error code, if any.

    `problem` is null, `missing`, `malformed`, `out_of_range` or `rounded`. `value` is null for
    every error code except `rounded`.
    """

    value: Column
    problem: Column


def parse_time(column: Column | str) -> ParseResult:
    """Parse a valid calendar date, with an optional time of day, as `timestamp_ntz`."""
    text = trim(column)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    normalized = when(length(text) == 8, iso_date).otherwise(text)
    value = when(text.rlike(TIME), normalized.try_cast("timestamp_ntz"))
    return ParseResult(
        value,
        first_matching_label({"missing": _is_blank(text), "malformed": value.isNull()}),
    )


def parse_integer(column: Column | str, data_type: str) -> ParseResult:
    """Parse a string as the integer type `data_type`."""
    return _parse_number(trim(column), INTEGER_PATTERN, data_type, rounded=lit(False))


def parse_decimal(column: Column | str, precision: int, scale: int) -> ParseResult:
    """Parse a string as a decimal, rounding half away from zero."""
    text = trim(column)
    rounded = text.rlike(rf"\.\d{{{scale}}}0*[1-9]")
    return _parse_number(
        text, DECIMAL_PATTERN, f"decimal({precision},{scale})", rounded
    )


def _parse_number(
    text: Column, pattern: str, data_type: str, rounded: Column
) -> ParseResult:
    is_well_formed = text.rlike(pattern)
    number = text.try_cast(data_type)
    error_conditions = {
        "missing": _is_blank(text),
        "malformed": ~is_well_formed,
        "out_of_range": number.isNull(),
        "rounded": rounded,
    }
    return ParseResult(
        when(is_well_formed, number), first_matching_label(error_conditions)
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")
