"""Tests for the money, date, text and strict parsing functions."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from starkeep.functions import dates
from starkeep.functions.money import line_amount, net_unit_price
from starkeep.functions.parsing import parse_decimal, parse_time, parse_integer
from starkeep.functions.text import first_matching_label, fold_case
from tests.support import row_multiset, create_df

MAX_MONEY = Decimal("999999999999999.9999")


def exact_line_total(quantity, price, discount, precision, scale):
    with localcontext(prec=80):
        value = (quantity * price * (1 - discount)).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP
        )
        return value if abs(value) < 10 ** (precision - scale) else None


def test_prices_and_amounts_are_rounded_once_at_every_magnitude(spark):
    rng = random.Random(3)

    def random_amount():
        return Decimal(
            rng.randint(-1, 1) * rng.randrange(10 ** rng.randint(1, 19))
        ).scaleb(-4)

    lines = [
        (rng.choice([1, -3, 32767, -32768]), random_amount(), random_amount())
        for _ in range(3000)
    ]
    lines += [
        (1, Decimal("0.0051"), Decimal("0.9902")),
        (1, Decimal("-0.0001"), Decimal("0.5")),
        (-32768, MAX_MONEY, -MAX_MONEY),
        (1, Decimal("0.0001"), -MAX_MONEY),
    ]
    df = create_df(
        spark, "quantity smallint, price decimal(19,4), discount decimal(19,4)", lines
    )
    quantity, price, discount = map(col, df.columns)
    result_df = df.select(
        "*", net_unit_price(price, discount), line_amount(quantity, price, discount)
    )
    assert row_multiset(result_df) == row_multiset(
        (q, p, d, exact_line_total(1, p, d, 19, 4), exact_line_total(q, p, d, 38, 6))
        for q, p, d in lines
    )


# The malformed strings below are synthetic test data.
TIMESTAMP_CASES = {
    "20120229": (datetime(2012, 2, 29), None),
    " 2014-03-09 02:30:00.120  ": (datetime(2014, 3, 9, 2, 30, 0, 120000), None),
    "1582-10-10": (datetime(1582, 10, 10), None),
    None: (None, "missing"),
    "  ": (None, "missing"),
    "20130229": (None, "malformed"),
    "00000101": (None, "malformed"),
    "2014-3-9": (None, "malformed"),
    "2014-01-01\n": (None, "malformed"),
    "2014-01-01 23:59:60.000": (None, "malformed"),
    "2014-01-01 10:00:00": (None, "malformed"),
}
INTEGER_CASES = {
    "+007": (7, None),
    "-32768": (-32768, None),
    "0" * 80 + "5": (5, None),
    "32768": (None, "out_of_range"),
    "9" * 5000: (None, "out_of_range"),
    "1.0": (None, "malformed"),
    "٣": (None, "malformed"),
    "1\t": (None, "malformed"),
}
DECIMAL_CASES = {
    "1.50000000": (Decimal("1.5"), None),
    "-7.00005": (Decimal("-7.0001"), "rounded"),
    "0.00004" + "9" * 60: (Decimal("0"), "rounded"),
    "999999999999999.99994": (MAX_MONEY, "rounded"),
    "999999999999999.99995": (None, "out_of_range"),
    "5.": (None, "malformed"),
    ".5": (None, "malformed"),
    "5E-2": (None, "malformed"),
    "": (None, "missing"),
}


@pytest.mark.parametrize(
    "parse, cases",
    [
        (parse_time, TIMESTAMP_CASES),
        (lambda column: parse_integer(column, "smallint"), INTEGER_CASES),
        (lambda column: parse_decimal(column, 19, 4), DECIMAL_CASES),
    ],
    ids=["time", "whole", "decimal"],
)
def test_parsers_return_value_and_error_reason(spark, parse, cases):
    raw_df = create_df(spark, "text string", [(text,) for text in cases])
    parsed_rows = raw_df.select("text", *parse("text")).collect()
    assert {text: (value, error) for text, value, error in parsed_rows} == cases


@pytest.mark.parametrize("microsecond", [0, 120000, 999999])
def test_timestamp_in_dst_gap_is_not_shifted(spark, microsecond):
    timestamp = dates.timestamp_ntz_literal(datetime(2014, 3, 9, 2, 30, 0, microsecond))
    formatters = (
        dates.microsecond_text,
        dates.month_name,
        dates.month_label,
        dates.year_label,
    )
    row = (
        spark.range(1)
        .select(*(formatter(timestamp) for formatter in formatters))
        .first()
    )
    assert tuple(row) == (
        f"2014-03-09 02:30:00.{microsecond:06d}",
        "March",
        "2014-03",
        "2014",
    )


def test_fold_case_normalizes_only_case_and_trailing_spaces(spark):
    names_df = create_df(
        spark, "name string", [("ÉVA  ",), (" Éva",), ("Éva\t",), ("Eva",)]
    )
    assert row_multiset(names_df.select(fold_case("name"))) == row_multiset(
        [("éva",), (" éva",), ("éva\t",), ("eva",)]
    )


def test_first_matching_condition_determines_label(spark):
    numbers_df = create_df(spark, "n int", [(None,), (1,), (5,)])
    label = first_matching_label(
        {"large": col("n") > 2, "positive": col("n") > 0}, "other"
    )
    assert dict(numbers_df.select("n", label).collect()) == {
        None: "other",
        1: "positive",
        5: "large",
    }
