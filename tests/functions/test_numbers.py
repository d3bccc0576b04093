import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from civiclean.functions import numbers
from tests.support import evaluate, round_to_decimal, session_settings


def reference_parse_number(text: str, points: int) -> Fraction | None:
    trimmed = text.strip(" ")
    digits = (trimmed[1:] if trimmed[:1] in ("+", "-") else trimmed).replace(
        ".", "", points
    )
    return Fraction(Decimal(trimmed)) if digits.isascii() and digits.isdigit() else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int_parses_strictly(spark, ansi):
    cases = {" 12 ": 12, "+7": 7, "-0": 0, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    cases |= dict.fromkeys(
        ["12.0", "1,234", "2147483648", "\t12", "12\n", "1e3", "", " ", "-", "١٢", None]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "text string", cases, numbers.to_int("text")) == list(
            cases.values()
        )


def test_to_decimal_rounds_half_up_and_returns_null_on_overflow_or_invalid_input(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.5",
        "5.": "5",
        "999.994": "999.99",
        "0." + "9" * 80: "1",
    }
    invalid_inputs = [
        "999.995",
        "1000",
        ".",
        "1.2.3",
        "1e2",
        "NaN",
        "£5",
        "1,0",
        "9" * 5000,
    ]
    results = evaluate(
        spark,
        "text string",
        [*cases, *invalid_inputs],
        numbers.to_decimal("text", DecimalType(5, 2)),
    )
    assert results == [*map(Decimal, cases.values()), *[None] * len(invalid_inputs)]


def test_commas_and_pound_signs_are_accepted_in_any_position(spark):
    texts = ["1,2,3", "-£1,234.505", "12£", "$5", "(4,310.00)"]
    assert evaluate(
        spark,
        "text string",
        texts,
        numbers.parse_grouped_int("text"),
        numbers.parse_currency("text"),
    ) == [
        (123, 123),
        (None, Decimal("-1234.51")),
        (None, 12),
        (None, None),
        (None, None),
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("0123456789959.+- \te", max_size=12), min_size=100, max_size=200)
)
def test_parsing_matches_reference_implementation(spark, texts):
    results = evaluate(
        spark,
        "t string",
        texts,
        numbers.to_int("t"),
        numbers.to_decimal("t", DecimalType(6, 1)),
    )
    for text, (parsed_int, parsed_decimal) in zip(texts, results):
        expected_int = reference_parse_number(text, points=0)
        assert parsed_int == (
            expected_int
            if expected_int is not None and -(2**31) <= expected_int < 2**31
            else None
        )
        assert parsed_decimal == round_to_decimal(
            reference_parse_number(text, points=1), 6, 1
        )


def test_ratio_just_below_midpoint_is_not_rounded_up(spark):
    pairs = [
        ("5000000000000.00", "100000000000000.01"),
        ("5", "100"),
        ("-5", "100"),
        ("1", "0"),
        ("1e10", "1"),
    ]
    pairs.append(("499999999999999.99", "9999999999999999.81"))
    ratio = numbers.rounded_ratio(F.col("a"), F.col("b"), DecimalType(10, 1))
    results = evaluate(
        spark,
        "a decimal(22,2), b decimal(19,2)",
        [tuple(map(Decimal, pair)) for pair in pairs],
        ratio,
    )
    assert results == [0, Decimal("0.1"), Decimal("-0.1"), None, None, 0]


def test_minor_units_round_trip_preserves_full_precision(spark):
    amounts = [Decimal("9999999999999999.99"), Decimal("-0.01"), None]
    round_trip = numbers.from_minor_units(
        numbers.to_minor_units("amount", numbers.MONEY), numbers.MONEY
    )
    assert evaluate(spark, "amount decimal(18,2)", amounts, round_trip) == amounts


def test_clamp_preserves_null(spark):
    values = [-1.0, 50.0, math.inf, None]
    assert evaluate(spark, "value double", values, numbers.clamp("value", 0, 100)) == [
        0,
        50,
        100,
        None,
    ]
