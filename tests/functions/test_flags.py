from datetime import date

from pyspark.sql.types import DecimalType

from civiclean.functions import flags
from civiclean.functions.numbers import to_decimal, to_int
from tests.support import evaluate

EARLY, LATE = date(2021, 3, 1), date(2021, 3, 15)


def test_range_flags_distinguish_missing_from_invalid(spark):
    cases = {
        "100": ("Valid", "Valid", "Valid", "Valid"),
        "0": ("Valid", "Invalid", "Invalid - Out of Range", "Valid"),
        "100.004": ("Valid", "Invalid", "Invalid - Out of Range", "Unknown"),
        "101": ("Invalid", "Invalid", "Invalid - Out of Range", "Invalid"),
        "n/a": ("Invalid", "Invalid", "Invalid - Out of Range", "Unknown"),
        None: ("Missing", "Missing", "Missing", "Unknown"),
    }
    flag_cols = (
        flags.flag_score_range(to_decimal("raw", DecimalType(5, 2)), "raw"),
        flags.flag_rank_range(to_int("raw"), "raw"),
        flags.flag_council_rank(to_int("raw"), "raw"),
        flags.flag_percent_complete(to_int("raw")),
    )
    assert evaluate(spark, "raw string", cases, *flag_cols) == list(cases.values())


def test_percentages_must_be_non_null_and_sum_to_100(spark):
    cases = {
        (60, 40): "Good",
        (60, 41): "Bad Survey Input",
        (100, None): "Incomplete Data",
    }
    assert evaluate(
        spark, "a int, b int", cases, flags.flag_parts_sum(["a", "b"])
    ) == list(cases.values())


def test_duration_gap_flags(spark):
    cases = {
        (None, LATE, None): "Missing Date",
        (LATE, EARLY, 0): "Impossible Date",
        (EARLY, EARLY, 1): "Acceptable",
        (EARLY, LATE, 2): "Review Recommended",
        (EARLY, LATE, 3): "Review Recommended",
        (EARLY, LATE, 4): "Date Error",
        (EARLY, LATE, None): "Date Error",
    }
    flag_col = flags.flag_duration_gap("a", "b", "gap")
    assert evaluate(spark, "a date, b date, gap int", cases, flag_col) == list(
        cases.values()
    )


def test_flags_actuals_inconsistent_with_status(spark):
    cases = {
        ("PLANNING", 3, LATE): "Invalid - Actual Duration in Planning",
        ("Planning", None, LATE): "Invalid - Actual End date in Planning",
        ("Planning", None, None): "Valid",
        ("completed", 3, None): "Incomplete Data Entry",
        (None, 3, LATE): "Valid",
    }
    flag_col = flags.flag_status_consistency("status", "months", "ended")
    assert evaluate(
        spark, "status string, months int, ended date", cases, flag_col
    ) == list(cases.values())
