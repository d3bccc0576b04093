"""Data quality flags that label suspect values without modifying them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclean.functions.columns import (
    ColumnOrName,
    sum_columns,
    all_not_null,
    as_column,
    first_match,
)
from civiclean.functions.text import equals_ignore_case

VALID = "Valid"
MISSING = "Missing"
INVALID = "Invalid"
BROKEN_FOREIGN_KEY = "Invalid - Broken FK"

GOOD_SURVEY = "Good"
BAD_SURVEY = "Bad Survey Input"
INCOMPLETE_SURVEY = "Incomplete Data"

# Inclusive bounds.
SCORE_RANGE = (0, 100)
RANK_RANGE = (1, 100)
PERCENT_RANGE = (0, 100)

# Tolerances, in months, between a reported duration and the duration derived from its dates.
ACCEPTABLE_GAP = 1
REVIEWABLE_GAP = 3


def flag_range(
    value: ColumnOrName,
    bounds: tuple[int, int],
    source: ColumnOrName,
    missing: str = MISSING,
    invalid: str = INVALID,
) -> Column:
    """Return ``VALID`` if the value is within bounds, ``missing`` if ``source`` is null, otherwise ``invalid``.

    Pass the raw text as ``source`` to flag unparseable values as invalid, or the parsed value to flag them as missing.
    """
    return first_match(
        [(as_column(value).between(*bounds), VALID), (F.isnull(source), missing)],
        invalid,
    )


def flag_score_range(score: ColumnOrName, raw: ColumnOrName) -> Column:
    return flag_range(score, SCORE_RANGE, raw)


def flag_rank_range(rank: ColumnOrName, raw: ColumnOrName) -> Column:
    return flag_range(rank, RANK_RANGE, raw)


def flag_council_rank(rank: ColumnOrName, raw: ColumnOrName) -> Column:
    return flag_range(rank, RANK_RANGE, raw, invalid="Invalid - Out of Range")


def flag_percent_complete(percent: ColumnOrName) -> Column:
    return flag_range(percent, PERCENT_RANGE, percent, missing="Unknown")


def flag_parts_sum(parts: Iterable[ColumnOrName], expected_total: int = 100) -> Column:
    """Flag whether the parts are all non-null and sum exactly to the expected total."""
    total = sum_columns(parts)
    return first_match(
        [(F.isnull(total), INCOMPLETE_SURVEY), (total == expected_total, GOOD_SURVEY)],
        BAD_SURVEY,
    )


def flag_duration_gap(
    start: ColumnOrName, end: ColumnOrName, gap_months: ColumnOrName
) -> Column:
    """Classify the gap between the reported and date-derived durations.

    A null gap with valid dates is flagged as a date error.
    """
    gap_months = as_column(gap_months)
    rules = [
        (~all_not_null(start, end), "Missing Date"),
        (as_column(end) < as_column(start), "Impossible Date"),
        (gap_months <= ACCEPTABLE_GAP, "Acceptable"),
        (gap_months <= REVIEWABLE_GAP, "Review Recommended"),
    ]
    return first_match(rules, "Date Error")


def flag_status_consistency(
    status: ColumnOrName, actual_months: ColumnOrName, actual_end: ColumnOrName
) -> Column:
    """Flag whether a project's actual duration and end date are consistent with its status."""
    is_planning = equals_ignore_case(status, "Planning")
    rules = [
        (
            is_planning & F.isnotnull(actual_months),
            "Invalid - Actual Duration in Planning",
        ),
        (
            is_planning & F.isnotnull(actual_end),
            "Invalid - Actual End date in Planning",
        ),
        (
            equals_ignore_case(status, "Completed") & F.isnull(actual_end),
            "Incomplete Data Entry",
        ),
    ]
    return first_match(rules, VALID)
