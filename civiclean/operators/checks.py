"""Row-level business rules. Checks only report failures; they never modify or reject rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null, true_condition_names
from civiclean.functions.text import equals_ignore_case

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class Check:
    """A condition that flags invalid rows, and the columns needed to diagnose the failure."""

    fails: Column
    evidence: Sequence[str]

    def findings(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that fail the check. Rows where the condition is null pass."""
        return df.filter(self.fails).select(key, *self.evidence)


def check_date_order(start: str, end: str) -> Check:
    return Check(F.col(end) < F.col(start), [start, end])


def check_out_of_range(column: str, bounds: tuple[int, int]) -> Check:
    return Check(~F.col(column).between(*bounds), [column])


def _check_for_status(status: str, fails: Column, evidence: Sequence[str]) -> Check:
    """Build a check that applies only to rows with the given ``status`` (case-insensitive)."""
    return Check(equals_ignore_case("status", status) & fails, [*evidence, "status"])


def check_forbidden_in_status(status: str, column: str) -> Check:
    return _check_for_status(status, F.isnotnull(column), [column])


def check_progress_in_status(status: str, column: str) -> Check:
    return _check_for_status(status, F.col(column) > 0, [column])


def check_required_in_status(
    status: str, required: Sequence[str], shown: Sequence[str] = ()
) -> Check:
    return _check_for_status(status, ~all_not_null(*required), shown or required)


def apply_checks(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_checks``, the names of the failure conditions that are true, and the resulting ``verdict``."""
    checked = df.withColumn(
        "failed_checks", true_condition_names(dict(failure_conditions))
    )
    return checked.withColumn(
        "verdict", F.when(F.col("failed_checks") == "", ACCEPTED).otherwise(QUARANTINED)
    )


def check_whitespace(
    df: DataFrame, key: str, column: str, include_trailing: bool = False
) -> DataFrame:
    """Return rows where ``column`` has leading (or, optionally, trailing) spaces, with its raw and trimmed lengths."""
    lengths = df.select(
        F.trim(key).alias(key),
        F.trim(column).alias(column),
        F.length(F.trim(column)).alias("trimmed_length"),
        F.length(column if include_trailing else F.rtrim(column)).alias("raw_length"),
    )
    return lengths.withColumn(
        "diff", F.col("raw_length") - F.col("trimmed_length")
    ).filter("diff > 0")
