"""Cleaning rules for the project register: stage, validate, flag and publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions import flags
from civiclean.functions.dates import (
    derive_end_date,
    month_boundaries_between,
    parse_mixed_date,
)
from civiclean.functions.numbers import (
    MONEY,
    absolute_difference,
    parse_currency,
    to_int,
)
from civiclean.functions.recovery import reconcile_durations
from civiclean.functions.text import canonicalize_status
from civiclean.operators import checks
from civiclean.operators.frames import derive_in_stages, insert_after
from civiclean.operators.joins import flag_foreign_key, orphan_rows
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.cleaning.readings import as_decimal, parse_columns
from civiclean.sources.schemas import PROJECT_COLUMNS

PROJECT_KEY = ["project_id"]
PROJECT_DATES = ("start_date", "planned_end_date", "actual_end_date")
PROJECT_DURATIONS = (
    "planned_duration_months",
    "actual_duration_months",
    "delay_months",
)

PROJECT_PARSERS = {
    **dict.fromkeys(PROJECT_DATES, parse_mixed_date),
    "budget_gbp": parse_currency,
    "actual_cost_gbp": parse_currency,
    "cost_variance_gbp": as_decimal(MONEY),
    **dict.fromkeys(PROJECT_DURATIONS, to_int),
    "pct_complete": to_int,
}


def staged_projects(raw_df: DataFrame) -> DataFrame:
    """Parse the project register and reconcile its durations. Extra columns pass through."""
    parsed_columns = parse_columns(PROJECT_COLUMNS, PROJECT_PARSERS)
    return derive_in_stages(
        raw_df, parsed_columns, reconcile_durations(*PROJECT_DURATIONS)
    )


def project_checks() -> dict[str, checks.Check]:
    """Return the row-level checks for staged projects, keyed by check name."""
    return {
        "check_date_order": checks.check_date_order("start_date", "planned_end_date"),
        "check_forbidden_in_status": checks.check_forbidden_in_status(
            "Planning", "actual_end_date"
        ),
        "check_progress_in_status": checks.check_progress_in_status(
            "Planning", "pct_complete"
        ),
        "check_out_of_range": checks.check_out_of_range(
            "pct_complete", flags.PERCENT_RANGE
        ),
        "check_required_in_status": checks.check_required_in_status(
            "Completed",
            required=["actual_end_date", "planned_duration_months"],
            shown=["actual_end_date", "actual_duration_months"],
        ),
    }


def grade_duration_gaps(staged_df: DataFrame) -> DataFrame:
    """Classify each project by the difference between its planned duration and its planned date range."""
    date_columns = ("start_date", "planned_end_date")
    return derive_in_stages(
        staged_df,
        {
            "duration_diff": absolute_difference(
                "planned_duration_months", month_boundaries_between(*date_columns)
            )
        },
        {"duration_diff_flag": flags.flag_duration_gap(*date_columns, "duration_diff")},
    ).select("project_id", *date_columns, "duration_diff", "duration_diff_flag")


def find_orphan_projects(staged_df: DataFrame, councils: DataFrame) -> DataFrame:
    return orphan_rows(
        staged_df.select("project_id", "council_id", "council_name"),
        councils,
        COUNCIL_KEY,
    )


def run_project_checks(
    staged_df: DataFrame, councils: DataFrame
) -> dict[str, DataFrame]:
    """Return the results of all seven checks on the staged rows, keyed by check name."""
    return {
        **{
            name: check.findings(staged_df, "project_id")
            for name, check in project_checks().items()
        },
        "flag_duration_gap": grade_duration_gaps(staged_df),
        "orphan_rows": find_orphan_projects(staged_df, councils),
    }


def validate_projects(
    staged_df: DataFrame, councils: DataFrame, is_exempt: Column | None = None
) -> DataFrame:
    """Apply all pass/fail checks in a single pass, adding ``failed_checks`` and ``verdict`` columns."""
    failure_conditions = {name: check.fails for name, check in project_checks().items()}
    failure_conditions["orphan_rows"] = (
        F.col("council_fk_flag") == flags.BROKEN_FOREIGN_KEY
    )
    if is_exempt is not None:
        failure_conditions = {
            name: ~is_exempt & condition
            for name, condition in failure_conditions.items()
        }
    fk_flagged_df = flag_foreign_key(
        staged_df, councils, COUNCIL_KEY, "council_fk_flag"
    )
    return checks.apply_checks(fk_flagged_df, failure_conditions).drop(
        "council_fk_flag"
    )


def flagged_projects(staged_df: DataFrame) -> DataFrame:
    """Flag inconsistencies and derive end dates from durations, because the recorded end dates are unreliable."""
    planned_end = derive_end_date("start_date", "planned_duration_months")
    actual_end = derive_end_date("start_date", "actual_duration_months")
    status_flag = flags.flag_status_consistency(
        "status", "actual_duration_months", "actual_end_date"
    )
    return insert_after(
        staged_df.withColumn("status", canonicalize_status("status")),
        planned_end_date=planned_end.alias("derived_planned_end_date"),
        actual_end_date=actual_end.alias("derived_actual_end_date"),
        status=status_flag.alias("status_duration_flag"),
        pct_complete=flags.flag_percent_complete("pct_complete").alias(
            "pct_complete_flag"
        ),
    )


def build_clean_projects(staged_df: DataFrame, councils: DataFrame) -> DataFrame:
    return flagged_projects(
        flag_foreign_key(staged_df, councils, COUNCIL_KEY, "council_fk_flag")
    )
