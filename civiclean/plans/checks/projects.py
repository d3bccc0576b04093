"""Data quality checks for the project register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.numbers import to_int
from civiclean.operators.checks import ACCEPTED
from civiclean.operators.frames import unpivot_cases, union_all, with_raw_struct
from civiclean.operators.sampling import sample_per_stratum
from civiclean.plans.cleaning.projects import (
    grade_duration_gaps,
    validate_projects,
    project_checks,
    staged_projects,
)
from civiclean.plans.dataset import Dataset
from civiclean.sources.tables import Namespace, materialize_table
from civiclean.workspace import stage_table


def _run_project_check(spark: SparkSession, source: str, check_name: str) -> DataFrame:
    return project_checks()[check_name].findings(
        Dataset(spark, source).staged_projects, "project_id"
    )


def check_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Find projects whose planned end date is before their start date."""
    return _run_project_check(spark, source, "check_date_order")


def check_forbidden_in_status(spark: SparkSession, source: str) -> DataFrame:
    """Find projects in planning status that have an actual end date."""
    return _run_project_check(spark, source, "check_forbidden_in_status")


def check_progress_in_status(spark: SparkSession, source: str) -> DataFrame:
    """Find projects in planning status that report progress."""
    return _run_project_check(spark, source, "check_progress_in_status")


def check_out_of_range(spark: SparkSession, source: str) -> DataFrame:
    """Find projects that are less than 0% or more than 100% complete."""
    return _run_project_check(spark, source, "check_out_of_range")


def check_required_in_status(spark: SparkSession, source: str) -> DataFrame:
    """Find completed projects missing an actual end date or a planned duration.

    The output shows the actual duration, although the check applies to the planned duration.
    """
    return _run_project_check(spark, source, "check_required_in_status")


def flag_duration_gap(spark: SparkSession, source: str) -> DataFrame:
    """Grade each project by the gap in months between its planned duration and its planned date range."""
    return grade_duration_gaps(Dataset(spark, source).staged_projects)


def review_sample(
    spark: SparkSession, source: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` projects per duration grade for manual review.

    Rare grades get the same coverage as common ones. The sample is deterministic for a given input and seed.
    """
    return sample_per_stratum(
        flag_duration_gap(spark, source), "duration_diff_flag", size, seed
    )


def quarantine_projects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the register into accepted and quarantined projects, listing the failed checks for each.

    Quarantined rows keep their original text in the ``raw`` struct, so they can be sent back for correction.
    """
    dataset = Dataset(spark, source)
    validated = validate_projects(
        staged_projects(with_raw_struct(dataset.raw("projects_register"))),
        dataset.councils,
    )
    is_accepted = F.col("verdict") == ACCEPTED
    with stage_table(
        validated.withColumn("raw", F.when(~is_accepted, F.col("raw")))
    ) as staged:
        output_tables = Namespace(spark, output).write_all(
            accepted_projects=staged.filter(is_accepted).drop("raw"),
            quarantined_projects=staged.filter(~is_accepted),
        )
    return union_all(
        df.select("project_id", "council_id", "verdict", "failed_checks")
        for df in output_tables.values()
    )


def duration_overwrites(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an audit trail of the durations that staging filled in or overwrote."""
    staged = staged_projects(
        with_raw_struct(Dataset(spark, source).raw("projects_register"))
    )
    durations = {
        name: {
            "raw_text": f"raw.{name}",
            "parsed_value": to_int(f"raw.{name}"),
            "staged_value": name,
        }
        for name in ("actual_duration_months", "delay_months")
    }
    audit_trail = (
        staged.select("project_id", unpivot_cases("column_name", **durations))
        .filter(~F.equal_null("parsed_value", "staged_value"))
        .withColumn(
            "change_kind",
            F.when(F.isnull("parsed_value"), "filled").otherwise("overwritten"),
        )
    )
    return materialize_table(audit_trail, output, "duration_overwrites")
