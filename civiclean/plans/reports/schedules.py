"""Reports on project completion and budget allocation over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match
from civiclean.functions.dates import month_boundaries_between
from civiclean.functions.flags import ACCEPTABLE_GAP
from civiclean.functions.numbers import MONEY, absolute_difference, from_minor_units
from civiclean.operators.frames import filter_rows
from civiclean.operators.survival import estimate_survival_curve
from civiclean.plans.dataset import RAW, Dataset

# Extraction date of the project register.
REGISTER_DATE = "2025-06-30"


def _has_consistent_schedule() -> Column:
    """Check that the planned dates and duration agree, which excludes placeholder dates and implausible durations."""
    derived_months = month_boundaries_between("start_date", "planned_end_date")
    return (
        absolute_difference("planned_duration_months", derived_months) <= ACCEPTABLE_GAP
    )


def project_completion_curve(
    spark: SparkSession, source: str, as_of: str = REGISTER_DATE, layer: str = RAW
) -> DataFrame:
    """Estimate a survival curve per project type: the share of projects still unfinished by months since start.

    Using only completed projects underestimates durations, since slow ones are still running. Projects in progress on
    ``as_of`` are therefore right-censored at that date. Projects are included if they had started by then and their
    planned dates and duration agree; completed ones also need an end date on or after their start date.
    """
    as_of_date = F.lit(date.fromisoformat(as_of))
    start = F.col("start_date")
    end = F.col("actual_end_date")
    is_completed = F.col("status") == "Completed"
    is_in_progress = F.col("status").isin("Ongoing", "Delayed")
    observation_end = first_match(
        [
            (is_completed & (end >= start), F.least(end, as_of_date)),
            (is_in_progress, as_of_date),
        ]
    )
    projects_df = filter_rows(
        Dataset(spark, source, layer).flagged_projects,
        (start <= as_of_date) & F.col("sound_plan") & F.isnotnull("months"),
        "project_type",
        "start_date",
        _has_consistent_schedule().alias("sound_plan"),
        month_boundaries_between(start, observation_end).alias("months"),
        (is_completed & (end <= as_of_date)).alias("finished"),
    )
    curve_df = estimate_survival_curve(
        projects_df, ["project_type"], "months", "finished"
    )
    return curve_df.toDF(
        "project_type",
        "months",
        "projects",
        "completed",
        "still_running",
        "unfinished_share",
    )


def project_budget_by_year(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Allocate each project's budget evenly over its planned months, and sum it by region and calendar year.

    Allocation begins in the start month. Each year gets the cumulative allocation at its end minus that at its start,
    in whole pence, so a project's yearly amounts sum exactly to its budget. Projects are included if they have a budget
    and a planned duration of at least one month that agrees with their planned dates.
    """
    months = F.col("months")
    year = F.col("budget_year")
    projects_df = filter_rows(
        Dataset(spark, source, layer).flagged_projects,
        F.col("sound_plan") & (months > 0) & F.isnotnull("budget_gbp"),
        "region_name",
        "budget_gbp",
        "start_date",
        F.col("planned_duration_months").alias("months"),
        _has_consistent_schedule().alias("sound_plan"),
    )

    def count_months_before(cutoff_year: Column) -> Column:
        elapsed = (cutoff_year - F.year("start_date")) * 12 - F.month("start_date") + 1
        return F.least(F.greatest(elapsed, F.lit(0)), months)

    years = F.sequence(
        F.year("start_date"), F.year(F.add_months("start_date", months - 1))
    )
    allocated_pence = F.expr(
        "budget_gbp * 100 * until DIV months - budget_gbp * 100 * since DIV months"
    )
    return (
        projects_df.withColumn("budget_year", F.explode(years))
        .withColumns(
            {"since": count_months_before(year), "until": count_months_before(year + 1)}
        )
        .groupBy("region_name", "budget_year")
        .agg(
            F.count("*").alias("projects"),
            F.sum(F.col("until") - F.col("since")).alias("project_months"),
            F.sum(from_minor_units(allocated_pence, MONEY)).alias("budget_gbp"),
        )
    )
