"""Impute missing project statuses, since a project without one skips all status checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match
from civiclean.functions.text import STATUSES
from civiclean.operators.frames import project_columns
from civiclean.operators.joins import lookup_join
from civiclean.plans.dataset import RAW, Dataset


def _status_features() -> dict[str, Column]:
    progress = F.col("pct_complete")
    progress_buckets = [
        (progress == 0, "none"),
        (progress.between(1, 99), "some"),
        (progress == 100, "full"),
    ]
    return {
        "progress": first_match(progress_buckets, "unknown"),
        "has_ended": F.isnotnull("actual_end_date"),
        "is_late": F.zeroifnull("delay_months") > 0,
    }


def infer_statuses(target_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Propose for each target project the most frequent canonical status of reference projects with the same features."""
    features = _status_features()
    labelled_df = project_columns(
        reference_df, {"status": "status", **features}
    ).filter(F.col("status").isin(*STATUSES))
    counts_df = labelled_df.groupBy(*features, "status").count()
    status_count = F.col("count")
    modes_df = counts_df.groupBy(*features).agg(
        F.min_by("status", F.struct(-status_count, "status")).alias("proposed_status"),
        F.sum(status_count).alias("peers"),
        (F.max(status_count) / F.sum(status_count)).alias("agreement"),
    )
    target_features_df = project_columns(
        target_df, {"project_id": "project_id", **features}
    )
    # Safe to broadcast: there are at most 16 feature combinations, regardless of the number of projects.
    return lookup_join(
        target_features_df, F.broadcast(modes_df), list(features)
    ).fillna(0, ["peers"])


def infer_missing_status(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Propose a status for each project whose status is null or blank, based on its progress, end date and delay.

    The proposal is the most frequent canonical status among ``peers`` with the same three features, and ``agreement``
    is the fraction of peers with that status. Ties are broken alphabetically. Projects without peers get no proposal.
    """
    projects_df = Dataset(spark, source, layer).flagged_projects
    return infer_statuses(
        projects_df.filter("status IS NULL OR status = ''"), projects_df
    )
