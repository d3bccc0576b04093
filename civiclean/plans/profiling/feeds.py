"""Delivery metrics and status transitions for the project change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match
from civiclean.operators.ordered import max_before, running
from civiclean.plans.cleaning.projects import PROJECT_KEY
from civiclean.plans.dataset import Dataset
from civiclean.plans.incremental.projects import CHANGE_ORDER, find_state_transitions

# Lifecycle rank of each canonical status. Delayed and Ongoing tie, so recovering is not a backward transition.
STATUS_RANKS = {"Planning": 0, "Ongoing": 1, "Delayed": 1, "Completed": 2}


def profile_project_feed(spark: SparkSession, source: str) -> DataFrame:
    """Count redelivered, late (by at least a day) and out-of-order project updates per month.

    ``overtaken`` counts updates received after a newer change. Applying them in arrival order would write stale data.
    """
    updates = (
        Dataset(spark, source)
        .raw("project_updates")
        .groupBy(F.trim("project_id").alias("project_id"), *CHANGE_ORDER, "received_at")
        .count()
    )
    sequence = F.struct(*CHANGE_ORDER)
    days_late = F.timestamp_diff("DAY", "changed_at", "received_at")
    return (
        running(
            updates,
            PROJECT_KEY,
            ["received_at", *CHANGE_ORDER],
            newest_so_far=max_before(sequence),
        )
        .groupBy(F.trunc(F.to_date("received_at"), "month").alias("received_month"))
        .agg(
            F.count("*").alias("updates"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(days_late > 0).alias("late"),
            F.max(days_late).alias("most_days_late"),
            F.count_if(
                F.isnotnull("project_id") & (F.col("newest_so_far") > sequence)
            ).alias("overtaken"),
        )
    )


def _status_rank(status_column: str) -> Column:
    return first_match(
        [
            (F.col(status_column) == status, rank)
            for status, rank in STATUS_RANKS.items()
        ]
    )


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between each pair of project statuses in the change feed and flag backward transitions.

    Changes are deduplicated and ordered by event time. Deleting or recreating a project does not count as a
    transition. ``goes_back`` is null unless both statuses are canonical.
    """
    return (
        find_state_transitions(Dataset(spark, source).raw("project_updates"))
        .filter("NOT state.deleted AND NOT previous.state.deleted")
        .groupBy(
            F.col("previous.state.status").alias("from_status"),
            F.col("state.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("project_id").alias("projects"),
        )
        .withColumn(
            "goes_back", _status_rank("to_status") < _status_rank("from_status")
        )
    )
