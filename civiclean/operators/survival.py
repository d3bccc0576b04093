"""Survival analysis for right-censored durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def estimate_survival_curve(
    df: DataFrame, group_by: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier estimate, ``surviving_share``, after each observed duration in a group.

    ``at_risk`` counts rows that reached the duration, ``ended`` those with an event at it, and ``censored`` those
    last observed at it. Rows are aggregated by duration before the window, so use a coarse unit such as months.
    """
    counts = df.groupBy(*group_by, duration_col).agg(
        F.count_if(event_col).alias("ended"),
        F.count_if(~F.col(event_col)).alias("censored"),
    )
    window = Window.partitionBy(*group_by)
    exit_count = F.col("ended") + F.col("censored")
    at_risk = (
        F.sum(exit_count).over(window.orderBy(F.desc(duration_col))).alias("at_risk")
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy(duration_col)
    )
    return counts.select(
        *group_by, duration_col, at_risk, "ended", "censored"
    ).withColumn("surviving_share", survival)
