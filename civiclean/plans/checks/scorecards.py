"""Data quality flag summaries, overall and by council."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.functions.columns import sum_columns, all_not_null
from civiclean.functions.flags import GOOD_SURVEY, VALID
from civiclean.functions.numbers import share
from civiclean.operators.frames import union_all
from civiclean.operators.ordered import rank_descending
from civiclean.plans.checks.values import flag_council_rank
from civiclean.plans.cleaning.projects import grade_duration_gaps
from civiclean.plans.cleaning.spending import FINANCE_COLUMNS
from civiclean.plans.dataset import RAW, Dataset


def _count_flag_labels(rows: DataFrame) -> DataFrame:
    flag_columns = [name for name in rows.columns if name.endswith("_flag")]
    return (
        rows.groupBy(*flag_columns)
        .count()
        .unpivot("count", flag_columns, "flag_name", "label")
    )


def quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and share of the table for each label of the eight quality flags."""
    dataset = Dataset(spark, source)
    flagged_dfs = [
        flag_council_rank(spark, source),
        dataset.deprivation,
        dataset.roads,
        grade_duration_gaps(dataset.staged_projects),
        dataset.projects,
    ]
    return (
        union_all(map(_count_flag_labels, flagged_dfs))
        .groupBy("flag_name", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share",
            share(
                "row_count", F.sum("row_count").over(Window.partitionBy("flag_name"))
            ),
        )
    )


def council_quality_ranking(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Rank the councils in each region by their share of invalid rows, highest first.

    Invalid rows are spending records with null finance columns after imputation, road records with invalid condition
    shares, and projects with an invalid status or progress flag. Councils with no rows get a null rank.
    """
    dataset = Dataset(spark, source, layer)
    is_invalid_project = (F.col("status_duration_flag") != VALID) | (
        F.col("pct_complete_flag") != VALID
    )
    rules = {
        "bad_spending": (dataset.finances, ~all_not_null(*FINANCE_COLUMNS)),
        "bad_surveys": (dataset.roads, F.col("survey_quality_flag") != GOOD_SURVEY),
        "bad_projects": (dataset.flagged_projects, is_invalid_project),
    }
    counts_df = (
        union_all(
            df.select("council_id", is_invalid.alias(name))
            for name, (df, is_invalid) in rules.items()
        )
        .groupBy("council_id")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(name).alias(name) for name in rules],
        )
    )
    scored_df = (
        dataset.listed_councils.select("council_id", "region_name")
        .join(counts_df, "council_id", "left")
        .fillna(0, ["row_count", *rules])
        .withColumn("fault_share", share(sum_columns(rules), "row_count"))
    )
    ranked_df = rank_descending(
        scored_df, ["region_name"], "fault_share", "region_rank"
    )
    return ranked_df.withColumn("region_rank", F.col("region_rank").cast("int"))
