"""Reports on spending distributions: typical ranges, outliers and drift."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.numbers import share
from civiclean.operators.clipping import sigma_clip
from civiclean.operators.frames import unpivot_cases
from civiclean.operators.joins import lookup_join
from civiclean.operators.ordered import exact_quantiles, group_sum, running, sum_before
from civiclean.plans.dataset import RAW, Dataset
from civiclean.workspace import materialize

# How many interquartile ranges beyond a quartile a value must lie to be an outlier.
IQR_MULTIPLIER = 3


def spending_outliers(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Find per-capita spending outliers within each category and year.

    An outlier is more than three interquartile ranges below Q1 or above Q3. The quartiles are exact.
    """
    group_keys = ["spend_category", "spend_year"]
    value_column = "spend_per_capita_gbp"
    spending_df = materialize(
        Dataset(spark, source, layer).spending.select(
            "spend_id", "council_id", *group_keys, value_column
        )
    )
    quartiles_df = exact_quantiles(
        spending_df.dropna(subset=group_keys),
        group_keys,
        value_column,
        q1=Fraction(1, 4),
        q3=Fraction(3, 4),
    )
    iqr_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    # Materialize the quartiles so Spark knows up front that they are small and avoids shuffling the spending rows.
    joined_df = lookup_join(spending_df, materialize(quartiles_df), group_keys, "inner")
    return joined_df.filter(
        ~F.col(value_column).between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    )


def spending_drift(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Measure year-over-year drift in each category's utilisation (Kolmogorov-Smirnov distance).

    0 means identical distributions and 1 means no overlap. A spike suggests that councils changed how they report.
    """
    group_keys = ["spend_category", "spend_year"]
    value_column = "pct_budget_utilised"
    periods = unpivot_cases(
        "role",
        now={"spend_year": "spend_year"},
        before={"spend_year": F.try_add("spend_year", F.lit(1))},
    )
    counts_df = (
        Dataset(spark, source, layer)
        .finances.select("spend_category", value_column, periods)
        .dropna()
        .groupBy(*group_keys, value_column)
        .agg(
            *[
                F.count_if(F.col("role") == period).alias(period)
                for period in ("now", "before")
            ]
        )
    )
    cumulative_df = running(
        counts_df,
        group_keys,
        [value_column],
        now_below=sum_before("now"),
        before_below=sum_before("before"),
        row_count=group_sum("now"),
        previous_count=group_sum("before"),
    )
    cdf_difference = F.abs(
        share("now_below", "row_count") - share("before_below", "previous_count")
    )
    return (
        cumulative_df.filter("row_count > 0 AND previous_count > 0")
        .groupBy(*group_keys, "row_count", "previous_count")
        .agg(F.max(cdf_difference).alias("drift"))
    )


def settle_utilisation_ranges(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Estimate each category's plausible utilisation range by 3-sigma clipping until convergence."""
    ranges_df = sigma_clip(
        Dataset(spark, source, layer).finances, "spend_category", "pct_budget_utilised"
    )
    return ranges_df.withColumnRenamed("mean", "mean_pct")
