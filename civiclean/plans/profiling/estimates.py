"""Low-cost approximate profiles for tables too large to profile exactly every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators import sketches
from civiclean.plans.dataset import RAW, Dataset
from civiclean.sources.schemas import COUNCIL_TABLES

PERCENTILES = (1, 25, 50, 75, 99)
MIN_FREQUENT_SHARE = 0.01


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each raw column to distinguish keys from categorical columns."""
    return sketches.estimate_distinct_counts(Dataset(spark, source).raw_tables())


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find values that make up at least 1% of a spending column, such as hot keys and placeholders."""
    return sketches.find_frequent_values(
        Dataset(spark, source).raw("infrastructure_spending"), MIN_FREQUENT_SHARE
    )


def approx_key_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of council ids shared by each pair of tables without joining them."""
    return sketches.estimate_key_overlaps(
        Dataset(spark, source).raw_tables(COUNCIL_TABLES), F.trim("council_id")
    )


def approx_spending_quantiles(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Estimate five percentiles of actual spend in each category, as a basis for range checks."""
    amounts = Dataset(spark, source, layer).finances.withColumnRenamed(
        "actual_spend_gbp", "amount_gbp"
    )
    categorised = amounts.filter("spend_category IS NOT NULL")
    return sketches.estimate_decimal_percentiles(
        categorised, ["spend_category"], "amount_gbp", PERCENTILES
    )
