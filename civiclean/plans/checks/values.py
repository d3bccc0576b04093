"""Value-level data quality checks for councils, deprivation scores and spending returns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from civiclean.functions import flags
from civiclean.functions.numbers import (
    MONEY_TOTAL,
    absolute_difference,
    fit,
    rounded_ratio,
    to_int,
)
from civiclean.operators.frames import unpivot_cases
from civiclean.plans.cleaning.councils import find_padded_names
from civiclean.plans.cleaning.deprivation import parse_deprivation
from civiclean.plans.cleaning.spending import finance_columns
from civiclean.plans.dataset import RAW, Dataset
from civiclean.sources.schemas import SUBSCORES

# Tolerate one unit in the last decimal place to allow for rounding in the source data.
VARIANCE_TOLERANCE = Decimal("0.01")
UTILISATION_TOLERANCE = Decimal("0.1")


def check_whitespace(spark: SparkSession, source: str) -> DataFrame:
    """Find raw council names with leading spaces, which cleaning does not trim."""
    return find_padded_names(Dataset(spark, source).raw("local_authorities"))


def flag_council_rank(spark: SparkSession, source: str) -> DataFrame:
    """Flag the deprivation rank of each raw council row as valid, missing or out of range."""
    raw_df = Dataset(spark, source).raw("local_authorities")
    rank = to_int("imd_rank")
    return raw_df.select(
        F.trim("council_id").alias("council_id"),
        rank.alias("imd_rank"),
        flags.flag_council_rank(rank, "imd_rank").alias("imd_rank_flag"),
    )


def deprivation_subscore_check(spark: SparkSession, source: str) -> DataFrame:
    """Find deprivation sub-scores that are missing or outside 0 to 100. Cleaning does not flag sub-scores."""
    subscore_cases = {
        name: {"score": name, "raw_text": f"raw.{name}"} for name in SUBSCORES
    }
    return (
        parse_deprivation(Dataset(spark, source).raw("deprivation_score"))
        .select(
            "council_id",
            "reference_year",
            unpivot_cases("score_name", **subscore_cases),
        )
        .withColumn("flag", flags.flag_score_range("score", "raw_text"))
        .filter(F.col("flag") != flags.VALID)
        .drop("raw_text")
    )


def finance_contradictions(spark: SparkSession, source: str) -> DataFrame:
    """Find recorded variance and utilisation values that are inconsistent with the row's budget and actual spend.

    Cleaning never corrects recorded values, so these remain in the clean table. A row can violate both rules.
    """
    budget, actual, variance, utilisation = finance_columns()
    rules = unpivot_cases(
        "rule_name",
        variance={
            "recorded": variance,
            "expected": actual - budget,
            "tolerance": F.lit(VARIANCE_TOLERANCE),
        },
        utilisation={
            "recorded": utilisation,
            "expected": rounded_ratio(actual * 100, budget, DecimalType(27, 1)),
            "tolerance": F.lit(UTILISATION_TOLERANCE),
        },
    )
    amount_columns = [
        fit(F.col(name), MONEY_TOTAL).alias(name) for name in ("recorded", "expected")
    ]
    return (
        Dataset(spark, source)
        .recorded_finances.select("spend_id", rules)
        .filter(absolute_difference("recorded", "expected") > F.col("tolerance"))
        .select("spend_id", "rule_name", *amount_columns)
    )


def spending_year_gaps(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Find ranges of missing years between each council's consecutive spending returns."""
    years_df = (
        Dataset(spark, source, layer)
        .finances.select("council_id", "spend_year")
        .dropna()
        .distinct()
    )
    # After distinct(), each council has at most one row per year, so window partitions stay small.
    previous_year = F.lag("spend_year").over(
        Window.partitionBy("council_id").orderBy("spend_year")
    )
    return (
        years_df.withColumn("previous", previous_year)
        .withColumn(
            "missing_years", F.col("spend_year").cast("long") - F.col("previous") - 1
        )
        .filter("missing_years > 0")
        .select(
            "council_id",
            (F.col("previous") + 1).alias("first_missing"),
            (F.col("spend_year") - 1).alias("last_missing"),
            "missing_years",
        )
    )
