"""Council spending reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null
from civiclean.functions.numbers import MONEY_TOTAL, clamp, fit, share
from civiclean.operators.duplicates import dedup_keep_best, preference_sort_key
from civiclean.operators.frames import filter_rows
from civiclean.operators.joins import lookup_join
from civiclean.operators.ordered import count_before, running
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.dataset import RAW, Dataset


def _aggregate_yearly_spend(dataset: Dataset, councils: DataFrame) -> DataFrame:
    """Return the total ``spent`` per year for each of the given councils with a positive population."""
    totals = dataset.finances.groupBy("council_id", "spend_year").agg(
        F.sum("actual_spend_gbp").alias("spent")
    )
    return lookup_join(
        totals.dropna(), councils.filter("population_2021 > 0"), COUNCIL_KEY, "inner"
    )


def regional_spending_rollup(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Roll up budget, actual spend and variance by region, year and category, with subtotals at every level.

    Rows missing either amount are excluded. ``depth`` is the number of grouping columns, which distinguishes a
    subtotal from a group with a null key.
    """
    group_cols = ["region_name", "spend_year", "spend_category"]
    amount_cols = ["budget_gbp", "actual_spend_gbp"]
    # Pre-aggregate at the finest grain so the rollup doesn't replicate every input row once per level.
    pre_aggregated = (
        filter_rows(
            Dataset(spark, source, layer).finances,
            all_not_null(*amount_cols),
            *group_cols,
            *amount_cols,
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )
    )
    return (
        pre_aggregated.rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("row_count").alias("row_count"),
            *[fit(F.sum(name), MONEY_TOTAL).alias(name) for name in amount_cols],
        )
        .select(
            "depth",
            *group_cols,
            "row_count",
            *amount_cols,
            fit(F.col("actual_spend_gbp") - F.col("budget_gbp"), MONEY_TOTAL).alias(
                "variance_gbp"
            ),
            (100 * share("actual_spend_gbp", "budget_gbp")).alias("pct_utilised"),
        )
    )


def per_capita_spending_gini(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Compute the Gini coefficient of per capita spending across councils, by region and year.

    Uses the rank-based formula, which is equivalent to summing all pairwise differences.
    """
    dataset = Dataset(spark, source, layer)
    group_cols = ["region_name", "spend_year"]
    per_capita_spend = (
        _aggregate_yearly_spend(dataset, dataset.councils)
        .filter("spent > 0")
        .select(*group_cols, share("spent", "population_2021").alias("per_head"))
    )
    council_count = F.count("*")
    gini = (
        F.sum((2 * F.col("below") + 1) * F.col("per_head"))
        / (council_count * F.sum("per_head"))
        - 1
    )
    return (
        running(per_capita_spend, group_cols, ["per_head"], below=count_before())
        .groupBy(*group_cols)
        .agg(
            council_count.alias("councils"),
            F.avg("per_head").alias("mean_per_head"),
            clamp(gini, 0, 1).alias("gini"),
        )
        .filter("councils > 1")
    )


def spending_by_deprivation_band(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Compute per capita spending by deprivation band and year, using each council's latest band.

    A band's population covers only the councils that reported spending in that year, each counted once.
    """
    dataset = Dataset(spark, source, layer)
    band_history = dataset.deprivation.select(
        "council_id", "reference_year", "deprivation_band"
    )
    sort_key = preference_sort_key(["reference_year"], ["deprivation_band"])
    latest_bands = dedup_keep_best(
        band_history.dropna(subset="deprivation_band"), COUNCIL_KEY, sort_key
    )
    return (
        _aggregate_yearly_spend(
            dataset,
            dataset.councils.drop("deprivation_band").join(latest_bands, "council_id"),
        )
        .groupBy("deprivation_band", "spend_year")
        .agg(
            F.count("*").alias("councils"),
            F.sum("population_2021").alias("population"),
            fit(F.sum("spent"), MONEY_TOTAL).alias("actual_spend_gbp"),
        )
        .withColumn("spend_per_head", share("actual_spend_gbp", "population"))
    )
