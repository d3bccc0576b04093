"""Impute missing values from related columns, duplicate records, peer groups and earlier records."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match
from civiclean.functions.numbers import MONEY, fit
from civiclean.functions.recovery import fill_missing
from civiclean.operators.duplicates import merge_duplicates
from civiclean.operators.frames import unpivot_cases, project_columns, with_raw_struct
from civiclean.operators.joins import lookup_join
from civiclean.operators.ordered import exact_quantiles
from civiclean.plans.cleaning.councils import (
    COUNCIL_KEY,
    council_dedup_order,
    parse_councils,
)
from civiclean.plans.cleaning.spending import (
    FINANCE_COLUMNS,
    parse_spending,
    recover_spending_measures,
    with_per_capita,
)
from civiclean.plans.dataset import RAW, Dataset
from civiclean.sources.tables import materialize_table
from civiclean.workspace import materialize

# Peer groups for a council, ordered from most to least specific.
PEER_COLUMNS = ("region_name", "urban_rural_classification")
PEER_GROUPS = {"peers": PEER_COLUMNS, "region": ("region_name",), "all": ()}


def recover_finance(spark: SparkSession, source: str) -> DataFrame:
    """Derive each spending line's missing budget, actual, variance or utilisation from two known measures.

    ``candidate_actual_gbp`` is the actual implied by the other measures, even when one is recorded. Per-capita
    spend is derived from it.
    """
    recovered_df = recover_spending_measures(Dataset(spark, source).recorded_finances)
    return recovered_df.select("spend_id", *FINANCE_COLUMNS, "candidate_actual_gbp")


def recovery_trail(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an audit trail of the spending values derived during cleaning, which the clean table doesn't flag."""
    dataset = Dataset(spark, source)
    measures = [*FINANCE_COLUMNS, "spend_per_capita_gbp"]
    recorded_df = parse_spending(
        with_raw_struct(dataset.raw("infrastructure_spending"))
    )
    recovered_df = with_per_capita(
        recover_spending_measures(
            recorded_df.withColumn("recorded", F.struct(*measures))
        ),
        dataset.councils,
    )
    audit_cases = {
        name: {
            "raw_text": f"raw.{name}",
            "recovered_value": name,
            "was_missing": F.isnull(f"recorded.{name}"),
        }
        for name in measures
    }
    audit_df = recovered_df.select(
        "spend_id", "council_id", unpivot_cases("column_name", **audit_cases)
    )
    audit_df = audit_df.filter("was_missing AND recovered_value IS NOT NULL").drop(
        "was_missing"
    )
    return materialize_table(audit_df, output, "recovery_trail")


def derive_missing_costs() -> dict[str, Column]:
    """Return expressions that fill a staged project's missing budget, cost or variance from the other two."""
    budget = F.col("budget_gbp")
    cost = F.col("actual_cost_gbp")
    variance = F.col("cost_variance_gbp")
    derived_costs = {
        "budget_gbp": cost - variance,
        "actual_cost_gbp": budget + variance,
        "cost_variance_gbp": cost - budget,
    }
    return {
        name: fill_missing(name, fit(value, MONEY))
        for name, value in derived_costs.items()
    }


def recover_project_costs(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Derive a project's budget, cost or variance when only one is missing; ``recovered`` names the filled column."""
    filled_costs = derive_missing_costs()
    recovered_column = first_match(
        [(~F.equal_null(name, value), name) for name, value in filled_costs.items()]
    )
    columns = {
        "project_id": "project_id",
        **filled_costs,
        "recovered": recovered_column,
    }
    return project_columns(Dataset(spark, source, layer).flagged_projects, columns)


def merge_council_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Merge duplicates into one record per council, filling nulls in the top-ranked record from the next in rank."""
    councils_df = parse_councils(
        Dataset(spark, source).raw("local_authorities")
    ).dropna(subset=COUNCIL_KEY)
    return merge_duplicates(councils_df, COUNCIL_KEY, council_dedup_order())


def impute_population_median(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Impute missing or non-positive populations with the median of the most specific peer group available.

    ``basis`` names the group used: ``peers`` (same region and classification), then ``region``, then ``all``.
    """
    valid_population = F.when(
        F.col("population_2021") > 0, F.col("population_2021")
    ).alias("recorded")
    councils_df = materialize(
        Dataset(spark, source, layer).listed_councils.select(
            "council_id", *PEER_COLUMNS, valid_population
        )
    )
    grouping_sets = {
        basis: {
            name: name if name in group_keys else F.lit(None) for name in PEER_COLUMNS
        }
        for basis, group_keys in PEER_GROUPS.items()
    }
    members_df = councils_df.select("recorded", unpivot_cases("basis", **grouping_sets))
    medians_df = materialize(
        exact_quantiles(
            members_df, ["basis", *PEER_COLUMNS], "recorded", median=Fraction(1, 2)
        )
    )

    missing_df = councils_df.filter("recorded IS NULL").select(
        "council_id", unpivot_cases("basis", **grouping_sets)
    )
    fallback_rank = F.when(
        F.isnotnull("median"),
        F.array_position(F.lit(list(PEER_GROUPS)), F.col("basis")),
    )
    imputed_df = (
        lookup_join(missing_df, medians_df, ["basis", *PEER_COLUMNS], nulls_match=True)
        .groupBy("council_id")
        .agg(
            F.min_by("median", fallback_rank),
            F.coalesce(F.min_by("basis", fallback_rank), F.lit("none")),
        )
    )
    recorded_df = councils_df.filter("recorded IS NOT NULL").select(
        "council_id", "recorded", F.lit("recorded")
    )
    return recorded_df.union(imputed_df).toDF("council_id", "population_2021", "basis")


def carry_forward_road_length(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Forward-fill missing road lengths by council and road type.

    Uses the latest known length on or before the record's survey date, breaking ties by greatest length. Returns
    every record with a missing length, with null where there is no value to carry forward.
    """
    road_keys = ["council_id", "road_type"]
    daily_keys = [*road_keys, "survey_date"]
    roads_df = Dataset(spark, source, layer).roads.withColumnRenamed(
        "total_road_length_km", "length"
    )
    measurement = F.when(F.isnotnull("length"), F.struct("length", "survey_date"))
    # Aggregating to one row per day bounds the window partition size, however many records a council submits.
    fill_window = (
        Window.partitionBy(*road_keys)
        .orderBy("survey_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_known_df = (
        roads_df.groupBy(*daily_keys)
        .agg(F.max(F.when(F.isnotnull("survey_date"), F.col("length"))).alias("length"))
        .select(
            *daily_keys,
            F.last(measurement, ignorenulls=True).over(fill_window).alias("donor"),
        )
    )
    return lookup_join(
        roads_df.filter("length IS NULL"), last_known_df, daily_keys
    ).select(
        "record_id",
        *daily_keys,
        F.col("donor.length").alias("filled_length_km"),
        F.col("donor.survey_date").alias("donor_date"),
    )
