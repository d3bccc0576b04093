"""Duplicate and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null
from civiclean.functions.numbers import MONEY_TOTAL, fit
from civiclean.functions.text import canonicalize_region
from civiclean.operators import duplicates
from civiclean.operators.frames import filter_rows, unpivot_cases, union_with_label
from civiclean.operators.joins import audit_foreign_key, lookup_join
from civiclean.plans.cleaning.councils import COUNCIL_KEY, rank_council_duplicates
from civiclean.plans.cleaning.projects import (
    PROJECT_KEY,
    find_orphan_projects,
    staged_projects,
)
from civiclean.plans.cleaning.run import find_raw_duplicate_keys
from civiclean.plans.dataset import RAW, Dataset
from civiclean.sources.schemas import COUNCIL_CHILD_TABLES, RAW_KEYS


def _find_raw_duplicates(dataset: Dataset, table: str) -> DataFrame:
    keyed = dataset.raw(table).withColumn("key", F.trim(RAW_KEYS[table]))
    return duplicates.rows_with_duplicate_key(keyed, ["key"]).drop("key")


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the duplicate ids in each raw table that has a declared key.

    Ids are trimmed before comparison, and all null ids in a table are treated as one id.
    """
    tables = Dataset(spark, source).raw_tables(RAW_KEYS)
    return union_with_label(
        {table: find_raw_duplicate_keys(raw, table) for table, raw in tables.items()},
        "table_name",
    )


def rank_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Rank the raw rows of each duplicated council. Rank 1 is the row that cleaning keeps."""
    return rank_council_duplicates(Dataset(spark, source).raw("local_authorities"))


def rows_with_duplicate_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw spending rows that have a duplicate id."""
    return _find_raw_duplicates(Dataset(spark, source), "infrastructure_spending")


def duplicate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether the rows of each duplicate project id are identical and, if not, which columns conflict.

    Staged values are compared, so different formats of the same date or amount do not conflict.
    """
    duplicate_rows = _find_raw_duplicates(Dataset(spark, source), "projects_register")
    return duplicates.find_duplicate_conflicts(
        staged_projects(duplicate_rows), PROJECT_KEY
    )


def double_counted_spending(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Find spending lines resubmitted under a new id, and the double-counted amount.

    Lines match on council, year, category, budget and actual spend. The duplicate key check misses these.
    Exact duplicates with the same id, which it does detect, are counted only once here.
    """
    business_key = [
        "council_id",
        "spend_year",
        "spend_category",
        "budget_gbp",
        "actual_spend_gbp",
    ]
    excess = fit(F.col("actual_spend_gbp") * (F.col("id_count") - 1), MONEY_TOTAL)
    finances = Dataset(spark, source, layer).finances.withColumn(
        "spend_id", F.trim("spend_id")
    )
    return (
        filter_rows(
            finances, all_not_null(*business_key, "spend_id"), *business_key, "spend_id"
        )
        .distinct()
        .groupBy(*business_key)
        .agg(F.count("*").alias("id_count"), F.min("spend_id").alias("first_id"))
        .filter("id_count > 1")
        .withColumn("excess_gbp", excess)
    )


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find projects whose council id is missing or has no match in the councils table."""
    dataset = Dataset(spark, source)
    return find_orphan_projects(dataset.staged_projects, dataset.councils)


def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null, orphaned and unreferenced keys for the five foreign key relationships between the raw tables.

    Orphans are child rows with no matching parent; childless parents are keys that the child table never references.
    """
    dataset = Dataset(spark, source)

    def audit(parent: str, key: str, children: tuple[str, ...]) -> DataFrame:
        keys_by_table = {
            table: dataset.raw(table).select(F.trim(key).alias(key))
            for table in (parent, *children)
        }
        return audit_foreign_key(keys_by_table.pop(parent), keys_by_table, key)

    council_audit = audit("local_authorities", "council_id", COUNCIL_CHILD_TABLES)
    return council_audit.unionByName(
        audit("raw_region", "region_id", ("local_authorities",))
    )


def council_attribute_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find council names and regions in child tables that don't match the councils table, ignoring case.

    Returns each mismatched value with its reference value and row count.
    """
    dataset = Dataset(spark, source)
    council_cols = ["council_id", "council_name", "region_name"]
    children = {
        table: raw.select(*[F.trim(name).alias(name) for name in council_cols])
        for table, raw in dataset.raw_tables(COUNCIL_CHILD_TABLES).items()
    }
    value_counts = (
        union_with_label(children, "table_name")
        .groupBy("table_name", *council_cols)
        .count()
    )
    council_lookup = dataset.councils.select(
        "council_id",
        F.trim("council_name").alias("listed_name"),
        F.col("region_name").alias("listed_region"),
    )
    comparisons = unpivot_cases(
        "column_name",
        council_name={"stated_value": "council_name", "listed_value": "listed_name"},
        region_name={
            "stated_value": canonicalize_region("region_name"),
            "listed_value": "listed_region",
        },
    )
    return (
        lookup_join(value_counts, council_lookup, COUNCIL_KEY, "inner")
        .select("table_name", "council_id", "count", comparisons)
        .filter(F.lower("stated_value") != F.lower("listed_value"))
        .groupBy(
            "table_name", "council_id", "column_name", "stated_value", "listed_value"
        )
        .agg(F.sum("count").alias("row_count"))
    )


def region_reconciliation(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Reconcile each region's declared council count and population against the councils table.

    For duplicate region ids, the maximum declared values are used. The gap is listed minus declared.
    """
    dataset = Dataset(spark, source, layer)
    regions = dataset.regions.select(
        "region_id", "num_local_authorities", "total_population_2021"
    )
    councils = dataset.councils.select(
        "region_id", "population_2021", F.lit(True).alias("listed")
    )
    return (
        regions.unionByName(councils, allowMissingColumns=True)
        .filter("region_id IS NOT NULL")
        .groupBy("region_id")
        .agg(
            F.max("num_local_authorities").alias("declared_councils"),
            F.count("listed").alias("listed_councils"),
            F.max("total_population_2021").alias("declared_population"),
            F.zeroifnull(F.sum("population_2021")).alias("listed_population"),
        )
        .withColumn(
            "population_gap", F.col("listed_population") - F.col("declared_population")
        )
    )
