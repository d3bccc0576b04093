"""Fuzzy matching of contractor, council and project names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.text import firm_key, fold_spelling
from civiclean.operators.components import label_components
from civiclean.operators.duplicates import dedup_keep_best
from civiclean.operators.edit_distance import (
    edit_distance_join,
    edit_distance_self_join,
)
from civiclean.operators.joins import lookup_join, semi_join, orphan_rows
from civiclean.operators.profiling import most_frequent
from civiclean.operators.similarity import find_similar_rows
from civiclean.plans.cleaning.projects import PROJECT_KEY, find_orphan_projects
from civiclean.plans.dataset import RAW, Dataset
from civiclean.workspace import materialize


def _count_projects_by_firm(dataset: Dataset) -> DataFrame:
    """Return the number of ``projects`` for each contractor's ``firm_key``."""
    contractor_counts = dataset.flagged_projects.groupBy("contractor").count()
    firms = contractor_counts.groupBy(firm_key("contractor").alias("firm_key")).agg(
        F.sum("count").alias("projects")
    )
    return materialize(firms).dropna()


def similar_contractor_names(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Find every two contractor names that are one or two typing errors apart, legal form aside."""
    firms = _count_projects_by_firm(Dataset(spark, source, layer))
    pairs = edit_distance_self_join(firms.select("firm_key")).toDF(
        "key_a", "key_b", "distance"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, firms.toDF(f"key_{side}", f"projects_{side}"), [f"key_{side}"]
        )
    return pairs


def cluster_contractor_names(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Cluster similar contractor names into connected components, each labelled with its most frequent spelling."""
    firms = _count_projects_by_firm(Dataset(spark, source, layer))
    components = label_components(
        firms,
        "firm_key",
        edit_distance_self_join(firms.select("firm_key")).drop("distance"),
    )
    clusters = components.groupBy("component").agg(
        most_frequent("firm_key", "projects").alias("standard_key"),
        F.count("*").alias("cluster_keys"),
    )
    return lookup_join(components, clusters, ["component"]).drop("component")


def repair_orphan_keys(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Suggest a council for each orphan project by closest name match, up to an edit distance of two.

    ``candidates`` counts the councils at the minimum distance. No council is suggested if there is a tie.
    """
    dataset = Dataset(spark, source, layer)
    normalized_name = F.nullif(F.lower(F.trim("council_name")), F.lit("")).alias("name")
    orphans = materialize(
        find_orphan_projects(dataset.flagged_projects, dataset.councils).select(
            "*", normalized_name
        )
    )
    council_aggs = F.count("*").alias("councils"), F.min("council_id").alias("first_id")
    council_lookup = materialize(
        dataset.listed_councils.groupBy(normalized_name).agg(*council_aggs)
    ).dropna()

    orphan_names = orphans.select("name").dropna().distinct()
    exact_matches = semi_join(orphan_names, council_lookup, ["name"]).selectExpr(
        "name AS probe", "name AS target", "0 AS distance"
    )
    fuzzy_matches = edit_distance_join(
        orphan_rows(orphan_names, council_lookup, ["name"]),
        council_lookup.select("name"),
    )
    closest_matches = (
        lookup_join(
            exact_matches.unionByName(fuzzy_matches),
            council_lookup.withColumnRenamed("name", "target"),
            ["target"],
        )
        .groupBy(F.col("probe").alias("name"), "distance")
        .agg(F.sum("councils").alias("councils"), F.min("first_id").alias("first_id"))
        .transform(dedup_keep_best, ["name"], F.col("distance"))
    )
    return lookup_join(orphans, closest_matches, ["name"]).select(
        "project_id",
        "council_id",
        "council_name",
        F.when(F.col("councils") == 1, F.col("first_id")).alias("matched_council_id"),
        "distance",
        F.zeroifnull("councils").alias("candidates"),
    )


def near_duplicate_projects(
    spark: SparkSession, source: str, layer: str = RAW
) -> DataFrame:
    """Find pairs of likely duplicate projects within each council by name similarity.

    ``similarity`` is the fraction of character trigrams shared by the two names after normalising case and
    whitespace. Only pairs scoring at least 0.8 are returned.
    """
    columns = ["project_id", "council_id", "project_name"]
    non_null_projects = (
        Dataset(spark, source, layer).flagged_projects.select(*columns).dropna()
    )
    projects = dedup_keep_best(
        non_null_projects, PROJECT_KEY, F.struct("council_id", "project_name")
    )
    pairs = find_similar_rows(
        projects.withColumn("project_name", fold_spelling("project_name")), *columns
    )
    return pairs.withColumnsRenamed({"key_a": "project_a", "key_b": "project_b"})
