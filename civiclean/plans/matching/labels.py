"""Standardise spelling variants of free-text labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.text import fold_spelling
from civiclean.operators.frames import union_all
from civiclean.operators.joins import lookup_join
from civiclean.operators.profiling import most_frequent
from civiclean.plans.dataset import Dataset
from civiclean.sources.tables import materialize_table

LABEL_COLUMNS = {
    "infrastructure_spending": ["spend_category", "funding_source"],
    "road_conditions": ["road_type"],
    "projects_register": ["project_type", "status", "council_name"],
}


def label_map(cells: DataFrame) -> DataFrame:
    """Map each trimmed spelling in the unpivoted cells (``column_name``, ``value``) to its canonical label."""
    group_keys = ["column_name", "folded"]
    spellings = (
        cells.groupBy("column_name", F.trim("value").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .filter("spelling <> ''")
        .withColumn("folded", fold_spelling("spelling"))
    )
    canonical_labels = spellings.groupBy(*group_keys).agg(
        most_frequent("spelling", "row_count").alias("standard")
    )
    mapped = lookup_join(spellings, canonical_labels, group_keys, nulls_match=True)
    return mapped.select("column_name", "spelling", "standard", "row_count")


def standardize_labels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a mapping from each label to its most frequent variant that differs only in case or whitespace.

    The rows for a column can be passed to ``override_values`` as overrides or joined to the source table.
    """
    dataset = Dataset(spark, source)
    unpivoted_dfs = [
        dataset.raw(table).unpivot([], columns, "column_name", "value")
        for table, columns in LABEL_COLUMNS.items()
    ]
    return materialize_table(label_map(union_all(unpivoted_dfs)), output, "label_map")
