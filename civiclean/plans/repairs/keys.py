"""Repair council ids that fail to join only because of case or whitespace differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.text import trim_text, trim_whitespace
from civiclean.operators.frames import union_with_label
from civiclean.operators.joins import lookup_join, orphan_rows
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.dataset import Dataset
from civiclean.sources.schemas import COUNCIL_CHILD_TABLES


def match_unlisted_council_ids(
    ids_df: DataFrame, councils: DataFrame, normalized_id: Column
) -> DataFrame:
    """Return rows whose orphan ``council_id`` matches exactly one council on ``normalized_id``, adding ``listed_id``."""
    join_key = normalized_id.alias("plain")
    lookup_df = councils.groupBy(join_key).agg(
        F.min("council_id").alias("listed_id"), F.count("*").alias("bearers")
    )
    orphans_df = orphan_rows(ids_df, councils, COUNCIL_KEY).select("*", join_key)
    return lookup_join(
        orphans_df, lookup_df.filter("bearers = 1"), ["plain"], "inner"
    ).drop("plain", "bearers")


def repair_council_ids(spark: SparkSession, source: str) -> DataFrame:
    """Map each table's orphan council ids to the unique listed id that differs only in case or whitespace."""
    dataset = Dataset(spark, source)
    ids_by_table = {
        table: raw_df.select(trim_text("council_id").alias("council_id"))
        for table, raw_df in dataset.raw_tables(COUNCIL_CHILD_TABLES).items()
    }
    id_counts_df = (
        union_with_label(ids_by_table, "table_name")
        .groupBy("table_name", "council_id")
        .agg(F.count("*").alias("row_count"))
    )
    matched_df = match_unlisted_council_ids(
        id_counts_df, dataset.councils, F.upper(trim_whitespace("council_id"))
    )
    return matched_df.select("table_name", "council_id", "listed_id", "row_count")
