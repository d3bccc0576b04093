"""Incremental upserts for the stored councils table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators.joins import semi_join
from civiclean.plans.cleaning.councils import (
    COUNCIL_KEY,
    build_clean_councils,
    council_dedup_order,
)
from civiclean.plans.dataset import Dataset
from civiclean.plans.incremental.batches import get_pending_monthly_batches
from civiclean.sources.tables import Namespace, Progress, Table


def merge_councils(
    table: Table, submissions: DataFrame, progress: Progress | None = None
) -> DataFrame:
    """Insert new councils and update those outranked by a raw submission. Return the changed rows."""
    incoming = build_clean_councils(submissions)
    existing = semi_join(table.read(), incoming, COUNCIL_KEY, nulls_match=True).select(
        F.col("council_id").alias("held_id"),
        council_dedup_order().alias("held"),
        "outcome",
    )
    in_initial_load = F.col("outcome").isin("unchanged", "updated")
    changes = (
        incoming.join(existing, F.equal_null("council_id", "held_id"), "left")
        .filter(F.isnull("outcome") | (council_dedup_order() < F.col("held")))
        .select(
            *incoming.columns,
            F.when(in_initial_load, "updated").otherwise("inserted").alias("outcome"),
        )
    )
    return table.upsert(changes, COUNCIL_KEY, progress)


def upsert_councils(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge council submissions into the stored table in monthly batches, writing only changed rows.

    Conflicts are resolved by deduplication rank rather than recency, so merges are order-independent and idempotent.
    The job verifies this by replaying the last batch. ``outcome`` compares each row with the table's initial load.
    """
    dataset = Dataset(spark, source)
    table = Namespace(spark, output).table("current_councils")
    if not table.exists():
        table.write(dataset.councils.withColumn("outcome", F.lit("unchanged")))
    batches = get_pending_monthly_batches(dataset.raw("council_updates"), table)
    for submissions, progress in batches:
        merge_councils(table, submissions, progress)
    if batches and not merge_councils(table, *batches[-1]).isEmpty():
        raise RuntimeError("the submissions changed while they were merged; run again")
    return table.read()
