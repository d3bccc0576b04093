"""Incrementally apply corrections and council changes to the stored clean spending table.

Both jobs maintain ``current_spending``. In addition to the clean columns, it has ``spend_key`` (the trimmed
id), ``unkeyed_council`` (groups null-id rows by council so that they are not all rewritten together),
``line_id`` (the row's source correction) and ``per_capita_basis_gbp`` (the amount used to derive per-capita
spend; null where the council reported its own value).

The council snapshot that supplies the table's populations is stored in ``spending_councils``. Both jobs use
this snapshot, so they can run in either order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.recovery import per_capita
from civiclean.operators.duplicates import dedup_keep_best, dedup_keep_latest
from civiclean.operators.frames import union_all
from civiclean.operators.joins import lookup_join, semi_join
from civiclean.plans.cleaning import spending
from civiclean.plans.cleaning.councils import (
    COUNCIL_KEY,
    council_dedup_order,
    select_populations,
    parse_councils,
)
from civiclean.plans.dataset import Dataset
from civiclean.plans.exchange.jobs import LINEAGE_COLUMNS, parse_spending_lines
from civiclean.sources.schemas import SPENDING_COLUMNS
from civiclean.sources.tables import Namespace, Table
from civiclean.workspace import materialize

SPEND_KEY = ["spend_key"]
_STORED_KEY = [*SPEND_KEY, "unkeyed_council"]


def prepare_spending_for_storage(raw: DataFrame, councils: DataFrame) -> DataFrame:
    """Clean raw spending rows and conform them to the stored schema. Requires a ``line_id`` column."""
    basis = F.when(F.isnull("spend_per_capita_gbp"), F.col("candidate_actual_gbp"))
    recovered = spending.recover_spending_measures(
        spending.parse_spending(raw.select(*SPENDING_COLUMNS, "line_id"))
    )
    with_metadata = recovered.withColumns(
        {
            "spend_key": F.trim("spend_id"),
            "unkeyed_council": F.when(F.isnull("spend_id"), F.col("council_id")),
            "per_capita_basis_gbp": basis,
        }
    )
    return spending.with_per_capita(with_metadata, councils).drop(
        "candidate_actual_gbp"
    )


def _get_or_create_tables(
    dataset: Dataset, namespace: Namespace
) -> tuple[Table, Table]:
    """Return the spending table and its council snapshot, initialising both from the extracts on the first run."""
    table = namespace.table("current_spending")
    councils = namespace.table("spending_councils")
    if not table.exists():
        extract = dataset.raw("infrastructure_spending").withColumn(
            "line_id", F.lit(None).cast("long")
        )
        table.write(
            prepare_spending_for_storage(extract, councils.write(dataset.councils))
        )
    return table, councils


def merge_corrections(
    table: Table, corrections: DataFrame, councils: DataFrame
) -> DataFrame:
    """Replace all rows for each corrected id with its last delivered correction. Return the upserted rows."""
    keyed = corrections.select(
        *SPENDING_COLUMNS, "line_id", F.trim("column1").alias("spend_key")
    )
    incoming = dedup_keep_latest(keyed, SPEND_KEY, ["line_id"])
    existing = (
        table.read()
        .filter("line_id IS NOT NULL")
        .select("spend_key", F.col("line_id").alias("held"))
    )
    newer_corrections = lookup_join(incoming, existing, SPEND_KEY).filter(
        "held IS NULL OR line_id > held"
    )
    return table.upsert(
        prepare_spending_for_storage(materialize(newer_corrections), councils),
        _STORED_KEY,
    )


def merge_spending_corrections(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the delivered correction files and merge them into the stored spending table.

    Lines that are malformed or have no id are quarantined in ``rejected_corrections`` with a rejection reason.
    """
    dataset = Dataset(spark, source)
    namespace = Namespace(spark, output)
    table, councils = _get_or_create_tables(dataset, namespace)
    rejection_reason = F.when(~F.col("well_formed"), "malformed").when(
        F.isnull("column1"), "no id"
    )
    lines = materialize(
        parse_spending_lines(dataset.raw("spending_csv_lines")).withColumn(
            "reason", rejection_reason
        )
    )
    rejected = lines.filter("reason IS NOT NULL").select(*LINEAGE_COLUMNS, "reason")
    namespace.table("rejected_corrections").upsert(rejected, ["line_id"])
    merge_corrections(table, lines.filter("reason IS NULL"), councils.read())
    return table.read().select(*spending.CLEAN_SPENDING_COLUMNS, "line_id")


def refresh_derived_values(table: Table, councils: DataFrame) -> DataFrame:
    """Recompute derived per-capita spend and upsert the changed rows. Return the old and new values."""
    populations = select_populations(councils)
    basis = F.col("per_capita_basis_gbp")
    stored_value = F.col("spend_per_capita_gbp")
    recomputed_value = F.when(F.isnull(basis), stored_value).otherwise(
        per_capita(basis, F.col("population_2021"))
    )
    existing = table.read()
    changes = materialize(
        lookup_join(existing.filter(F.isnotnull(basis)), populations, COUNCIL_KEY)
        .select(
            *_STORED_KEY,
            "spend_id",
            "council_id",
            stored_value.alias("old_per_capita_gbp"),
            recomputed_value.alias("new_per_capita_gbp"),
        )
        .filter(~F.equal_null("old_per_capita_gbp", "new_per_capita_gbp"))
    )
    if not changes.isEmpty():
        # Ids are not unique, so rewrite every row that shares a key with a changed row.
        affected = semi_join(existing, changes, _STORED_KEY, nulls_match=True)
        refreshed = lookup_join(affected, populations, COUNCIL_KEY).withColumn(
            "spend_per_capita_gbp", recomputed_value
        )
        table.upsert(refreshed.drop("population_2021"), _STORED_KEY)
    return changes.drop(*_STORED_KEY)


def refresh_per_capita(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update stored per-capita spend for late-arriving councils and those whose population changed.

    Populations come from the council list with all submissions merged, matching the result of ``upsert_councils``.
    """
    dataset = Dataset(spark, source)
    table, councils = _get_or_create_tables(dataset, Namespace(spark, output))
    council_versions = union_all(
        [councils.read(), parse_councils(dataset.raw("council_updates"))]
    )
    return refresh_derived_values(
        table,
        councils.write(
            dedup_keep_best(council_versions, COUNCIL_KEY, council_dedup_order())
        ),
    )
