"""Enforce primary key uniqueness and referential integrity so the clean tables can be joined safely."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import sum_columns, first_match
from civiclean.operators.duplicates import (
    find_duplicate_keys,
    preference_sort_key,
    rows_with_duplicate_key,
)
from civiclean.operators.frames import union_with_label, union_all
from civiclean.operators.joins import flag_possible_matches, lookup_join, orphan_rows
from civiclean.plans.cleaning.run import COUNCILS
from civiclean.plans.dataset import RAW, Dataset
from civiclean.session import run_concurrently
from civiclean.sources.tables import Namespace
from civiclean.workspace import stage_table

KEPT = "kept"


class KeyConstraints(NamedTuple):
    """A table's primary key and the optional parent table whose primary key it references."""

    key: str
    parent: str | None = None
    # Deduplication keeps the row with the largest values in these columns, breaking ties by all columns.
    largest_first: Sequence[str] = ()

    @property
    def link(self) -> str | None:
        return TABLE_KEYS[self.parent].key if self.parent else None


TABLE_KEYS = {
    "clean_region": KeyConstraints("region_id"),
    COUNCILS: KeyConstraints("council_id", "clean_region"),
    "clean_spending": KeyConstraints("spend_id", COUNCILS),
    "clean_road_conditions": KeyConstraints("record_id", COUNCILS),
    "clean_deprivation": KeyConstraints("council_id", COUNCILS, ["reference_year"]),
    "clean_projects": KeyConstraints("project_id", COUNCILS),
}


def _flag_suspect_rows(
    rows: DataFrame, constraints: KeyConstraints, parent_keys: DataFrame | None
) -> DataFrame:
    """Add trimmed ``_key`` and ``_link`` columns and a ``_doubtful`` flag, shuffling only the two key columns.

    Unflagged rows have a unique primary key and a valid foreign key, so they are kept and affect no other row.
    """
    keyed = rows.withColumn("_key", F.trim(constraints.key))
    flagged = flag_possible_matches(
        keyed, find_duplicate_keys(keyed, ["_key"]), "_key", "_may_repeat"
    )
    is_suspect = F.isnull("_key") | F.col("_may_repeat")
    if parent_keys is not None:
        foreign_key = F.trim(constraints.link).alias("_link")
        orphan_keys = orphan_rows(
            rows.select(foreign_key).distinct(), parent_keys, ["_link"]
        )
        flagged = flag_possible_matches(
            flagged.select("*", foreign_key), orphan_keys, "_link", "_may_be_orphan"
        )
        is_suspect |= F.col("_may_be_orphan")
    return flagged.withColumn("_doubtful", is_suspect)


def _flag_key_violations(rows: DataFrame, parent_keys: DataFrame | None) -> DataFrame:
    """Set ``outcome`` for null keys and orphans, and give every row a unique ``_row`` id to distinguish duplicates."""
    violations = [(F.isnull("_key"), "no_key")]
    if parent_keys is not None:
        rows = lookup_join(
            rows, parent_keys.withColumn("_listed", F.lit(True)), ["_link"]
        )
        violations.append((F.isnull("_listed"), "orphan"))
    return rows.withColumns(
        {"outcome": first_match(violations), "_row": F.monotonically_increasing_id()}
    )


def _flag_duplicates(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Set ``outcome`` on materialized rows that have a ``_row`` id. Only rows with duplicate keys are compared."""
    first_rows = (
        rows_with_duplicate_key(rows, ["_key"])
        .groupBy("_key")
        .agg(F.min_by("_row", sort_key).alias("_first"))
    )
    outcome = F.when(F.col("_row") != F.col("_first"), "duplicate").otherwise(KEPT)
    return lookup_join(rows, first_rows, ["_key"]).withColumn("outcome", outcome)


def _enforce_table_constraints(
    name: str, rows: DataFrame, namespace: Namespace
) -> DataFrame:
    """Write a table's accepted and rejected rows, and return a per-row report from the written data.

    The parent table must be written first.
    """
    constraints, parent_keys = TABLE_KEYS[name], None
    if constraints.parent:
        parent_keys = (
            namespace.table(f"kept/{constraints.parent}")
            .read()
            .select(F.col(constraints.link).alias("_link"))
        )
    trimmed_keys = {
        column: F.trim(column)
        for column in (constraints.key, constraints.link)
        if column
    }
    sort_key = preference_sort_key(constraints.largest_first, rows.columns)

    with stage_table(rows) as staged:
        flagged = _flag_suspect_rows(staged, constraints, parent_keys)
        with (
            stage_table(
                _flag_key_violations(flagged.filter("_doubtful"), parent_keys)
            ) as key_checked,
            stage_table(
                _flag_duplicates(key_checked.filter("outcome IS NULL"), sort_key)
            ) as duplicate_checked,
        ):
            accepted = union_all(
                [
                    flagged.filter("NOT _doubtful"),
                    duplicate_checked.filter(F.col("outcome") == KEPT),
                ]
            )
            rejected = union_all([key_checked, duplicate_checked]).filter(
                F.col("outcome") != KEPT
            )
            accepted_table = namespace.table(f"kept/{name}").write(
                accepted.select(*rows.columns).withColumns(trimmed_keys)
            )
            rejected_table = namespace.table(f"set_aside/{name}").write(
                rejected.select(*rows.columns, "outcome")
            )

    return union_all(
        [accepted_table.withColumn("outcome", F.lit(KEPT)), rejected_table]
    ).select(
        F.trim(constraints.key).alias("row_key"),
        F.trim(constraints.link or F.lit(None).cast("string")).alias("parent_key"),
        sum_columns(F.isnull(column).cast("int") for column in rows.columns).alias(
            "null_cells"
        ),
        "outcome",
    )


def enforce_table_keys(
    spark: SparkSession, source: str, output: str | None = None, layer: str = RAW
) -> DataFrame:
    """Write the six clean tables with unique, trimmed primary keys and valid foreign keys.

    Accepted rows go to ``kept`` under ``output``. Rejected rows go to ``set_aside`` with a reason: ``no_key``,
    ``orphan`` if the parent region or council isn't kept, or ``duplicate`` if a row with the same key sorts first.
    Returns one row per input row with its outcome.
    """
    tables = Dataset(spark, source, layer).clean_tables()
    namespace = Namespace(spark, output)
    reports: dict[str, DataFrame] = {}
    for parent in (None, "clean_region", COUNCILS):
        children = [
            name
            for name, constraints in TABLE_KEYS.items()
            if constraints.parent == parent
        ]
        steps = [
            partial(_enforce_table_constraints, name, tables[name], namespace)
            for name in children
        ]
        reports |= zip(children, run_concurrently(spark, steps))
    return union_with_label(reports, "table_name")
