"""Maintain the current projects table and project status history from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.text import canonicalize_status
from civiclean.operators.duplicates import (
    dedup_keep_best,
    dedup_keep_latest,
    preference_sort_key,
)
from civiclean.operators.joins import lookup_join, semi_join
from civiclean.operators.ordered import (
    group_sum,
    max_before,
    min_before,
    count_before,
    running,
)
from civiclean.plans.cleaning.projects import PROJECT_KEY, staged_projects
from civiclean.plans.dataset import Dataset
from civiclean.plans.incremental.batches import get_pending_monthly_batches
from civiclean.sources.schemas import PROJECT_COLUMNS
from civiclean.sources.tables import Namespace, Progress, Table, materialize_table

# Event-time order of changes, which may differ from arrival order.
CHANGE_ORDER = ("changed_at", "update_id")


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def build_initial_projects(staged: DataFrame) -> DataFrame:
    """Deduplicate the register by project and add null change metadata so that any update takes precedence."""
    deduplicated = dedup_keep_best(
        staged.dropna(subset=PROJECT_KEY),
        PROJECT_KEY,
        preference_sort_key((), PROJECT_COLUMNS[1:]),
    )
    return deduplicated.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
    )


def merge_project_changes(
    table: Table, staged_updates: DataFrame, progress: Progress | None = None
) -> DataFrame:
    """Upsert each project's latest update if it is newer than any stored row. Return the changed rows.

    Deletes are kept as ``deleted`` tombstones so that a late-arriving older change cannot undo them.
    """
    updates = staged_updates.select(
        *PROJECT_COLUMNS, *CHANGE_ORDER, is_delete().alias("deleted")
    )
    incoming = dedup_keep_latest(
        updates.dropna(subset=PROJECT_KEY), PROJECT_KEY, CHANGE_ORDER
    )
    sequence = F.struct(*CHANGE_ORDER)
    existing = semi_join(table.read(), incoming, PROJECT_KEY).select(
        "project_id", sequence.alias("held")
    )
    newer_updates = lookup_join(incoming, existing, PROJECT_KEY).filter(
        F.isnull("held") | (sequence > F.col("held"))
    )
    return table.upsert(newer_updates.drop("held"), PROJECT_KEY, progress)


def get_or_create_project_table(
    namespace: Namespace, staged_register: DataFrame
) -> Table:
    """Return the ``current_projects`` table, initialising it from the register if it does not exist."""
    table = namespace.table("current_projects")
    if not table.exists():
        table.write(build_initial_projects(staged_register.select(*PROJECT_COLUMNS)))
    return table


def quarantine_null_key_updates(namespace: Namespace, updates: DataFrame) -> None:
    namespace.table("unkeyed_project_updates").upsert(
        updates.filter("project_id IS NULL").distinct(), ["update_id"]
    )


def read_current_projects(table: Table) -> DataFrame:
    return table.read().filter("NOT deleted").select(*PROJECT_COLUMNS, "update_id")


def upsert_projects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the project change feed to the stored register in monthly batches, resuming from saved progress.

    Updates with a null ``project_id`` cannot be applied and are quarantined in ``unkeyed_project_updates``.
    """
    dataset = Dataset(spark, source)
    namespace = Namespace(spark, output)
    table = get_or_create_project_table(namespace, dataset.staged_projects)
    feed = dataset.raw("project_updates")
    quarantine_null_key_updates(namespace, feed)
    for updates, progress in get_pending_monthly_batches(staged_projects(feed), table):
        merge_project_changes(table, updates, progress)
    return read_current_projects(table)


def find_state_transitions(updates: DataFrame) -> DataFrame:
    """Return updates whose ``state`` (status or deletion) differs from the project's ``previous`` update.

    ``position`` is the update's index within its project and ``total`` is the project's update count.
    Redelivered updates are counted once.
    """
    state = F.struct(
        is_delete().alias("deleted"),
        F.when(~is_delete(), canonicalize_status("status")).alias("status"),
    )
    changes = updates.select(
        F.trim("project_id").alias("project_id"), *CHANGE_ORDER, state.alias("state")
    )
    numbered = running(
        changes.dropna(subset=PROJECT_KEY).distinct(),
        PROJECT_KEY,
        CHANGE_ORDER,
        position=count_before(),
        total=group_sum(F.lit(1)),
        previous=max_before(F.struct(*CHANGE_ORDER, "state")),
    )
    return numbered.filter(~F.equal_null("state", "previous.state"))


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse a project's consecutive updates with the same status into one period. A delete closes the period."""
    transitions = find_state_transitions(updates).drop("previous")
    periods = running(
        transitions,
        PROJECT_KEY,
        [F.desc("position")],
        next=min_before(F.struct("position", "changed_at")),
    )
    return periods.filter("NOT state.deleted").select(
        F.col("update_id").alias("first_update_id"),
        "project_id",
        "state.status",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        (F.coalesce("next.position", "total") - F.col("position")).alias("updates"),
    )


def project_status_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each project's status history as SCD Type 2 validity periods based on event time."""
    periods = build_status_periods(Dataset(spark, source).raw("project_updates"))
    return materialize_table(periods, output, "project_status_history")
