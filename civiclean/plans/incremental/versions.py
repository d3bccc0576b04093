"""Diff the clean tables before and after their change feeds are merged."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators.frames import union_with_label
from civiclean.operators.versions import compare_versions
from civiclean.plans.dataset import Dataset
from civiclean.plans.incremental.councils import upsert_councils
from civiclean.plans.incremental.projects import upsert_projects
from civiclean.plans.incremental.spending import merge_spending_corrections
from civiclean.session import run_concurrently
from civiclean.sources.tables import Namespace, Table


def diff_against_version(table: Table, version: int, id_column: str) -> DataFrame:
    """Diff a table's current version against an earlier one, matching rows on the trimmed id."""
    return compare_versions(table.read(version), table.read(), F.trim(id_column))


def compare_clean_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish councils, spending and projects before and after merging their feeds, and return the diff.

    Both versions remain readable under ``versions`` in the output. The diff has one row per added, removed
    or changed id, with its row count in each version and the columns that differ.
    """
    dataset = Dataset(spark, source)
    namespace = Namespace(spark, output)
    table_specs = {
        "councils": ("council_id", dataset.councils, upsert_councils),
        "spending": ("spend_id", dataset.spending, merge_spending_corrections),
        "projects": ("project_id", dataset.staged_projects, upsert_projects),
    }

    def publish_and_compare(
        name: str,
        id_column: str,
        baseline: DataFrame,
        merge_job: Callable[..., DataFrame],
    ) -> DataFrame:
        table = namespace.table(f"versions/{name}")
        table.write(baseline)
        baseline_version = table.version()
        table.write(merge_job(spark, source, namespace.location))
        return diff_against_version(table, baseline_version, id_column)

    diffs = run_concurrently(
        spark,
        [
            partial(publish_and_compare, name, *spec)
            for name, spec in table_specs.items()
        ],
    )
    return union_with_label(dict(zip(table_specs, diffs)), "table_name")
