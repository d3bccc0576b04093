"""Jobs that publish the clean tables.

``output`` is the clean namespace and ``mode`` is one of ``error``, ``overwrite`` or ``resume``. Raw tables are
never modified, and invalid values or failed checks do not fail a job. Pass a ``schema`` such as ``clean`` to
register the tables in the catalog so they can be queried in SQL, e.g. as ``clean.infrastructure_spending``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import sum_columns
from civiclean.operators.frames import union_with_label
from civiclean.plans.cleaning.projects import staged_projects
from civiclean.plans.cleaning.run import (
    CHECKS,
    CLEAN_TABLES,
    SQL_NAMES,
    CleaningRun,
    find_raw_duplicate_keys,
)
from civiclean.sources.raw import read_raw
from civiclean.sources.tables import Namespace


def _publish(
    spark: SparkSession,
    source: str,
    output: str | None,
    mode: str,
    schema: str | None,
    table: str,
) -> DataFrame:
    run = CleaningRun(source, Namespace(spark, output), mode)
    run.publish([table], schema)
    return run.result(table).read()


def clean_region(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Publish the regions table with length-limited strings and parsed counts."""
    return _publish(spark, source, output, mode, schema, "clean_region")


def clean_local_authorities(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Report duplicate ids and whitespace-padded names, then publish exactly one parsed row per council."""
    return _publish(spark, source, output, mode, schema, "clean_local_authorities")


def clean_spending(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Publish the spending returns with missing amounts, utilisation and per-capita spend imputed."""
    return _publish(spark, source, output, mode, schema, "clean_spending")


def clean_road_conditions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Publish the road records with dates parsed, invalid condition shares flagged and missing scores imputed."""
    return _publish(spark, source, output, mode, schema, "clean_road_conditions")


def clean_deprivation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Publish the deprivation scores with missing or out-of-range overall scores and ranks flagged."""
    return _publish(spark, source, output, mode, schema, "clean_deprivation")


def clean_projects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Stage and validate the project register, then publish it with quality flags and derived end dates."""
    return _publish(spark, source, output, mode, schema, "clean_projects")


def stage_projects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the parsed, reconciled register that the project checks run on, for ad hoc analysis."""
    raw_df = read_raw(spark, source, "projects_register")
    return Namespace(spark, output).write_all(
        duplicate_keys_projects_register=find_raw_duplicate_keys(
            raw_df, "projects_register"
        ),
        staged_projects=staged_projects(raw_df),
    )["staged_projects"]


def clean_all(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "error",
    schema: str | None = None,
) -> DataFrame:
    """Publish all six clean tables and thirteen check results, and return the stored row count of each."""
    run = CleaningRun(source, Namespace(spark, output), mode)
    run.publish(schema=schema)
    result_kinds = dict.fromkeys(CLEAN_TABLES, "table") | dict.fromkeys(CHECKS, "check")
    row_counts = {
        name: run.result(name)
        .read()
        .agg(F.lit(kind).alias("kind"), F.count("*").alias("row_count"))
        for name, kind in result_kinds.items()
    }
    return union_with_label(row_counts, "name")


def _count_rows_and_nulls(df: DataFrame, label: Column) -> DataFrame:
    null_cells = F.count("*") * len(df.columns) - sum_columns(map(F.count, df.columns))
    return df.agg(
        label, F.count("*").alias("row_count"), null_cells.alias("null_cells")
    )


def resume_clean_all(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted cleaning job and report whether each table was kept or written."""
    run = CleaningRun(source, Namespace(spark, output), "resume")
    run.publish()
    outcomes = {
        name: F.lit("written" if name in run.written else "kept").alias("outcome")
        for name in CLEAN_TABLES
    }
    return union_with_label(
        {
            name: _count_rows_and_nulls(run.result(name).read(), outcome)
            for name, outcome in outcomes.items()
        },
        "name",
    )


def named_table_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Return the column, row and null counts of each clean table, queried by its catalog name."""
    tables = {
        name: spark.sql(f"SELECT * FROM {schema}.{name}") for name in SQL_NAMES.values()
    }
    totals = {
        name: _count_rows_and_nulls(df, F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()
    }
    return union_with_label(totals, "table_name")


def publish_named_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mode: str = "resume",
    schema: str = "clean",
) -> DataFrame:
    """Register the six clean tables in a catalog schema and return their totals, queried through SQL.

    Missing tables are built first. Once registered, a catalog entry reflects its table's current rows after
    every overwrite and every streaming micro-batch.
    """
    CleaningRun(source, Namespace(spark, output), mode).publish(schema=schema)
    return named_table_totals(spark, schema)
