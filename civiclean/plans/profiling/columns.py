"""Column profiling, type inference and quality rule suggestions for the raw tables."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import true_condition_names
from civiclean.functions.dates import parse_mixed_date
from civiclean.functions.numbers import MONEY, parse_currency, parse_grouped_int, to_int
from civiclean.functions.text import (
    STATUSES,
    canonicalize_status,
    trim_text,
    trim_whitespace,
)
from civiclean.operators.frames import preview, union_with_label
from civiclean.operators.profiling import UnpivotedCells, infer_types, profile_columns
from civiclean.operators.rule_mining import MIN_ROWS, suggest_rules
from civiclean.plans.cleaning.councils import parse_councils
from civiclean.plans.cleaning.readings import as_decimal
from civiclean.plans.dataset import Dataset
from civiclean.session import run_concurrently
from civiclean.sources.schemas import SCHEMAS
from civiclean.workspace import materialize

# Ordered from the narrowest type to the widest.
CANDIDATE_TYPES = {
    "integer": to_int,
    "grouped_integer": parse_grouped_int,
    "decimal": as_decimal(MONEY),
    "money": parse_currency,
    "date": parse_mixed_date,
}
MIN_PARSE_RATE = Fraction(95, 100)


def preview_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Return ten rows of each raw table as JSON, exactly as stored."""
    return union_with_label(
        {name: preview(df) for name, df in Dataset(spark, source).raw_tables().items()},
        "table_name",
    )


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in each raw column, and find its most frequent value."""
    return profile_columns(Dataset(spark, source).raw_tables())


def profile_raw_files(spark: SparkSession, source: str) -> DataFrame:
    """Report the row count and all-null columns for each file of every raw table and feed.

    A table's columns are validated only on its first file. A column renamed or omitted in a later file reads as
    null and appears in that file's ``empty_columns``. Empty files are not listed.
    """

    def profile_files(df: DataFrame) -> DataFrame:
        empty_columns = true_condition_names(
            {name: F.count(name) == 0 for name in df.columns}
        )
        by_file = df.groupBy(F.col("_metadata.file_path").alias("file_path"))
        return by_file.agg(
            F.count("*").alias("row_count"), empty_columns.alias("empty_columns")
        )

    tables = Dataset(spark, source).raw_tables(SCHEMAS)
    return union_with_label(
        {name: profile_files(df) for name, df in tables.items()}, "table_name"
    )


def profile_hidden_whitespace(spark: SparkSession, source: str) -> DataFrame:
    """Count values per raw column with leading or trailing tabs or non-breaking spaces, which ``trim`` misses."""
    cells = UnpivotedCells(Dataset(spark, source).raw_tables())
    padded_values = cells.values.filter(trim_whitespace("value") != trim_text("value"))
    return cells.summarise(
        padded_values, cells=F.count("*"), example=F.min("value")
    ).filter("cells > 0")


def infer_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the narrowest type that parses at least 95% of the values in each raw column."""
    return infer_types(
        Dataset(spark, source).raw_tables(), CANDIDATE_TYPES, MIN_PARSE_RATE
    )


def suggest_quality_rules(
    spark: SparkSession, source: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Suggest not-null, range, allowed-value, key, dependency and per-status rules that nearly all rows satisfy.

    Rules are defined on the typed columns and reported with the exact number of rows that currently violate them.
    ``applies_to`` is the SQL predicate selecting the rows a rule covers, or ``true`` if it covers all rows.
    A rule must apply to at least ``min_rows`` rows.
    """
    dataset = Dataset(spark, source)
    typed_tables = {
        "raw_region": dataset.regions,
        "local_authorities": parse_councils(dataset.raw("local_authorities")),
        "infrastructure_spending": dataset.recorded_finances,
        "road_conditions": dataset.roads,
        "deprivation_score": dataset.deprivation,
        "projects_register": dataset.staged_projects.withColumn(
            "status", canonicalize_status("status")
        ),
    }

    def mine_rules(df: DataFrame) -> DataFrame:
        values = materialize(
            df.drop(*[name for name in df.columns if name.endswith("_flag")])
        )
        segments = [
            f"status = '{status}'" for status in STATUSES if "status" in df.columns
        ]
        return suggest_rules(values, segments, min_rows)

    suggestions = run_concurrently(
        spark, [partial(mine_rules, df) for df in typed_tables.values()]
    )
    return union_with_label(dict(zip(typed_tables, suggestions)), "table_name")
