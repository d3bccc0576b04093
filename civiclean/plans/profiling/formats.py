"""Profile the raw formats of numbers, dates and regions, and how cleaning parses each one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from civiclean.functions import dates, numbers, text
from civiclean.functions.columns import sum_columns, all_not_null
from civiclean.operators.frames import unpivot_cases, union_with_label, union_all
from civiclean.plans.cleaning.projects import PROJECT_DATES, PROJECT_PARSERS
from civiclean.plans.cleaning.readings import ColumnParser
from civiclean.plans.cleaning.roads import ROAD_PARSERS
from civiclean.plans.cleaning.spending import (
    FINANCE_COLUMNS,
    SPENDING_PARSERS,
    recover_spending_measures,
)
from civiclean.plans.dataset import Dataset
from civiclean.sources.schemas import COUNCIL_TABLES

NUMBER_COLUMNS = {
    "local_authorities": ("population_2021",),
    "infrastructure_spending": ("budget_gbp", "variance_gbp"),
    "projects_register": ("pct_complete",),
}
DATE_COLUMNS = {"road_conditions": ("survey_date",), "projects_register": PROJECT_DATES}

TABLE_PARSERS = {
    "infrastructure_spending": SPENDING_PARSERS,
    "road_conditions": ROAD_PARSERS,
    "projects_register": PROJECT_PARSERS,
}

# Formatting characters that can be stripped without changing a number's value.
NUMBER_FORMAT_CHARS = "£,%"


def _count_raw_values(
    dataset: Dataset, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the occurrences of each distinct non-null raw value, so that each is parsed only once."""
    value_dfs = [
        dataset.raw(table).select(F.explode(F.array(*names)).alias("raw_text"))
        for table, names in columns.items()
    ]
    return (
        union_all(value_dfs)
        .dropna()
        .groupBy("raw_text")
        .agg(F.count("*").alias("cells"))
    )


def parse_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Parse each distinct raw value in four numeric columns as integer, grouped integer, decimal and currency."""
    return _count_raw_values(Dataset(spark, source), NUMBER_COLUMNS).withColumns(
        {
            "as_integer": numbers.to_int("raw_text"),
            "as_grouped_integer": numbers.parse_grouped_int("raw_text"),
            "as_decimal": numbers.to_decimal("raw_text", DecimalType(10, 1)),
            "as_money": numbers.parse_currency("raw_text"),
        }
    )


def parse_mixed_date(spark: SparkSession, source: str) -> DataFrame:
    """Parse each distinct raw value in the date columns and report the date style that matched."""
    return _count_raw_values(Dataset(spark, source), DATE_COLUMNS).withColumns(
        {
            "parsed_date": dates.parse_mixed_date("raw_text"),
            "style": dates.date_style("raw_text"),
        }
    )


def canonicalize_region(spark: SparkSession, source: str) -> DataFrame:
    """Map each raw region name to its canonical form and flag whether it is recognised."""
    tables = Dataset(spark, source).raw_tables(COUNCIL_TABLES)
    region_dfs = {
        table: raw_df.select(F.col("region_name").alias("raw_name"))
        for table, raw_df in tables.items()
    }
    return (
        union_with_label(region_dfs, "table_name")
        .groupBy("table_name", "raw_name")
        .agg(
            text.canonicalize_region("raw_name").alias("region_name"),
            F.isnotnull(text.lookup_canonical_label("raw_name", text.REGIONS)).alias(
                "known"
            ),
            F.count("*").alias("row_count"),
        )
    )


def canonicalize_status(spark: SparkSession, source: str) -> DataFrame:
    """Map each raw project status to its canonical form. Status checks do not apply to unknown statuses."""
    statuses_df = (
        Dataset(spark, source)
        .raw("projects_register")
        .select(F.col("status").alias("raw_status"))
    )
    return statuses_df.groupBy("raw_status").agg(
        text.canonicalize_status("raw_status").alias("status"),
        F.isnotnull(text.lookup_canonical_label("raw_status", text.STATUSES)).alias(
            "known"
        ),
        F.count("*").alias("row_count"),
    )


def profile_value_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Count the format patterns of the project register's ids, dates and numbers, with an example of each.

    A shape replaces each run of letters with A and each run of digits with 9, so £1,250.50 becomes £9,9.9.
    """
    return (
        Dataset(spark, source)
        .raw("projects_register")
        .unpivot(
            [], ["project_id", "council_id", *PROJECT_PARSERS], "column_name", "value"
        )
        .dropna()
        .groupBy("column_name", text.value_shape("value").alias("shape"))
        .agg(F.count("*").alias("cells"), F.min("value").alias("example"))
    )


def _count_cast_losses(
    raw_df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    totals = []
    for name, parser in parsers.items():
        parse_failed = F.isnotnull(name) & F.isnull(parser(name))
        parses_when_stripped = F.isnotnull(
            parser(numbers.remove_chars(name, NUMBER_FORMAT_CHARS))
        )
        is_recoverable = (
            F.lit(False)
            if parser is dates.parse_mixed_date
            else parse_failed & parses_when_stripped
        )
        counts = F.count(name), F.count_if(parse_failed), F.count_if(is_recoverable)
        totals.append(F.struct(F.lit(name), *counts))
    totals_df = raw_df.agg(F.array(*totals).alias("totals"))
    return totals_df.select(
        F.inline("totals").alias("column_name", "filled", "lost", "recoverable")
    )


def cast_loss_report(spark: SparkSession, source: str) -> DataFrame:
    """Count parse failures per column, and how many are caused only by a £, comma or %."""
    dataset = Dataset(spark, source)
    return union_with_label(
        {
            table: _count_cast_losses(dataset.raw(table), TABLE_PARSERS[table])
            for table in TABLE_PARSERS
        },
        "table_name",
    )


def unreadable_values(spark: SparkSession, source: str) -> DataFrame:
    """List the raw values in each column that parse to null, to identify candidates for new parsing rules."""
    dataset = Dataset(spark, source)
    failures_by_table = {}
    for table, parsers in TABLE_PARSERS.items():
        failure_cases = {
            name: {"raw_text": F.when(F.isnull(parser(name)), F.col(name))}
            for name, parser in parsers.items()
        }
        failures_by_table[table] = dataset.raw(table).select(
            unpivot_cases("column_name", **failure_cases)
        )
    failures_df = union_with_label(failures_by_table, "table_name").dropna()
    return failures_df.groupBy("table_name", "column_name", "raw_text").agg(
        F.count("*").alias("cells")
    )


def null_recovery_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise recovery results for each null pattern of Budget, Actual, Variance and Percentage.

    A pattern has a letter for each successfully parsed measure: B--P is missing the actual and the variance.
    """
    pattern_chars = [
        F.when(F.isnotnull(name), letter).otherwise("-")
        for name, letter in zip(FINANCE_COLUMNS, "BAVP")
    ]
    non_null_count = sum_columns(
        F.isnotnull(name).cast("int") for name in FINANCE_COLUMNS
    )
    recorded_df = Dataset(spark, source).recorded_finances
    return (
        recover_spending_measures(
            recorded_df.withColumns(
                {"pattern": F.concat(*pattern_chars), "known_before": non_null_count}
            )
        )
        .groupBy("pattern")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(non_null_count - F.col("known_before")).alias("cells_filled"),
            F.count_if(all_not_null(*FINANCE_COLUMNS)).alias("rows_complete"),
        )
    )
