"""Detect councils that use month-first dates and reparse their ambiguous dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import first_match
from civiclean.functions.dates import parse_mixed_date
from civiclean.operators.frames import unpivot_cases, union_with_label
from civiclean.operators.joins import semi_join
from civiclean.plans.cleaning.councils import COUNCIL_KEY
from civiclean.plans.dataset import Dataset
from civiclean.plans.profiling.formats import DATE_COLUMNS
from civiclean.sources.schemas import RAW_KEYS


def _unpivot_dates(dataset: Dataset) -> DataFrame:
    """Return one row per non-null raw date that has a council id, with its source table, column and row key."""
    date_dfs = {
        table: dataset.raw(table).select(
            F.trim(RAW_KEYS[table]).alias("row_key"),
            F.trim("council_id").alias("council_id"),
            unpivot_cases(
                "column_name", **{name: {"raw_text": name} for name in names}
            ),
        )
        for table, names in DATE_COLUMNS.items()
    }
    return union_with_label(date_dfs, "table_name").dropna(
        subset=["council_id", "raw_text"]
    )


def _parse_both_date_orders(dates_df: DataFrame) -> DataFrame:
    return dates_df.withColumns(
        {
            "parsed_date": parse_mixed_date("raw_text", ["day_first"]),
            "repaired_date": parse_mixed_date("raw_text", ["month_first"]),
        }
    )


def _infer_date_orders(dates_df: DataFrame) -> DataFrame:
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    order_rules = [
        (day_first > month_first, "day_first"),
        (month_first > day_first, "month_first"),
    ]
    return (
        _parse_both_date_orders(dates_df)
        .groupBy("council_id")
        .agg(
            F.count_if(F.isnotnull("parsed_date") & F.isnull("repaired_date")).alias(
                "day_first"
            ),
            F.count_if(F.isnull("parsed_date") & F.isnotnull("repaired_date")).alias(
                "month_first"
            ),
            F.count_if(F.col("parsed_date") != F.col("repaired_date")).alias(
                "ambiguous"
            ),
        )
        .filter("day_first + month_first + ambiguous > 0")
        .withColumn("verdict", first_match(order_rules, "undecided"))
    )


def date_order_by_council(spark: SparkSession, source: str) -> DataFrame:
    """Infer each council's date order (day-first or month-first) from its unambiguous dates.

    ``day_first`` and ``month_first`` count the values that parse only in that order. ``ambiguous`` counts those
    that parse to a different date in each order, which cleaning always treats as day-first.
    """
    return _infer_date_orders(_unpivot_dates(Dataset(spark, source)))


def repair_swapped_dates(spark: SparkSession, source: str) -> DataFrame:
    """List the dates that cleaning parses as day-first although their council uses month-first order."""
    dates_df = _unpivot_dates(Dataset(spark, source))
    month_first_df = semi_join(
        dates_df,
        _infer_date_orders(dates_df).filter("verdict = 'month_first'"),
        COUNCIL_KEY,
    )
    return (
        _parse_both_date_orders(month_first_df)
        .filter("parsed_date <> repaired_date")
        .select(
            "table_name",
            "column_name",
            "row_key",
            "council_id",
            "raw_text",
            "parsed_date",
            "repaired_date",
        )
    )
