"""Cleaning rules for the councils table, the only table where cleaning drops rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DecimalType

from civiclean.functions.columns import ColumnOrName, as_column
from civiclean.functions.numbers import parse_grouped_int, to_int
from civiclean.functions.text import override_values
from civiclean.operators.checks import check_whitespace
from civiclean.operators.duplicates import (
    dedup_keep_best,
    preference_sort_key,
    rank_duplicates,
)
from civiclean.operators.frames import project_columns
from civiclean.plans.cleaning.readings import as_decimal, parse_columns
from civiclean.sources.schemas import COUNCIL_COLUMNS

COUNCIL_KEY = ["council_id"]

# Maps known incorrect council names to their canonical spelling.
NAME_OVERRIDES = {"LEICESTER CITY COUNCIL": "Leicester City Council"}

COUNCIL_PARSERS = {
    "council_name": partial(override_values, overrides=NAME_OVERRIDES),
    "population_2021": parse_grouped_int,
    "area_sq_km": as_decimal(DecimalType(10, 1)),
    "deprivation_band": as_column,
    "imd_rank": to_int,
    "year_established": to_int,
}

_RANKING_COLUMNS = ("year_established", "population_2021")
_TIE_BREAKERS = [
    name for name in COUNCIL_COLUMNS if name not in (*COUNCIL_KEY, *_RANKING_COLUMNS)
]


def council_dedup_order(
    columns: Mapping[str, ColumnOrName] | None = None, *fallback_keys: str
) -> Column:
    """Build the deduplication sort key, preferring the latest year established, then the largest population.

    ``columns`` maps column names to their cleaned expressions and defaults to the row's own columns.
    """
    columns = columns or {name: name for name in COUNCIL_COLUMNS}
    return preference_sort_key(
        map(columns.get, _RANKING_COLUMNS),
        [*map(columns.get, _TIE_BREAKERS), *fallback_keys],
    )


def parse_councils(raw_df: DataFrame) -> DataFrame:
    """Parse and standardise all council rows without deduplicating."""
    return project_columns(raw_df, parse_columns(COUNCIL_COLUMNS, COUNCIL_PARSERS))


def build_clean_councils(raw_df: DataFrame, /, **aggregations: Column) -> DataFrame:
    """Deduplicate councils, keeping the top-ranked row for each. Nulls are not filled from the dropped rows."""
    return dedup_keep_best(
        parse_councils(raw_df), COUNCIL_KEY, council_dedup_order(), **aggregations
    )


def select_populations(councils: DataFrame) -> DataFrame:
    return councils.select("council_id", "population_2021")


def rank_council_duplicates(raw_df: DataFrame) -> DataFrame:
    """Rank the raw rows of duplicated councils. Rank 1 is the row that deduplication keeps."""
    parsed_columns = parse_columns(COUNCIL_COLUMNS, COUNCIL_PARSERS)
    keyed_df = raw_df.withColumn("key", parsed_columns["council_id"])
    return rank_duplicates(
        keyed_df, ["key"], council_dedup_order(parsed_columns, *COUNCIL_COLUMNS)
    ).drop("key")


def find_padded_names(raw_df: DataFrame) -> DataFrame:
    return check_whitespace(raw_df, "council_id", "council_name")
