"""Cleaning rules for the deprivation scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from civiclean.functions.flags import flag_rank_range, flag_score_range
from civiclean.functions.numbers import to_int
from civiclean.operators.frames import insert_after, with_raw_struct
from civiclean.plans.cleaning.readings import as_decimal, parse_columns
from civiclean.sources.schemas import DEPRIVATION_COLUMNS, SUBSCORES

DEPRIVATION_PARSERS = {
    "reference_year": to_int,
    "overall_imd_rank": to_int,
    **dict.fromkeys(["overall_imd_score", *SUBSCORES], as_decimal(DecimalType(5, 2))),
    "income_deprivation": as_decimal(DecimalType(10, 2)),
}


def parse_deprivation(raw_df: DataFrame) -> DataFrame:
    """Parse the deprivation columns, preserving the original strings in the ``raw`` struct."""
    return with_raw_struct(raw_df).withColumns(
        parse_columns(DEPRIVATION_COLUMNS, DEPRIVATION_PARSERS)
    )


def build_clean_deprivation(raw_df: DataFrame) -> DataFrame:
    """Parse the scores and add quality flags for the overall score and rank. Out-of-range values are kept."""
    score_flag = flag_score_range("overall_imd_score", "raw.overall_imd_score")
    rank_flag = flag_rank_range("overall_imd_rank", "raw.overall_imd_rank")
    return insert_after(
        parse_deprivation(raw_df),
        overall_imd_score=score_flag.alias("imd_score_quality_flag"),
        overall_imd_rank=rank_flag.alias("imd_rank_quality_flag"),
    ).drop("raw")
