"""Cleaning rules for the road condition records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from civiclean.functions.dates import parse_mixed_date
from civiclean.functions.flags import flag_parts_sum
from civiclean.functions.numbers import MONEY, to_int
from civiclean.functions.recovery import impute_weighted_score
from civiclean.operators.frames import insert_after
from civiclean.plans.cleaning.readings import as_decimal, parse_columns
from civiclean.sources.schemas import ROAD_COLUMNS

# Weight of each road condition category in the condition score.
CONDITION_WEIGHTS = {
    "pct_good_condition": Decimal("1"),
    "pct_satisfactory": Decimal("0.6"),
    "pct_poor": Decimal("0.25"),
    "pct_very_poor": Decimal("0"),
}
CONDITION_SHARE_TYPE = DecimalType(10, 2)
CONDITION_SCORE_TYPE = DecimalType(17, 3)

ROAD_PARSERS = {
    "survey_year": to_int,
    "total_road_length_km": as_decimal(DecimalType(10, 2)),
    **dict.fromkeys(CONDITION_WEIGHTS, as_decimal(CONDITION_SHARE_TYPE)),
    "avg_condition_score": as_decimal(DecimalType(21, 8)),
    "maintenance_backlog_gbp": as_decimal(MONEY),
    "survey_date": parse_mixed_date,
}


def parse_roads(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(parse_columns(ROAD_COLUMNS, ROAD_PARSERS))


def score_roads(parsed_df: DataFrame) -> DataFrame:
    """Impute missing scores from the condition shares and flag rows whose shares do not sum to 100."""
    score = impute_weighted_score(
        "avg_condition_score", CONDITION_WEIGHTS, CONDITION_SCORE_TYPE
    )
    quality_flag = flag_parts_sum(CONDITION_WEIGHTS).alias("survey_quality_flag")
    return insert_after(
        parsed_df.withColumn("avg_condition_score", score), pct_very_poor=quality_flag
    )


def build_clean_roads(raw_df: DataFrame) -> DataFrame:
    return score_roads(parse_roads(raw_df))
