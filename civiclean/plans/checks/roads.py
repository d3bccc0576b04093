"""Consistency checks within and across a council's road records. Cleaning leaves the flagged values unchanged."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import all_not_null
from civiclean.functions.flags import GOOD_SURVEY, flag_parts_sum
from civiclean.functions.numbers import absolute_difference, fit
from civiclean.functions.recovery import weighted_score
from civiclean.operators.frames import filter_rows
from civiclean.operators.joins import lookup_join
from civiclean.operators.ordered import exact_quantiles
from civiclean.plans.cleaning.roads import (
    CONDITION_SCORE_TYPE,
    CONDITION_WEIGHTS,
    parse_roads,
)
from civiclean.plans.dataset import RAW, Dataset
from civiclean.workspace import materialize

# Allows for scores rounded to two decimal places.
SCORE_TOLERANCE = Decimal("0.01")
# Road networks grow slowly, and a length reported in miles is off by a factor of 1.6.
LENGTH_FACTOR = Decimal("1.5")
# With only two conflicting lengths, either could be the outlier.
MIN_LENGTH_SAMPLES = 3


def check_condition_score(spark: SparkSession, source: str) -> DataFrame:
    """Find recorded condition scores that differ from the score implied by valid condition shares."""
    implied_score = F.when(
        flag_parts_sum(CONDITION_WEIGHTS) == GOOD_SURVEY,
        weighted_score(CONDITION_WEIGHTS),
    )
    return filter_rows(
        parse_roads(Dataset(spark, source).raw("road_conditions")),
        absolute_difference("recorded_score", "implied_score") > SCORE_TOLERANCE,
        "record_id",
        "council_id",
        fit(F.col("avg_condition_score"), CONDITION_SCORE_TYPE).alias("recorded_score"),
        fit(implied_score, CONDITION_SCORE_TYPE).alias("implied_score"),
    )


def check_survey_year(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Find road records whose survey year doesn't match their survey date. This also detects placeholder dates."""
    surveys = Dataset(spark, source, layer).roads.select(
        "record_id", "council_id", "survey_year", "survey_date"
    )
    return surveys.filter(F.year("survey_date") != F.col("survey_year"))


def check_road_lengths(spark: SparkSession, source: str, layer: str = RAW) -> DataFrame:
    """Find road lengths that differ by more than a factor of 1.5 from the median for their council and road type.

    These outliers have the wrong unit, council or road type, and distort length-weighted scores. Only positive
    lengths are considered, and only in groups with at least three. The lower median is used.
    """
    group_cols = ["council_id", "road_type"]
    length_col = "total_road_length_km"
    is_valid = all_not_null(*group_cols) & (F.col(length_col) > 0)
    records = materialize(
        filter_rows(
            Dataset(spark, source, layer).roads,
            is_valid,
            "record_id",
            *group_cols,
            length_col,
        )
    )
    eligible_groups = (
        records.groupBy(*group_cols)
        .count()
        .filter(F.col("count") >= MIN_LENGTH_SAMPLES)
    )
    medians = exact_quantiles(
        records, group_cols, length_col, usual_length_km=Fraction(1, 2)
    ).join(eligible_groups, group_cols, "left_semi")
    lengths = length_col, "usual_length_km"
    return lookup_join(records, medians, group_cols, "inner").filter(
        F.greatest(*lengths) > F.least(*lengths) * LENGTH_FACTOR
    )
