"""Fill missing road condition shares using the constraint that they sum to 100."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.functions.columns import sum_columns, first_match
from civiclean.functions.numbers import fit
from civiclean.functions.recovery import fill_missing
from civiclean.operators.frames import derive_in_stages
from civiclean.plans.cleaning.roads import (
    CONDITION_SHARE_TYPE,
    CONDITION_WEIGHTS,
    score_roads,
    parse_roads,
)
from civiclean.plans.dataset import Dataset
from civiclean.sources.tables import materialize_table


def fill_missing_share(parsed_df: DataFrame) -> DataFrame:
    """Fill a record's only missing share with 100 minus the others, and name the column in ``recovered_share``.

    The share stays null if any of the others is negative or their sum exceeds 100.
    """
    share_columns = list(CONDITION_WEIGHTS)
    null_count = sum_columns(F.isnull(name).cast("int") for name in share_columns)
    remainder = 100 - sum_columns(map(F.zeroifnull, share_columns))
    is_recoverable = (null_count == 1) & (F.least(remainder, *share_columns) >= 0)
    recovered_column = first_match(
        [(F.isnull(name) & F.isnotnull("remainder"), name) for name in share_columns]
    )
    return derive_in_stages(
        parsed_df,
        {"remainder": fit(F.when(is_recoverable, remainder), CONDITION_SHARE_TYPE)},
        {
            "recovered_share": recovered_column,
            **{name: fill_missing(name, F.col("remainder")) for name in share_columns},
        },
    ).drop("remainder")


def repair_road_shares(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the clean road records, deriving a single missing condition share from the other three.

    The quality flag and any missing score are computed from the filled shares. These sum to 100 by construction, so
    the sum no longer validates the record; ``recovered_share`` distinguishes repaired from originally complete records.
    """
    filled_df = fill_missing_share(
        parse_roads(Dataset(spark, source).raw("road_conditions"))
    )
    return materialize_table(score_roads(filled_df), output, "repaired_road_conditions")
