import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civiclean.operators import ordered
from civiclean.operators.frames import create_literal_df
from tests.support import assert_same_rows


@pytest.fixture(params=["one slice", "many slices"])
def rows(request, spark):
    """A skewed DataFrame with one dominant group, a null group key, and tied and null values."""
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None, None, "a", "b", "z"]
    data = [
        (rng.choice(groups), step, rng.choice([None, *range(-5, 30)]))
        for step in range(600)
    ]
    return create_literal_df(
        spark, data, "group string, step int, value int"
    ).repartition(4, "step")


@pytest.mark.parametrize("group_by", [["group"], []])
def test_running_aggregates_match_window_functions(rows, group_by):
    actual = ordered.running(
        rows,
        group_by,
        [F.desc("step")],
        earlier=ordered.count_before(),
        total=ordered.sum_before("value"),
        highest=ordered.max_before("value"),
        lowest=ordered.min_before("value"),
        overall=ordered.group_sum("value"),
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = rows.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
        F.min("value").over(preceding_window),
        F.sum("value").over(group_window),
    )
    assert_same_rows(actual, expected)


def test_ties_share_rank_and_nulls_are_unranked(rows):
    rank = F.rank().over(Window.partitionBy("group").orderBy(F.desc("value")))
    expected = rows.withColumn("rank", F.when(F.isnotnull("value"), rank))
    assert_same_rows(
        ordered.rank_descending(rows, ["group"], "value", "rank"), expected
    )


def test_exact_quantiles_use_nearest_rank(rows):
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    groups = rows.groupBy("group").agg(F.sort_array(F.collect_list("value"))).collect()
    expected = [
        (name, *[values[math.ceil(q * len(values)) - 1] for q in quantiles.values()])
        for name, values in groups
    ]
    assert_same_rows(
        ordered.exact_quantiles(rows, ["group"], "value", **quantiles), expected
    )


def test_exact_duplicates_are_distributed_across_slices(spark, as_if_large):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        (F.col("id") < 0).alias("same")
    )
    numbered_df = ordered.running(
        duplicates_df, ["same"], ["same"], position=ordered.count_before()
    )
    slice_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) <= 2000
    assert sorted(row.position for row in numbered_df.collect()) == list(range(8000))
