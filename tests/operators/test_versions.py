from pyspark.sql import functions as F

from civiclean.operators.versions import compare_versions
from civiclean.workspace import materialize
from tests.support import assert_same_rows, recorded_shuffles


def test_input_is_shuffled_without_aggregating_whole_splits(spark, as_if_large):
    old_df = materialize(
        spark.range(20_000, numPartitions=1).selectExpr("id", "'before' AS label")
    )
    new_df = old_df.withColumn(
        "label", F.when(F.col("id") == 7, "after").otherwise(F.col("label"))
    )
    with recorded_shuffles() as shuffles:
        changes_df = compare_versions(old_df, new_df, F.col("id"))
    assert_same_rows(changes_df, [(7, "changed", 1, 1, "label")])
    input_shuffles = [
        shuffle for shuffle in shuffles if "ShuffleQueryStage" not in shuffle.plan
    ]
    assert (
        sum(shuffle.rows for shuffle in input_shuffles if "Aggregate" in shuffle.plan)
        < 100
    )
    assert 40_000 <= sum(shuffle.rows for shuffle in input_shuffles) < 40_100


def test_detects_one_extra_duplicate_as_change(spark):
    old_df = spark.range(5000).selectExpr("nullif(id % 2, 0) AS id", "'same' AS label")
    new_df = spark.range(5001).selectExpr("nullif(id % 2, 0) AS id", "'same' AS label")
    assert_same_rows(
        compare_versions(old_df, new_df, F.col("id")),
        [(None, "changed", 2500, 2501, "")],
    )
