import pytest
from pyspark.sql import functions as F

from civiclean.operators import grouping
from civiclean.workspace import materialize
from tests.support import assert_same_rows, recorded_shuffles


@pytest.mark.parametrize("size", [4000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)
    sums_df = grouping.sum_by(
        spark.range(size, numPartitions=1).withColumn("amount", F.lit(1)),
        ["id"],
        ["amount"],
    )
    partition_sizes = [
        count for _, count in sums_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 1200


def test_large_group_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "IF(id < 1000, id, NULL) AS key", "2 AS amount"
    )
    with recorded_shuffles() as shuffles:
        sums_df = materialize(grouping.sum_by(df, ["key"], ["amount"]))
    assert_same_rows(sums_df, [(None, 58_000), *[(key, 2) for key in range(1000)]])
    assert max(shuffle.rows for shuffle in shuffles) == 1001


def test_empty_input_returns_no_groups(spark):
    assert grouping.sum_by(
        spark.range(0).withColumn("amount", F.lit(1)), ["id"], ["amount"]
    ).isEmpty()
