"""Aggregation over high-cardinality keys, where most groups contain a single row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
# Hash buckets for skew detection. A bucket above twice the mean row count plus the margin holds a hot key.
NUM_BUCKETS = 4096
COLLISION_MARGIN = 32


def sum_by(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum ``value_cols``. The input is scanned up to three times.

    A plain aggregation holds all groups of an input split in memory, which gains nothing when few rows share a key.
    Here the rows are first repartitioned by key, up to about ``ROWS_PER_TASK`` per task, so a larger table gets
    more tasks rather than larger ones. Only buckets with hot keys are pre-aggregated before the shuffle, to avoid skew.
    """
    df = df.select(*keys, *value_cols)
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if skewed_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * total_rows / NUM_BUCKETS + COLLISION_MARGIN
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        df = (
            df.filter(is_skewed)
            .groupBy(*keys)
            .agg(*sum_exprs)
            .unionByName(df.filter(~is_skewed))
        )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys).agg(*sum_exprs)
