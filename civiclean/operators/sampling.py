"""Deterministic random sampling that depends only on row values and a seed, not on order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclean.functions.columns import ColumnOrName
from civiclean.operators.joins import lookup_join
from civiclean.operators.ordered import count_before, running
from civiclean.workspace import materialize


def uniform_hash(*cols: ColumnOrName) -> Column:
    """Hash the columns to a number in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def sample_per_stratum(
    df: DataFrame, stratum: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, or all rows if the stratum is smaller.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected. Exact duplicates
    share a hash but need independent times, so they are counted and only their first ``size`` order statistics
    are generated: with n duplicates remaining, the next interarrival time is exponential with rate n.
    """
    value_cols = [name for name in df.columns if name != stratum]
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Hashing skips nulls, so include null indicators to distinguish rows that differ only in null positions.
    fingerprint = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))

    def append_arrival_time(acc: Column, copy_no: Column) -> Column:
        interarrival_time = -F.log(uniform_hash("_fingerprint", copy_no)) / (
            F.col("_copies") - copy_no + 1
        )
        return F.array_append(
            acc, F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + interarrival_time
        )

    copy_numbers = F.sequence(F.lit(1), F.least("_copies", F.lit(size)))
    arrival_times = F.aggregate(
        copy_numbers, F.array().cast("array<double>"), append_arrival_time
    )
    # The global top-k is a subset of the per-partition top-k rows, so prefilter to avoid ranking a whole stratum.
    partition_window = Window.partitionBy("_task", stratum).orderBy(
        "_arrival", *value_cols
    )
    candidates = materialize(
        row_counts.withColumns(
            {"_fingerprint": fingerprint, "_task": F.spark_partition_id()}
        )
        .withColumn("_arrival", F.explode(arrival_times))
        .withColumn("_place", F.row_number().over(partition_window))
        .filter(F.col("_place") <= size)
    )
    ranked = running(
        candidates, [stratum], ["_arrival", *value_cols], _ahead=count_before()
    )
    sampled = ranked.filter(F.col("_ahead") < size).withColumn(
        "sample_no", (F.col("_ahead") + 1).cast("int")
    )
    stratum_sizes = row_counts.groupBy(stratum).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    sampled_with_sizes = lookup_join(
        sampled, stratum_sizes, [stratum], nulls_match=True
    )
    return sampled_with_sizes.select(stratum, "sample_no", "stratum_rows", *value_cols)
