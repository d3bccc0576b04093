"""Single-pass approximate aggregations using mergeable sketches. Tasks shuffle only fixed-size summaries."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.functions.numbers import from_minor_units, to_minor_units
from civiclean.operators.frames import union_all
from civiclean.operators.profiling import UnpivotedCells

# A theta sketch keeps the 2 ** 14 smallest hashes. It is exact below that cardinality, with 0.8% standard error above.
THETA_BITS = 14
# A KLL sketch of this size has a rank error below 0.05%.
QUANTILE_SKETCH_SIZE = 8192
# Tracking this many items bounds each count's error to 0.1% of the total count.
MAX_TRACKED_ITEMS = 3000
# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_PARTITIONS = 256


def _distinct_sketch_agg(column: str) -> Column:
    """Aggregate non-null values into a theta sketch, hashing them first because sketches skip empty strings."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), THETA_BITS
    )


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Duplicates never affect the estimate."""
    cells = UnpivotedCells(tables)
    estimate = F.theta_sketch_estimate(_distinct_sketch_agg("value"))
    return cells.summarise(
        cells.values, filled=F.count("value"), distinct_estimate=estimate
    )


def estimate_key_overlaps(tables: Mapping[str, DataFrame], key: Column) -> DataFrame:
    """Estimate the distinct key counts and intersection size for each pair of tables."""
    keys = union_all(df.select(key.alias(table)) for table, df in tables.items())
    merge_groups = keys.withColumn(
        "_merger", F.spark_partition_id() % MERGE_PARTITIONS
    ).groupBy("_merger")
    partial_sketches = merge_groups.agg(
        *[_distinct_sketch_agg(table).alias(table) for table in tables]
    )
    sketches = partial_sketches.agg(
        *[F.theta_union_agg(table, THETA_BITS).alias(table) for table in tables]
    )

    def estimate_overlap(table_a: str, table_b: str) -> Column:
        key_counts = F.theta_sketch_estimate(table_a), F.theta_sketch_estimate(table_b)
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(table_a, table_b)
        )
        return F.struct(
            F.lit(table_a).alias("table_a"),
            F.lit(table_b).alias("table_b"),
            key_counts[0].alias("keys_a"),
            key_counts[1].alias("keys_b"),
            F.least(intersection_size, *key_counts).alias("shared_keys"),
        )

    return sketches.select(
        F.inline(
            F.array(
                *[estimate_overlap(*pair) for pair in combinations(sorted(tables), 2)]
            )
        )
    )


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find the heavy hitters in each string column.

    Includes every value with at least ``min_share`` of the column's non-null rows, and none below half that share.
    """
    # The midpoint of min_share and min_share / 2 allows for sketch error in either direction.
    cutoff = 0.75 * min_share
    k = math.ceil(1 / cutoff)
    max_tracked = max(MAX_TRACKED_ITEMS, 20 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(k), F.lit(max_tracked)
    )
    return (
        df.unpivot([], df.columns, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(F.count("*").alias("filled"), top_k.alias("top"))
        .select(
            "column_name", "filled", F.inline("top").alias("raw_text", "count_estimate")
        )
        .filter(F.col("count_estimate") >= F.col("filled") * cutoff)
        .select("column_name", "raw_text", "filled", "count_estimate")
    )


def estimate_decimal_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of a decimal column per group. Each result is a value that occurs in the group.

    The sketch stores integer minor units, such as pence, because doubles lose precision beyond 15 digits.
    """
    decimal_type = df.schema[value_col].dataType
    sketch = F.kll_sketch_agg_bigint(
        to_minor_units(value_col, decimal_type), QUANTILE_SKETCH_SIZE
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), quantiles))
    return (
        df.groupBy(*group_by)
        .agg(F.count(value_col).alias("row_count"), sketch.alias("sketch"))
        .filter("row_count > 0")
        .select(*group_by, "row_count", by_percentile.alias("percentile", "units"))
        .select(
            *group_by,
            "percentile",
            "row_count",
            from_minor_units("units", decimal_type).alias(value_col),
        )
    )
