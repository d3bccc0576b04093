"""Sigma clipping: iteratively remove each group's outliers until none remain.

Spark aggregates each group's values into a bounded number of blocks of adjacent values. One task per group
then iterates on these aggregates using exact integer arithmetic. It stops before convergence only if a bound
falls inside a block, in which case Spark re-aggregates the values within the bounds.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.functions.numbers import from_minor_units, to_minor_units
from civiclean.operators.frames import union_all
from civiclean.operators.joins import lookup_join
from civiclean.workspace import IterationCheckpointer, materialize

# Values are bucketed by their 14 most significant bits, which keeps every group under a million blocks.
BLOCK_BITS = 14


def _aggregate_blocks(counts: DataFrame, group: str) -> DataFrame:
    shift = f"greatest(length(bin(abs(units))) - {BLOCK_BITS}, 0)"
    weighted = F.col("count") * F.col("units").cast("decimal(18,0)")
    return counts.groupBy(
        group, "rounds", F.expr(f"shiftleft(shiftright(units, {shift}), {shift})")
    ).agg(
        F.min("units").alias("low"),
        F.max("units").alias("high"),
        F.sum("count").alias("count"),
        F.sum(weighted).alias("total"),
        F.sum(weighted * F.col("units")).alias("squares"),
    )


def _clip_blocks(blocks: DataFrame, group: str, sigmas: int) -> DataFrame:
    def clip_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("low")
        lows = pdf["low"].tolist()
        highs = pdf["high"].tolist()
        prefix_sums = [
            list(accumulate(map(int, pdf[name]), initial=0))
            for name in ("count", "total", "squares")
        ]
        low = lows[0]
        high = highs[-1]
        rounds = int(pdf["rounds"].iloc[0])
        start, end, converged = 0, len(pdf), False
        while not converged and low <= lows[start] and highs[end - 1] <= high:
            count, total, sum_squares = (
                sums[end] - sums[start] for sums in prefix_sums
            )
            # Keep x if |count * x - total| <= threshold: the sigma rule, scaled by count to stay in integers.
            threshold = isqrt(sigmas**2 * (count * sum_squares - total**2))
            low = max(lows[start], -((threshold - total) // count))
            high = min(highs[end - 1], (threshold + total) // count)
            converged = (low, high) == (lows[start], highs[end - 1])
            rounds += not converged
            start, end = bisect_left(highs, low), bisect_right(lows, high)
        return pd.DataFrame(
            [(pdf[group].iloc[0], rounds, converged, low, high, count, total / count)]
        )

    group_type = blocks.schema[group].dataType.simpleString()
    schema = f"{group} {group_type}, rounds int, settled boolean, low long, high long, kept long, mean double"
    return blocks.groupBy(group).applyInPandas(clip_group, schema)


def sigma_clip(df: DataFrame, group: str, value: str, sigmas: int = 3) -> DataFrame:
    """Clip a decimal column per group until all remaining values are within ``sigmas`` standard deviations of the mean.

    Returns the number of ``rounds`` that removed values, the ``kept`` and ``discarded`` counts, and the ``low``,
    ``high`` and ``mean`` of the retained values. Null groups and values are ignored.
    """
    decimal_type = df.schema[value].dataType
    counts = materialize(
        df.groupBy(group, to_minor_units(value, decimal_type).alias("units")).count()
    ).dropna()
    remaining = counts.withColumn("rounds", F.lit(0))
    converged = []
    checkpointer = IterationCheckpointer()
    while True:
        clipped = checkpointer.advance(
            union_all(
                [
                    *converged,
                    _clip_blocks(_aggregate_blocks(remaining, group), group, sigmas),
                ]
            )
        )
        converged = [clipped.where("settled")]
        bounds = clipped.where("NOT settled").select(group, "rounds", "low", "high")
        if bounds.isEmpty():
            break
        remaining = lookup_join(counts, bounds, [group], "inner").where(
            "units BETWEEN low AND high"
        )
    group_sizes = counts.groupBy(group).agg(F.sum("count").alias("size"))
    return clipped.join(group_sizes, group).select(
        group,
        "rounds",
        "kept",
        (F.col("size") - F.col("kept")).alias("discarded"),
        from_minor_units("low", decimal_type).alias("low"),
        from_minor_units("high", decimal_type).alias("high"),
        (F.col("mean") / 10**decimal_type.scale).alias("mean"),
    )
