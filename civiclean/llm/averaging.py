"""Distributed averaging of per-partition model weights, without collecting every vector on the driver."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors are split into NUM_SEGMENTS segments, each pre-aggregated in NUM_GROUPS groups of partitions.
NUM_SEGMENTS = 16
NUM_GROUPS = 16

_SCHEMA = "segment long, total binary"


def _to_record_batch(segments: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "segment": list(segments),
            "total": [total.tobytes() for total in segments.values()],
        }
    )


def _sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["segment"]] += np.frombuffer(row["total"])
    if totals:
        yield _to_record_batch(totals)


def mean_over_partitions(
    df: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, float]]
) -> np.ndarray | None:
    """Run ``fit`` on each partition and return the weighted mean of its (vector, weight) results.

    Returns None if all weights are zero.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector, weight = fit(batches)
        if weight:
            yield _to_record_batch(
                dict(
                    enumerate(
                        np.array_split(
                            np.append(vector.astype(float), 1) * weight, NUM_SEGMENTS
                        )
                    )
                )
            )

    weighted_df = df.mapInArrow(fit_partition, _SCHEMA).repartition(
        "segment", F.spark_partition_id() % NUM_GROUPS
    )
    subtotals_df = weighted_df.mapInArrow(_sum_segments, _SCHEMA).repartition("segment")
    segments = sorted(subtotals_df.mapInArrow(_sum_segments, _SCHEMA).collect())
    if not segments:
        return None
    total = np.frombuffer(b"".join(segment.total for segment in segments))
    return total[:-1] / total[-1]
