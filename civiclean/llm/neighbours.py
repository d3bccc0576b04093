"""Approximate nearest neighbour search by inner product, using inverted lists (IVF) and an adaptive dimension scan.

Each vector is assigned to the list of its nearest centroid. A query first scans its few nearest lists to establish a
score threshold, then scans its remaining lists, where that threshold prunes most candidates early. Lists are
partitioned into shards and their queries into tiles, so the work per task is bounded even when list sizes are skewed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclean.llm.batches import to_list_array, sizes_to_offsets, list_array_to_matrix
from civiclean.llm.columns import uniform
from civiclean.llm.dimension_scan import DimensionScan, l2_normalize
from civiclean.operators.frames import create_literal_df
from civiclean.workspace import materialize

# Target number of candidates, and of queries, in a single scan call.
CELL_ROWS = 4096
INITIAL_PROBES = 4
SAMPLE_ROWS_PER_LIST = 32
KMEANS_ITERATIONS = 10

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, dropping null ids and any null, zero or non-finite ``embedding``."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_rows = df.filter(
        F.isnotnull("vec_id")
        & squared_norm.between(math.ulp(0), np.finfo(float).max.item())
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return list_array_to_matrix(vectors, dimensions).astype(float)


def _sample(vectors: DataFrame, total_rows: int, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` of ``total_rows`` rows. Pre-filtering avoids collecting ``size`` rows from every task."""
    random_value = uniform("vec_id", seed=seed)
    return (
        vectors.filter(random_value * total_rows < 2 * size)
        .orderBy(random_value)
        .limit(size)
        .toArrow()
    )


def _fit_spherical_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        np.add.at(sums, np.argmax(points @ centroids.T, axis=1), points)
        centroids = l2_normalize(sums)
    return centroids


def _list_sizes(df: DataFrame, num_lists: int) -> np.ndarray:
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in df.groupBy("list").count().collect():
        sizes[list_id] = size
    return sizes


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class VectorIndex:
    # One row per valid vector: ``vec_id``, ``vector`` and the id of its inverted ``list``.
    rows: DataFrame
    centres: np.ndarray
    list_sizes: np.ndarray
    scan: DimensionScan

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]


def build_index(
    embeddings: DataFrame,
    max_sample: int = 16_384,
    significance: float = 0.002,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of ``select_valid_vectors`` in about sqrt(n) inverted lists.

    Centroids are fitted on at most ``max_sample`` vectors. There is at most one list per 32 sampled rows, so increase
    ``max_sample`` for large tables. Vectors whose dimension differs from the most common one cannot be compared and
    are excluded.
    """
    vectors = materialize(select_valid_vectors(embeddings))
    length_counts = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    dimensions, num_vectors = length_counts.first() or (1, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)
    points = l2_normalize(
        _matrix(_sample(vectors, num_vectors, max_sample, seed)["vector"], dimensions)
    )
    num_lists = max(
        min(math.isqrt(num_vectors), len(points) // SAMPLE_ROWS_PER_LIST), 1
    )
    centroids = (
        _fit_spherical_kmeans(points, num_lists)
        if len(points)
        else np.ones((1, dimensions))
    )

    def assign_nearest_list(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.argmax(_matrix(batch, dimensions) @ centroids.T, axis=1), pa.int32()
        )

    rows = materialize(
        vectors.withColumn("list", F.arrow_udf(assign_nearest_list, "int")("vector"))
    )
    scan = DimensionScan.create(dimensions, significance, seed)
    return VectorIndex(rows, centroids, _list_sizes(rows, len(centroids)), scan)


def recall_by_probes(index: VectorIndex, query_sample: pa.Table, k: int) -> np.ndarray:
    """Return the fraction of the sample queries' true neighbours that lie in their nearest 1, 2, 3, ... lists.

    The ground truth is computed by brute force in a single pass over all rows.
    """
    query_ids = query_sample["vec_id"].to_numpy()
    queries = _matrix(query_sample["vector"], index.dimensions)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ _matrix(batch["vector"], queries.shape[1]).T
            row_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            query_idx, row_idx = (
                np.repeat(np.arange(len(queries)), row_idx.shape[1]),
                row_idx.ravel(),
            )
            vec_ids, list_ids = (
                batch[name].to_numpy()[row_idx] for name in ("vec_id", "list")
            )
            candidates = pa.record_batch(
                {
                    "query_id": query_idx,
                    "vec_id": vec_ids,
                    "score": scores[query_idx, row_idx],
                    "list": list_ids,
                }
            )
            yield candidates.filter(vec_ids != query_ids[query_idx])

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(search_batches, f"{_RESULT_SCHEMA}, list int"), k
    ).toArrow()
    list_ranks = np.argsort(np.argsort(-queries @ index.centres.T, axis=1), axis=1)
    probe_ranks = list_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=len(index.centres))) / max(
        len(probe_ranks), 1
    )


def _lists_to_probe(index: VectorIndex, num_probes: int, k: int) -> Column:
    """Return each query's ``num_probes`` nearest lists in order, or more if needed to cover ``k`` other vectors."""
    centroids, sizes = index.centres, index.list_sizes

    def select_lists(batch: pa.Array) -> pa.Array:
        order = np.argsort(-_matrix(batch, centroids.shape[1]) @ centroids.T, axis=1)
        probe_mask = (np.arange(len(centroids)) < num_probes) | (
            np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        )
        return to_list_array(
            order[probe_mask].astype(np.int32), sizes_to_offsets(probe_mask.sum(axis=1))
        )

    return F.arrow_udf(select_lists, "array<int>")("vector")


def _scan_lists(
    index: VectorIndex, queries: DataFrame, list_ids: Column, k: int
) -> DataFrame:
    """Return the top ``k`` candidates that meet a query's score threshold (``bar``) in each shard of the given lists."""
    scan, dimensions = index.scan, index.dimensions
    probes = queries.select(
        "vec_id", "vector", "bar", F.explode(list_ids).alias("list")
    )
    sizes = zip(index.list_sizes, _list_sizes(probes, len(index.centres)))
    split_counts = [
        (i, math.ceil(num_vectors / CELL_ROWS), math.ceil(num_queries / CELL_ROWS))
        for i, (num_vectors, num_queries) in enumerate(sizes)
    ]
    grid = create_literal_df(
        queries.sparkSession, split_counts, "list int, shards long, tiles long"
    ).filter("shards * tiles > 0")

    def group_by_cell(df: DataFrame, salt_col: str, replica_col: str):
        salted = df.join(F.broadcast(grid), "list").withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_col}s"))
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return replicated.drop("shards", "tiles").groupBy("list", "shard", "tile")

    def scan_cell(query_tile: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(query_tile) and len(shard):
            shard = shard.sort_by("vec_id")
            query_args = (
                query_tile["vec_id"].to_numpy(),
                _matrix(query_tile["vector"], dimensions),
                query_tile["bar"].to_numpy(),
            )
            results = scan.search(
                *query_args,
                shard["vec_id"].to_numpy(),
                _matrix(shard["vector"], dimensions),
                k,
            )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    return (
        group_by_cell(probes, "tile", "shard")
        .cogroup(group_by_cell(index.rows, "shard", "tile"))
        .applyInArrow(scan_cell, _RESULT_SCHEMA)
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    trial_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` approximate neighbours per query.

    ``score`` is the double-precision inner product of the original vectors; ties are broken by the smaller id. A query
    is never its own neighbour. Queries that ``select_valid_vectors`` rejects or that don't match the index's dimension
    return no rows. Queries are deduplicated by id, and other columns are ignored. The number of lists to probe is the
    smallest that achieves ``target_recall`` on a sample of ``trial_queries`` queries, measured against brute force.
    """
    valid_queries = materialize(
        select_valid_vectors(queries).filter(F.size("vector") == index.dimensions)
    )
    recall_curve = recall_by_probes(
        index, _sample(valid_queries, valid_queries.count(), trial_queries, seed + 1), k
    )
    num_probes = int(np.searchsorted(recall_curve, target_recall)) + 1
    with_lists = materialize(
        valid_queries.withColumn("lists", _lists_to_probe(index, num_probes, k))
    )

    no_threshold = F.lit(-math.inf)
    initial_results = _scan_lists(
        index,
        with_lists.withColumn("bar", no_threshold),
        F.slice("lists", 1, INITIAL_PROBES),
        k,
    )
    initial_results = materialize(_top_k_per_query(initial_results, k))
    thresholds = initial_results.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    with_thresholds = with_lists.join(thresholds, "vec_id", "left").withColumn(
        "bar", F.coalesce("score", no_threshold)
    )
    remaining_results = _scan_lists(
        index,
        with_thresholds,
        F.slice("lists", INITIAL_PROBES + 1, len(index.centres)),
        k,
    )
    return _top_k_per_query(
        remaining_results.unionByName(initial_results.drop("rank")), k
    ).select("query_id", "rank", "vec_id", "score")
