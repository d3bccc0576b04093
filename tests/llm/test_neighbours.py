import math

import numpy as np
import pytest

from civiclean.llm import neighbours
from civiclean.llm.dimension_scan import DimensionScan, l2_normalize
from civiclean.llm.neighbours import build_index, find_nearest_neighbours
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(results, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that each query has k correctly ranked rows with exact scores."""
    hits = 0
    for query_id in query_ids:
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        top_k = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], rel=1e-12
        )
        hits += sum(scores[row.vec_id] >= np.sort(scores)[-k] - 1e-9 for row in top_k)
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("shape", ["unequal lengths", "a third are copies"])
def test_recall_against_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64)).astype(np.float32)
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 1, (3000, 1)).astype(np.float32)
    else:
        vectors[::3] = vectors[0]
    vectors_df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    index = build_index(vectors_df, max_sample=1000)
    assert index.list_sizes.sum() == len(vectors)
    results = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 10, trial_queries=50
    ).collect()
    assert recall_at_k(results, vectors, range(0, 3000, 20), 10) >= 0.9


def test_first_block_prunes_distant_candidates_and_retains_near_ones():
    rng = np.random.default_rng(0)
    scan = DimensionScan.create(256, significance=0.002, seed=0)
    query = rng.normal(size=(1, 256))
    vectors = np.vstack(
        [query + 0.5 * rng.normal(size=(500, 256)), rng.normal(size=(5000, 256))]
    )
    squared_radius = (
        ((l2_normalize(vectors[:500]) - l2_normalize(query)) ** 2).sum(axis=1).max()
    )
    first_blocks = scan.column_blocks(query)[:1], scan.column_blocks(vectors)[:1]
    _, retained_indices = scan.survivors(
        *first_blocks, np.full((1, 5500), squared_radius)
    )
    assert (retained_indices < 500).sum() >= 495 and (
        retained_indices >= 500
    ).sum() < 50


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [(5, [1, 0]), (3, [2, 0]), (4, [2, 0]), (4, [2, 0]), (9, [-1, 1])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    vectors_df = create_literal_df(
        spark,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)],
        EMBEDDING_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, ["list", "vector", "score"])
    result_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (3, 9)"),
        20,
    )
    query_5_neighbours = [(5, 1, 3, 2.0), (5, 2, 4, 2.0), (5, 3, 9, -1.0)]
    assert_same_rows(
        result_df,
        [*query_5_neighbours, (4, 1, 3, 4.0), (4, 2, 5, 2.0), (4, 3, 9, -2.0)],
    )


def test_handles_empty_index_or_queries(spark):
    vectors_df = create_literal_df(spark, [(1, [1.0]), (2, [2.0])], EMBEDDING_SCHEMA)
    assert find_nearest_neighbours(
        build_index(vectors_df.limit(0)), vectors_df, 3
    ).isEmpty()
    assert find_nearest_neighbours(
        build_index(vectors_df), vectors_df.limit(0), 3
    ).isEmpty()
