"""Maximum inner product search over a block of vectors, pruning candidates after reading only a few dimensions.

After a random rotation, the fraction of a squared distance in the first d of D coordinates follows the
Beta(d/2, (D-d)/2) distribution, regardless of the vectors. A hypothesis test prunes any candidate whose partial
distance is too large for a match, so its remaining dimensions are never read. See Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison
Operations" (2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FIRST_BLOCK, LATER_BLOCKS = 32, 16
# Number of candidates tested against the same score threshold before those that pass are used to raise it.
CANDIDATES_PER_STEP = 128
# Size limit for a query batch, in total coordinates (queries x dimensions).
QUERY_CELLS = 1 << 14
_ROUNDING_TOLERANCE = 1e-9


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _beta_quantile(a: float, b: float, probability: float) -> float:
    grid = np.linspace(0, 1, 10_001)[1:-1]
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative = np.cumsum(np.exp(log_density - log_density.max()))
    return float(grid[np.searchsorted(cumulative, probability * cumulative[-1])])


@dataclass(frozen=True)
class DimensionScan:
    rotation: np.ndarray
    # Indices at which the rotated vectors are split into column blocks.
    cuts: list[int]
    # Upper confidence bound on the cumulative fraction of a squared distance, up to and including each block.
    plausible_shares: list[float]

    @classmethod
    def create(cls, dimensions: int, significance: float, seed: int) -> DimensionScan:
        """Build a scan in which each test wrongly prunes a true match with probability at most ``significance``."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        splits = list(range(FIRST_BLOCK, dimensions - LATER_BLOCKS + 1, LATER_BLOCKS))
        max_fractions = [
            _beta_quantile(split / 2, (dimensions - split) / 2, 1 - significance)
            for split in splits
        ]
        return cls(rotation, splits, [*max_fractions, 1.0])

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            block.copy()
            for block in np.split(
                l2_normalize(vectors) @ self.rotation, self.cuts, axis=1
            )
        ]

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        blocks: list[np.ndarray],
        sq_radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs that pass every distance test against their squared radius."""
        queries, candidates = query_blocks[0], blocks[0]
        sq_dist = (
            (queries**2).sum(axis=1)[:, None]
            + (candidates**2).sum(axis=1)
            - 2 * queries @ candidates.T
        )
        passed = sq_dist <= sq_radii * self.plausible_shares[0]
        (query_idx, cand_idx), sq_dist, sq_radii = (
            np.nonzero(passed),
            sq_dist[passed],
            sq_radii[passed],
        )
        for queries, candidates, max_fraction in zip(
            query_blocks[1:], blocks[1:], self.plausible_shares[1:]
        ):
            diffs = queries.take(query_idx, axis=0) - candidates.take(cand_idx, axis=0)
            sq_dist += np.einsum("ij,ij->i", diffs, diffs)
            passed = np.flatnonzero(sq_dist <= sq_radii * max_fraction)
            query_idx = query_idx[passed]
            cand_idx = cand_idx[passed]
            sq_dist = sq_dist[passed]
            sq_radii = sq_radii[passed]
        return query_idx, cand_idx

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, id, exact inner product) for each query's top ``k`` matches.

        Self-matches and candidates below the query's minimum score are excluded.
        """
        blocks = self.column_blocks(vectors)
        norms = np.linalg.norm(vectors, axis=1)

        def search_batch(
            batch_ids: np.ndarray, batch: np.ndarray, thresholds: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            batch_blocks = self.column_blocks(batch)
            batch_norms = np.linalg.norm(batch, axis=1)
            best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            for start in range(0, len(ids), CANDIDATES_PER_STEP):
                chunk = slice(start, start + CANDIDATES_PER_STEP)
                # Convert each inner product threshold to the equivalent squared distance between unit vectors.
                sq_radii = (
                    2
                    + _ROUNDING_TOLERANCE
                    - np.outer(2 * thresholds / batch_norms, 1 / norms[chunk])
                )
                query_idx, cand_idx = self.survivors(
                    batch_blocks, [block[chunk] for block in blocks], sq_radii
                )
                not_self = batch_ids[query_idx] != ids[chunk][cand_idx]
                query_idx = query_idx[not_self]
                cand_idx = cand_idx[not_self] + start
                matches = (
                    query_idx,
                    ids[cand_idx],
                    (batch[query_idx] * vectors[cand_idx]).sum(axis=1),
                )
                query_idx, match_ids, scores = map(np.concatenate, zip(best, matches))
                order = np.lexsort((match_ids, -scores, query_idx))
                rank = np.arange(len(order)) - np.searchsorted(
                    query_idx[order], query_idx[order]
                )
                top_k, kth = order[rank < k], order[rank == k - 1]
                best, thresholds[query_idx[kth]] = (
                    query_idx[top_k],
                    match_ids[top_k],
                    scores[top_k],
                ), scores[kth]
            return batch_ids[best[0]], *best[1:]

        batch_indices = np.array_split(
            np.arange(len(queries)), -(-queries.size // QUERY_CELLS)
        )
        results = [
            search_batch(query_ids[rows], queries[rows], min_scores[rows])
            for rows in batch_indices
        ]
        return tuple(map(np.concatenate, zip(*results)))
