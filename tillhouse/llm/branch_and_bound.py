"""Exact top-k inner product search within a tile, using columnar branch and bound (de Vries et al., SIGMOD 2002).

Vectors are stored by dimension, highest-energy dimensions first, and scores are accumulated one block of dimensions at
a time. By Cauchy-Schwarz, the remaining blocks contribute at most the product of the two remaining norms. Pairs that
cannot reach their query's k-th best score are pruned, and the rest are compacted.
"""

from typing import NamedTuple

import numpy as np

_BLOCK_DIMENSIONS = 8
_QUERY_BATCH_SIZE = 64
_INITIAL_STRIP_WIDTH = 128
_MAX_STRIP_WIDTH = 2048
# Below this fraction of unpruned pairs, gathering them is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 32


class Columns(NamedTuple):
    """Vectors in a blocked columnar layout."""

    places: np.ndarray
    """Candidate index of each vector, or -1 for a query that is not a candidate."""
    blocks: np.ndarray
    """Vector components, indexed by (block, dimension within the block, vector)."""
    remaining: np.ndarray
    """Upper bound on the norm of the dimensions after each block, indexed by (block, vector)."""

    def strip(self, start: int, stop: int) -> "Columns":
        return Columns(
            self.places[start:stop],
            self.blocks[:, :, start:stop],
            self.remaining[:, start:stop],
        )


def find_top_k_matches(
    queries: np.ndarray, self_indices: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` matches.

    Self-matches, given by ``self_indices``, are excluded. Ties are broken by the lowest vector index.
    """
    probes, candidates = _to_columnar_layout(
        (self_indices, queries), (np.arange(len(vectors)), vectors)
    )
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows, matches, scores = _scan(
            probes.strip(start, start + _QUERY_BATCH_SIZE), candidates, k
        )
        results.append((start + rows, matches, scores))
    return tuple(map(np.concatenate, zip(*results)))


def _to_columnar_layout(*sides: tuple[np.ndarray, np.ndarray]) -> list[Columns]:
    num_dims = max(1, *(vectors.shape[1] for _, vectors in sides))
    num_dims += -num_dims % _BLOCK_DIMENSIONS
    columns = [
        np.pad(vectors, ((0, 0), (0, num_dims - vectors.shape[1]))).T
        for _, vectors in sides
    ]
    squares = [side.astype(float) ** 2 for side in columns]
    dim_order = np.argsort(-np.prod([side.mean(axis=1) for side in squares], axis=0))
    # Doubles multiply faster than integers and stay exact as long as every sum fits in the 53-bit significand.
    dtype = (
        float if max(side.sum(axis=0).max() for side in squares) < 2.0**52 else np.int64
    )

    layouts = []
    for (indices, _), values, squared in zip(sides, columns, squares):
        shape = -1, _BLOCK_DIMENSIONS, len(indices)
        norms = np.sqrt(
            np.cumsum(squared[dim_order].reshape(shape).sum(axis=1)[::-1], axis=0)[::-1]
        )
        # Add a tolerance to cover rounding error in the bounds.
        remaining_norms = (
            np.vstack((norms[1:], np.zeros(len(indices)))) + 1e-6 * norms[0]
        )
        layouts.append(
            Columns(
                indices, values[dim_order].astype(dtype).reshape(shape), remaining_norms
            )
        )
    return layouts


def _scan(probes: Columns, candidates: Columns, k: int) -> np.ndarray:
    """Scan candidates in strips for the top ``k``. Strips start narrow to establish a pruning threshold early."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(probes.places), -np.inf)
    start, width = 0, _INITIAL_STRIP_WIDTH
    while start < len(candidates.places):
        matches = survivors(probes, candidates.strip(start, start + width), thresholds)
        rows, indices, scores = top_k = np.hstack((top_k, matches))
        rows, _, scores = top_k = top_k[:, np.lexsort((indices, -scores, rows))]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        # Ties go to the lowest index, so later candidates must strictly exceed the k-th score.
        thresholds[rows[ranks == k]] = scores[ranks == k] + 0.5
        top_k = top_k[:, ranks <= k]
        start = start + width
        width = min(2 * width, _MAX_STRIP_WIDTH)
    return top_k


def survivors(probes: Columns, strip: Columns, to_beat: np.ndarray) -> np.ndarray:
    """Return the query index, candidate index and full score of each pair not pruned by the ``to_beat`` thresholds."""
    blocks = iter(range(len(probes.blocks)))
    scores = np.zeros((len(probes.places), len(strip.places)), strip.blocks.dtype)
    for block in blocks:
        scores += probes.blocks[block].T @ strip.blocks[block]
        active = (
            scores + np.outer(probes.remaining[block], strip.remaining[block])
            >= to_beat[:, None]
        )
        if np.count_nonzero(active) < _SPARSE_THRESHOLD * active.size:
            break

    rows, columns = np.nonzero(active & (probes.places[:, None] != strip.places))
    scores = scores[rows, columns]
    for block in blocks:
        scores += np.einsum(
            "dp,dp->p", probes.blocks[block][:, rows], strip.blocks[block][:, columns]
        )
        active = (
            scores + probes.remaining[block, rows] * strip.remaining[block, columns]
            >= to_beat[rows]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    return np.array([rows, strip.places[columns], scores.astype(np.int64)])
