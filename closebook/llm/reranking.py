"""Exact blockwise ranking of candidate vectors by inner product."""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PAIR_BATCH_SIZE = 1 << 20
# A matrix product with this many terms stays single-threaded, leaving the other cores to other tasks.
_TERMS_PER_PRODUCT = 1 << 18


class Vectors(NamedTuple):
    """Vector ids and a matrix with one vector per row."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Build from the ``id`` and ``vector`` columns of an Arrow table or batch."""
        return cls(batch["id"].to_numpy(), as_matrix(batch["vector"], dimensions))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, zero-padding each row to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions))
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


class TopKRanker:
    """Track the top ``k`` stored vectors among each query's compared candidates, excluding the query's own id.

    Matrix multiplication may round a pair's score differently across blocks, so it is only a prefilter. Pairs
    within its error bound of a query's top ``k`` are rescored component by component. Each pair therefore gets
    the same score in every table and task, and identical vectors tie exactly.
    """

    def __init__(self, queries: Vectors, stored: Vectors, k: int):
        self._queries = queries
        self._stored = stored
        self._k = k
        self._best = np.full((len(queries.ids), k), -np.finfo(float).max / 2)
        norm_products = np.linalg.norm(queries.matrix, axis=1) * np.linalg.norm(
            stored.matrix, axis=1
        ).max(initial=0)
        self._error = 4 * np.finfo(float).eps * queries.matrix.shape[1] * norm_products
        self._pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._screened = 0

    def compare(self, query_idx: np.ndarray, stored_idx: np.ndarray) -> None:
        """Score the queries at the distinct indices ``query_idx`` against the stored vectors at ``stored_idx``."""
        candidates = self._stored.matrix[stored_idx]
        ids = self._stored.ids[stored_idx]
        batch_size = max(1, _PAIR_BATCH_SIZE // max(len(stored_idx), 1))
        for batch in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            scores = _inner_products(self._queries.matrix[batch], candidates)
            scores[self._queries.ids[batch, None] == ids] = -np.inf
            self._best[batch] = np.partition(
                np.hstack([scores, self._best[batch]]), -self._k
            )[:, -self._k :]
            rows, columns = np.nonzero(scores >= self._floor(batch)[:, None])
            self._pairs.append(
                (batch[rows], stored_idx[columns], scores[rows, columns])
            )
            self._screened += len(rows)
            if self._screened > _PAIR_BATCH_SIZE:
                self._pairs, self._screened = [self.nearest()], 0

    def nearest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return top-k (query index, stored index, score) arrays, sorted by query, descending score, then id."""
        query_idx, stored_idx, approx_scores = map(np.concatenate, zip(*self._pairs))
        is_candidate = approx_scores >= self._floor(query_idx)
        query_idx = query_idx[is_candidate]
        stored_idx = stored_idx[is_candidate]
        scores = np.zeros(is_candidate.sum())
        for query_component, stored_component in zip(
            self._queries.matrix.T, self._stored.matrix.T
        ):
            scores += (
                query_component.copy()[query_idx] * stored_component.copy()[stored_idx]
            )
        order = np.lexsort([self._stored.ids[stored_idx], -scores, query_idx])
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_k = order[ranks < self._k]
        return query_idx[top_k], stored_idx[top_k], scores[top_k]

    def _floor(self, query_idx: np.ndarray) -> np.ndarray:
        return self._best[query_idx, 0] - self._error[query_idx]


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    block_size = max(1, int((_TERMS_PER_PRODUCT / queries.shape[1]) ** 0.5))
    scores = np.empty((len(queries), len(candidates)))
    for row, column in product(
        range(0, len(queries), block_size), range(0, len(candidates), block_size)
    ):
        rows = slice(row, row + block_size)
        columns = slice(column, column + block_size)
        scores[rows, columns] = queries[rows] @ candidates[columns].T
    return scores
