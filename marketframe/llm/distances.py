"""Exact nearest-neighbour search over bounded sets of vectors within a single task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_CELLS_PER_BLOCK = 1 << 21
PAIRS_PER_MERGE = 500_000
PAIR_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    """Vector IDs and a `points` matrix with one row per ID."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        """Build from the `vec_id` and `embedding` columns of a non-empty batch or table."""
        return cls(batch["vec_id"].to_numpy(), as_matrix(batch["embedding"]))

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the subset of vectors selected by `indices`."""
        return Vectors(self.ids[indices], self.points[indices])


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)


def row_blocks(n_rows: int, cells_per_row: int) -> list[slice]:
    """Split rows into slices that keep intermediate arrays within a fixed size."""
    block_size = 1 + MAX_CELLS_PER_BLOCK // max(cells_per_row, 1)
    return [slice(start, start + block_size) for start in range(0, n_rows, block_size)]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, trading slight rounding error for speed."""
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ others.T, 0)


def smallest(distances: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of up to `count` smallest distances per row, nearest first."""
    top_indices = distances.argpartition(min(count, distances.shape[1]) - 1, axis=1)[
        :, :count
    ]
    order = np.take_along_axis(distances, top_indices, axis=1).argsort(axis=1)
    return np.take_along_axis(top_indices, order, axis=1)


def find_candidate_pairs(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[Pairs]:
    """Yield query IDs, neighbour IDs and exact distances for a superset of each query's top `k`.

    Candidates are shortlisted by matrix multiplication, with a tolerance for rounding error.
    """
    ids, points = candidates
    centroid = points.mean(axis=0)
    centred = points - centroid
    # Rows with the same ID count as one neighbour, so widen the shortlist by one per duplicate.
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids)) - 1
    for query_block in row_blocks(len(queries.ids), len(ids)):
        query_ids, query_points = queries.take(query_block)
        approx_distances = squared_distances(query_points - centroid, centred)
        is_not_self = query_ids[:, None] != ids
        cutoff = np.partition(
            np.where(is_not_self, approx_distances, np.inf), kth, axis=1
        )[:, kth]
        query_idx, candidate_idx = np.nonzero(
            is_not_self
            & (
                approx_distances
                <= (cutoff + 1e-9 * approx_distances.max(axis=1))[:, None]
            )
        )
        for pair_block in row_blocks(len(query_idx), points.shape[1]):
            scores = np.linalg.norm(
                query_points[query_idx[pair_block]] - points[candidate_idx[pair_block]],
                axis=1,
            )
            yield query_ids[query_idx[pair_block]], ids[
                candidate_idx[pair_block]
            ], scores


def reduce_to_top_k(chunks: Iterable[Pairs], k: int) -> Iterator[pa.RecordBatch]:
    """Buffer a task's pairs in bounded batches and yield the top `k` per query from each batch."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= PAIRS_PER_MERGE:
            yield _merge_top_k(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield _merge_top_k(buffer, k)


def _merge_top_k(chunks: list[Pairs], k: int) -> pa.RecordBatch:
    query_ids, ids, scores = map(np.concatenate, zip(*chunks))
    order = np.lexsort((scores, ids, query_ids))
    current, previous = order[1:], order[:-1]
    is_new_pair = (query_ids[current] != query_ids[previous]) | (
        ids[current] != ids[previous]
    )
    order = order[np.append(True, is_new_pair)]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        [query_ids[order], ids[order], scores[order]], PAIR_ARROW_SCHEMA
    )
