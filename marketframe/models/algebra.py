"""Distributed linear algebra over DataFrame rows, processed as Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Shape = tuple[int, ...]
TermsFn = Callable[[np.ndarray], Sequence[np.ndarray | float]]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix; nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector_col: str = "vector"
) -> Column:
    """Apply `func` to each batch of vectors and return its per-row results as an array column."""

    @arrow_udf("array<double>")
    def map_batch(batch: pa.Array) -> pa.Array:
        results = func(as_matrix(batch)).astype(float).reshape(len(batch), -1)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(offsets, results.ravel())

    return map_batch(vector_col)


def sum_over_rows(
    df: DataFrame, terms_fn: TermsFn, shapes: Sequence[Shape]
) -> list[np.ndarray]:
    """Sum `terms_fn(batch)`, arrays of the given shapes, over all batches of the `vector` column.

    Each partition emits one partial sum, and these are added element-wise on the executors, so
    the size of the collected result depends only on `shapes`, not on the row or partition count.
    """
    end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_offsets[-1])
        for batch in batches:
            total += np.concatenate(
                [np.ravel(term) for term in terms_fn(as_matrix(batch[0]))]
            )
        yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

    partial_sums_df = df.select("vector").mapInArrow(
        sum_partition, "entry long, value double"
    )
    sums = partial_sums_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(end_offsets[-1])
    flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
    ]


def minimize_convex(
    objective_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    x0: np.ndarray,
    max_passes: int = 200,
) -> np.ndarray:
    """Minimise a convex function using Newton's method with backtracking line search.

    `objective_fn` returns the value, gradient and Hessian. Each evaluation is a full pass over
    the data, and Newton's method needs the fewest evaluations.
    """
    x = x0
    value, gradient, hessian = objective_fn(x)
    step_size = 1.0
    for _ in range(max_passes):
        step = np.linalg.solve(hessian, -gradient)
        expected_decrease = -gradient @ step
        # Below this, rounding error dominates. The final Newton step squares the remaining error.
        if expected_decrease <= 1e-13 * (1 + abs(value)):
            return x + step
        trial = objective_fn(x + step_size * step)
        if trial[0] <= value - 1e-4 * step_size * expected_decrease:
            x, (value, gradient, hessian), step_size = x + step_size * step, trial, 1.0
        else:
            step_size /= 2
    raise RuntimeError(f"no convergence in {max_passes} passes")
