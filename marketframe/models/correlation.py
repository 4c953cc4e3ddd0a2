"""Pairwise means, sums of squares and correlations of columns, computed in a single pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, signum, sqrt, try_divide, when

from marketframe import columns
from marketframe.models.algebra import as_matrix
from marketframe.operators.reshape import value_vectors

STATISTICS = ("n", "mean", "spread", "comoment", "least", "greatest")


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of value columns over pairwise-complete rows."""
    value_cols = sorted(columns.non_key_columns(df.columns))
    moments_df = pair_moments(df, value_cols).filter("a < b")
    correlation = try_divide("comoment", sqrt("spread_a") * sqrt("spread_b"))
    return moments_df.select(
        get(lit(value_cols), "a").alias("feature_a"),
        get(lit(value_cols), "b").alias("feature_b"),
        "n_rows",
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def pair_moments(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and centred sums over pairwise-complete rows for column indices `a` <= `b`.

    `spread_a` and `spread_b` are sums of squares, exactly 0 for a constant column, and
    `comoment` is the sum of cross-products. Hundreds of `corr` aggregates would each process
    every row; here a task needs a few matrix products per batch and emits one row per pair.
    """
    n_cols = len(value_cols)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _compute_moments(np.full((1, n_cols), np.nan))
        for batch in batches:
            moments = _merge_moments(moments, _compute_moments(as_matrix(batch[0])))
        a, b = (index.astype(np.int32) for index in np.triu_indices(n_cols))
        pair_stats = {f"{name}_a": moments[name][a, b] for name in STATISTICS}
        pair_stats |= {f"{name}_b": moments[name][b, a] for name in STATISTICS}
        yield pa.record_batch({"a": a, "b": b, **pair_stats})

    fields = [f"{name}_{side} double" for side in "ab" for name in STATISTICS]
    schema = ", ".join(["a int", "b int", *fields])
    partials_df = value_vectors(df, value_cols).mapInArrow(aggregate_partition, schema)

    n = col("n_a")
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def sum_of_squares(side: str) -> Column:
        total = F.sum(col(f"spread_{side}") + n * F.pow(f"offset_{side}", 2))
        return when(
            F.min(f"least_{side}") < F.max(f"greatest_{side}"), total
        ).otherwise(0.0)

    comoment = F.sum(col("comoment_a") + n * col("offset_a") * col("offset_b"))
    return (
        partials_df.withColumns(
            {"offset_a": mean_offset("a"), "offset_b": mean_offset("b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("long").alias("n_rows"),
            sum_of_squares("a").alias("spread_a"),
            sum_of_squares("b").alias("spread_b"),
            comoment.alias("comoment"),
        )
    )


def _compute_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute pairwise statistics; entry [a, b] describes column a where column b is non-null."""
    not_null = ~np.isnan(values)
    # Shift by the median to avoid catastrophic cancellation in the sums of squares.
    median_idx = np.maximum(not_null.sum(axis=0) - 1, 0) // 2
    shift = np.nan_to_num(
        np.sort(values, axis=0)[median_idx, np.arange(values.shape[1])]
    )
    shifted = np.where(not_null, values - shift, 0)
    weights = not_null.astype(float)
    n, sums = weights.T @ weights, shifted.T @ weights
    mean = sums / np.maximum(n, 1)

    # Reduce rows with the same null pattern together; there are few distinct patterns.
    patterns = np.packbits(not_null, axis=1)
    order = np.lexsort(patterns.T)
    group_starts = np.flatnonzero(
        np.append(True, np.diff(patterns[order], axis=0).any(axis=1))
    )
    pattern_masks = not_null[order[group_starts]].T

    def reduce_pairwise(ufunc: np.ufunc, identity: float) -> np.ndarray:
        per_pattern = ufunc.reduceat(values[order], group_starts)
        return np.column_stack(
            [
                ufunc.reduce(per_pattern[mask], initial=identity)
                for mask in pattern_masks
            ]
        )

    return {
        "n": n,
        "mean": mean + shift[:, None],
        "spread": (shifted**2).T @ weights - sums * mean,
        "comoment": shifted.T @ shifted - sums * mean.T,
        "least": reduce_pairwise(np.fmin, np.inf),
        "greatest": reduce_pairwise(np.fmax, -np.inf),
    }


def _merge_moments(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge the statistics of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left["n"] + right["n"]
    right_weight = right["n"] / np.maximum(n, 1)
    delta = right["mean"] - left["mean"]
    return {
        "n": n,
        "mean": left["mean"] + delta * right_weight,
        "spread": left["spread"]
        + right["spread"]
        + delta**2 * left["n"] * right_weight,
        "comoment": left["comoment"]
        + right["comoment"]
        + delta * delta.T * left["n"] * right_weight,
        "least": np.minimum(left["least"], right["least"]),
        "greatest": np.maximum(left["greatest"], right["greatest"]),
    }
