"""K-means clustering of funds into sector-like groups, using their unit return vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, pmod, when, xxhash64

from marketframe.models.algebra import map_vectors, sum_over_rows
from marketframe.models.vectors import top_vectors, unit_vectors

CANDIDATES_PER_SAMPLE = 96
DUPLICATE_TOLERANCE = 1e-14
CONVERGENCE_MIN_GAIN = 0.001
CONVERGENCE_REASSIGNED_FRACTION = 0.005


def fund_clusters(
    vectors: DataFrame, n_clusters: int = 8, max_passes: int = 200
) -> DataFrame:
    """Return each fund's `cluster`, labelled by its smallest ticker, and `distance` to the centroid.

    There are fewer than `n_clusters` clusters only if there are fewer distinct vectors. The
    result is deterministic because sampling is based on a hash of the ticker.
    """
    if vectors.isEmpty():
        return vectors.selectExpr("ticker", "ticker AS cluster", "0D AS distance")
    prev_centroids, centroids = _run_lloyd_iterations(
        vectors, _seed(vectors, n_clusters), max_passes
    )

    def assign_clusters(returns: np.ndarray) -> np.ndarray:
        normalized = unit_vectors(returns)
        cluster_ids = _squared_distances(normalized, prev_centroids).argmin(axis=1)
        return np.column_stack(
            [cluster_ids, np.linalg.norm(normalized - centroids[cluster_ids], axis=1)]
        )

    assignment = map_vectors(assign_clusters)
    assigned_df = vectors.select(
        "ticker", assignment[0].alias("number"), assignment[1].alias("distance")
    )
    # One row per cluster, so it is safe to broadcast.
    labels_df = broadcast(
        assigned_df.groupBy("number").agg(F.min("ticker").alias("cluster"))
    )
    return assigned_df.join(labels_df, "number").select("ticker", "cluster", "distance")


def _seed(vectors: DataFrame, n_clusters: int) -> np.ndarray:
    """Initialise centroids by oversampling as in k-means||, then merging pairs by Ward's method."""
    candidates = _sample_by_distance(vectors, None, CANDIDATES_PER_SAMPLE)
    while len(
        new_candidates := _sample_by_distance(
            vectors, candidates, CANDIDATES_PER_SAMPLE
        )
    ):
        candidates = np.vstack([candidates, new_candidates])
        if len(candidates) >= n_clusters:
            break
    sums, sizes, _ = _compute_cluster_stats(vectors, candidates, candidates)
    sums, sizes = sums[sizes > 0], sizes[sizes > 0]
    while len(sizes) > n_clusters:
        means = sums / sizes[:, None]
        merge_costs = _squared_distances(means, means) / np.add.outer(
            1 / sizes, 1 / sizes
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        sums[target] += sums[source]
        sizes[target] += sizes[source]
        sums = np.delete(sums, source, axis=0)
        sizes = np.delete(sizes, source)
    return sums / sizes[:, None]


def _run_lloyd_iterations(
    vectors: DataFrame, centroids: np.ndarray, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm; return the centroids used for assignment and the resulting means."""
    prev_centroids = None
    for _ in range(max_passes):
        sums, sizes, n_reassigned = _compute_cluster_stats(
            vectors, centroids if prev_centroids is None else prev_centroids, centroids
        )
        if (
            prev_centroids is not None
            and n_reassigned <= CONVERGENCE_REASSIGNED_FRACTION * sizes.sum()
        ):
            return prev_centroids, centroids
        if sizes.all():
            prev_centroids = centroids
            centroids = sums / sizes[:, None]
        else:
            nonempty = centroids[sizes > 0]
            replacements = _sample_by_distance(
                vectors, nonempty, len(centroids) - len(nonempty)
            )
            prev_centroids = None
            centroids = np.vstack([nonempty, *replacements])
    raise RuntimeError(f"the clusters did not settle in {max_passes} passes")


def _compute_cluster_stats(
    vectors: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> list[np.ndarray]:
    """Return each cluster's vector sum and size, and the number of reassigned funds."""

    def compute_terms(returns: np.ndarray) -> tuple[np.ndarray, ...]:
        normalized = unit_vectors(returns)
        distances = np.sqrt(_squared_distances(normalized, centroids))
        membership = np.eye(len(centroids))[distances.argmin(axis=1)]
        assigned_distance = distances[
            np.arange(len(normalized)),
            _squared_distances(normalized, prev_centroids).argmin(axis=1),
        ]
        is_reassigned = assigned_distance - distances.min(axis=1) > CONVERGENCE_MIN_GAIN
        return membership.T @ normalized, membership.sum(axis=0), is_reassigned.sum()

    return sum_over_rows(
        vectors, compute_terms, [centroids.shape, (len(centroids),), ()]
    )


def _sample_by_distance(
    vectors: DataFrame, centroids: np.ndarray | None, count: int
) -> np.ndarray:
    """Sample up to `count` distinct unit vectors, weighted by squared distance to `centroids`."""
    weight, seed = lit(1.0), 0
    if centroids is not None:
        seed = len(centroids)
        weight = map_vectors(
            lambda returns: _squared_distances(unit_vectors(returns), centroids).min(
                axis=1
            )
        )[0]
    uniform = (pmod(xxhash64("ticker", lit(seed)), lit(2**40)) + 1) / 2**40
    sampling_key = when(col("odds") > DUPLICATE_TOLERANCE, log(uniform) / col("odds"))
    sample = top_vectors(vectors.withColumn("odds", weight), sampling_key, count)
    if len(sample) == 0:
        return sample
    normalized = unit_vectors(sample)
    is_duplicate = np.tril(
        _squared_distances(normalized, normalized) <= DUPLICATE_TOLERANCE, -1
    ).any(axis=1)
    return normalized[~is_duplicate]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.add.outer((points**2).sum(axis=1), (centroids**2).sum(axis=1))
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)
