"""Tests for approximate nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from marketframe.llm import centroids, jobs, neighbours
from marketframe.llm.distances import Vectors, reduce_to_top_k, find_candidate_pairs
from marketframe.scratch import materialize, create_literal_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(results, points, query_ids):
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and len(set(ids)) == 10
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-14)
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_nearest_neighbours_job_reaches_90_percent_recall(spark, small_dir):
    rows = jobs.read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    points = np.array([row.embedding for row in rows])
    results = collect_sorted(jobs.nearest_neighbours(spark, small_dir))
    assert (
        validate_and_compute_recall(results, points, range(0, len(points), 100)) >= 0.9
    )


def test_recall_is_near_target_for_unclustered_vectors(spark):
    points = np.random.default_rng(3).normal(size=(6000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    results_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    )
    assert (
        validate_and_compute_recall(
            collect_sorted(results_df), points, range(0, 6000, 20)
        )
        >= 0.96
    )


@pytest.fixture(scope="module")
def clustered(spark):
    """Return points in 30 clusters, their DataFrame and index. Every third vector is identical."""
    rng = np.random.default_rng(1)
    centres = 4 * rng.normal(size=(30, 12))
    points = centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 12))
    points[::3] = points[0]
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    options = neighbours.IndexOptions(list_size=32, tile_size=100, sample_size=1500)
    return points, vectors_df, neighbours.build_index(vectors_df, options=options)


def test_clustered_vectors_are_all_indexed_and_need_few_probes(clustered):
    points, vectors_df, index = clustered
    results_df = materialize(
        neighbours.search(index, vectors_df.filter("vec_id % 20 = 0"))
    )
    recall = validate_and_compute_recall(
        collect_sorted(results_df), points, range(0, 3000, 20)
    )
    assert recall >= 0.9 and neighbours.measure_recall(
        vectors_df, results_df
    ) == pytest.approx(recall)
    postings = collect_sorted(index.postings.select("list", "vec_id"))
    assert len(postings) > len({row[1] for row in postings}) == 3000
    n_probed = np.mean([len(index.router.lists(point, 10)) for point in points[:200]])
    assert n_probed < 0.1 * len(index.router.n_homes)


def test_duplicate_vectors_are_capped_and_do_not_skew_tiles(clustered):
    _, vectors_df, index = clustered
    tiles = materialize(neighbours.build_tiles(index, vectors_df, 10))
    postings = tiles.filter("lists IS NULL")
    probes = tiles.filter("list IS NULL")
    for side in (postings, probes):
        assert (
            max(
                row[-1]
                for row in side.groupBy("shelf", "page", "lane").count().collect()
            )
            < 150
        )
    scanned_ids = collect_sorted(
        postings.filter("vec_id % 3 = 0").select("vec_id").distinct()
    )
    assert scanned_ids == [(n,) for n in range(0, 33, 3)]


def test_search_with_larger_k_returns_additional_duplicates(clustered):
    _, vectors_df, index = clustered
    results = collect_sorted(
        neighbours.search(index, vectors_df.filter("vec_id = 0"), 40)
    )
    assert results == [(0, n, 3 * n, 0.0) for n in range(1, 41)]


def test_top_k_deduplicates_ids_by_minimum_distance():
    candidates = Vectors(np.array([1, 2, 1, 3, 4]), np.arange(1.0, 6)[:, None])
    (top_k,) = reduce_to_top_k(
        find_candidate_pairs(Vectors(np.array([0]), np.zeros((1, 1))), candidates, 3), 3
    )
    assert top_k.to_pydict() == {
        "query_id": [0] * 3,
        "vec_id": [1, 2, 3],
        "score": [1, 2, 4],
    }


def test_closure_replicates_only_boundary_vectors_and_prunes_occluded_centroids():
    centres = np.array([[-1.0, 0], [1, 0], [1.05, 0]])
    list_ids = centroids.assign_closure_lists(
        np.array([[-0.9, 0], [0.01, 0]]), centres, 4, 1.1
    )
    assert [row[row >= 0].tolist() for row in list_ids] == [[0], [1, 0]]


def test_graph_search_finds_nearest_centroid_without_full_scan():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 4))
    graph = centroids.CentroidGraph(points)
    for query in rng.normal(size=(20, 4)):
        visited, _ = graph.search(query, 1.1)
        assert (
            visited[0] == np.linalg.norm(points - query, axis=1).argmin()
            and len(visited) < 1400
        )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (3, [4.0, 5.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    results_df = neighbours.search(neighbours.build_index(vectors_df), queries_df)
    assert collect_sorted(results_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = embeddings(spark, rows)
    results_df = neighbours.search(neighbours.build_index(rows), rows)
    assert (
        results_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not results_df.collect()
    )


def test_search_only_compares_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(4)
    points_2d = rng.normal(size=(29, 2))
    points_3d = rng.normal(size=(15, 3))
    vectors_df = embeddings(
        spark, [*enumerate(points_3d.tolist()), *enumerate(points_2d.tolist(), 100)]
    )
    results_df = materialize(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    )
    assert (
        validate_and_compute_recall(collect_sorted(results_df), points_3d, range(15))
        == 1
    )
    assert (
        results_df.count() == 44 * 10
        and neighbours.measure_recall(vectors_df, results_df) == 1
    )
