"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

The design follows Chen et al. (2021). Each vector is assigned to its nearest centroid's list, and
boundary vectors are replicated to a few more. A query traverses the centroid graph and probes the
lists whose centroid distance is within a pruning ratio of the nearest one. The ratio is tuned
against exact neighbours, so unclustered data increases runtime instead of reducing recall.

Neighbouring lists are grouped into shards (the `shelf` column), so a query is shuffled to a shard
once however many of its lists it probes. A shard with too many postings or queries is split into
tiles by hash-bucketing either side.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from marketframe.llm.centroids import (
    BEAM_WIDTH,
    CentroidGraph,
    fit_balanced_centroids,
    assign_closure_lists,
)
from marketframe.llm.distances import (
    PAIR_ARROW_SCHEMA,
    Pairs,
    Vectors,
    as_matrix,
    reduce_to_top_k,
    find_candidate_pairs,
)
from marketframe.operators.joins import lookup_join
from marketframe.scratch import materialize, create_literal_df

SAMPLES_PER_LIST = 32
MIN_SAMPLES_PER_LIST = 8
PAIR_SCHEMA = "query_id long, vec_id long, score double"
PROBES_TYPE = "array<struct<shelf: int, lists: array<int>>>"
_PROBES_ARROW_TYPE = pa.list_(
    pa.struct({"shelf": pa.int32(), "lists": pa.list_(pa.int32())})
)


@dataclass(frozen=True)
class IndexOptions:
    """Options for building a vector index.

    Attributes:
        list_size: Target number of vectors per centroid, excluding replicas.
        tile_size: Target number of postings, and of queries, that a task compares at a time.
        max_replicas, boundary_ratio: Maximum number of lists per vector, and maximum distance to
            their centroids relative to the vector's nearest centroid.
        sample_size: Maximum size of the centroid training sample. Also caps the number of
            centroids at one eighth of this value; beyond that, the lists get larger.
        n_trials, target_recall: Number of sampled queries whose exact neighbours are used to tune
            the pruning ratio, and the recall that the ratio must achieve on them.
    """

    list_size: int = 128
    tile_size: int = 8192
    max_replicas: int = 4
    boundary_ratio: float = 1.1
    sample_size: int = 131_072
    n_trials: int = 256
    target_recall: float = 0.98


@dataclass(frozen=True)
class QueryRouter:
    """Selects the posting lists to probe for a query.

    Attributes:
        n_homes, shelves: For each list, its number of primary (non-replica) postings and shard id.
    """

    graph: CentroidGraph
    ratio: float
    n_homes: np.ndarray
    shelves: np.ndarray

    def lists(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the lists within the pruning ratio, plus any needed to find `k` other vectors."""
        beam_width = BEAM_WIDTH
        nodes, distances = self.graph.search(query, self.ratio, beam_width)
        while self.n_homes[nodes].sum() <= k and beam_width < len(self.n_homes):
            beam_width *= 2
            nodes, distances = self.graph.search(query, self.ratio, beam_width)
        min_lists = 1 + np.searchsorted(self.n_homes[nodes].cumsum(), k + 1)
        return nodes[: max(min_lists, (distances <= self.ratio * distances[0]).sum())]

    def visits(self, query: np.ndarray, k: int) -> list[tuple[int, np.ndarray]]:
        """Return the lists to probe, grouped by shard."""
        list_ids = np.sort(self.lists(query, k))
        shard_ids, shard_starts = np.unique(self.shelves[list_ids], return_index=True)
        return list(zip(shard_ids, np.split(list_ids, shard_starts[1:])))


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index: `postings` keyed by `list`, and a `router` (None if the index is empty).

    Ties are broken by the smaller id, so only the first `k` + 1 duplicates of a vector can appear
    in a top-`k` result. Postings of any further duplicates are flagged as `surplus`.

    Distance is only defined between vectors of the same dimension. `postings` covers the most
    common dimension, and `others` holds a separate index for each remaining one.
    """

    postings: DataFrame
    router: QueryRouter | None
    k: int
    tile_size: int
    others: tuple["VectorIndex", ...] = ()


def filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return the `vec_id` and `embedding` of the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, are all zeros, contain a null or
    non-finite component, or do not match `dimension` when it is given.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    df = df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
    return df if dimension is None else df.filter(F.size("embedding") == dimension)


def build_index(
    df: DataFrame, k: int = 10, options: IndexOptions = IndexOptions()
) -> VectorIndex:
    """Index all valid vectors, tuning the pruning ratio for `k` neighbours.

    Columns other than `vec_id` and `embedding` are ignored. An empty index returns no results.
    """
    indexes = [
        _build_single_index(vectors, k, options) for vectors in _split_by_dimension(df)
    ]
    if not indexes:
        return VectorIndex(filter_valid_vectors(df), None, k, options.tile_size)
    return replace(indexes[0], others=tuple(indexes[1:]))


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each valid query.

    The output columns are `query_id`, `rank`, `vec_id` and `score`, the exact distance in double
    precision. Ranks start at 1, and ties are broken by the smaller id. A query never matches its
    own id, and matches all other vectors if there are fewer than `k`. Rows that share an id are
    deduplicated, keeping the smallest distance. Queries are only compared with vectors of the
    same dimension.
    """
    if index.router is None:
        return _rank_top_k(create_literal_df(queries.sparkSession, [], PAIR_SCHEMA), k)

    def scan_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            reduce_to_top_k(_scan_lists(tile, k), k), PAIR_ARROW_SCHEMA
        )

    pair_dfs = (
        build_tiles(subindex, queries, k)
        .groupBy("shelf", "page", "lane")
        .applyInArrow(scan_tile, PAIR_SCHEMA)
        for subindex in (index, *index.others)
    )
    return _rank_top_k(reduce(DataFrame.union, pair_dfs), k)


def build_tiles(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Assign postings (with their `list`) and queries (with their `lists`) to tiles.

    A tile is keyed by shard (`shelf`), posting bucket (`page`) and query bucket (`lane`).
    """
    spark, router = queries.sparkSession, index.router

    def route_queries(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [router.visits(query, k) for query in as_matrix(embeddings)],
            _PROBES_ARROW_TYPE,
        )

    queries = filter_valid_vectors(queries, router.graph.centroids.shape[1])
    routed = materialize(
        queries.withColumn("visits", arrow_udf(route_queries, PROBES_TYPE)("embedding"))
    )
    probes = routed.select("vec_id", "embedding", inline("visits"))
    shard_lookup = create_literal_df(
        spark, enumerate(router.shelves), "list int, shelf int"
    )
    postings = index.postings if k > index.k else index.postings.filter("NOT surplus")
    postings = postings.select("list", "vec_id", "embedding").join(
        broadcast(shard_lookup), "list"
    )

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("shelf").agg(
            ceil(count("*") / index.tile_size).alias(count_col)
        )

    # Both broadcast tables are small: at most one row per centroid.
    bucket_counts = broadcast(
        materialize(
            count_buckets(postings, "pages").join(
                count_buckets(probes, "lanes"), "shelf"
            )
        )
    )

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        hash_bucket = pmod(xxhash64("vec_id"), f"{hash_col}s").alias(hash_col)
        replica_bucket = explode(sequence(lit(0), col(f"{replicate_col}s") - 1)).alias(
            replicate_col
        )
        return df.join(bucket_counts, "shelf").select(
            *df.columns, hash_bucket, replica_bucket
        )

    probes = assign_tiles(probes, "lane", "page")
    return assign_tiles(postings, "page", "lane").unionByName(
        probes, allowMissingColumns=True
    )


def measure_recall(
    df: DataFrame, results: DataFrame, k: int = 10, n_queries: int = 1000
) -> float:
    """Return the recall of `results` against exact search, sampling up to `n_queries` queries."""
    query_ids = results.select(col("query_id").alias("vec_id")).distinct()
    query_ids = materialize(query_ids.orderBy(xxhash64("vec_id")).limit(n_queries))
    n_hits = n_expected = 0
    for vectors in _split_by_dimension(df):
        queries = (
            vectors.join(broadcast(query_ids), "vec_id")
            .dropDuplicates(["vec_id"])
            .toArrow()
        )
        if queries.num_rows:
            ground_truth = materialize(
                _exact_neighbours(vectors, Vectors.of(queries), k)
            )
            n_hits += results.join(
                broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
            ).count()
            n_expected += ground_truth.count()
    return n_hits / n_expected if n_expected else 1.0


def _split_by_dimension(df: DataFrame) -> list[DataFrame]:
    """Split the valid vectors by dimension, most common first. Expects few distinct dimensions."""
    dimension_counts = (
        filter_valid_vectors(df).groupBy(F.size("embedding")).count().collect()
    )
    sorted_counts = sorted(dimension_counts, key=lambda row: (-row[1], row[0]))
    return [filter_valid_vectors(df, dimension) for dimension, _ in sorted_counts]


def _build_single_index(
    vectors: DataFrame, k: int, options: IndexOptions
) -> VectorIndex:
    vectors = _flag_excess_duplicates(vectors, k)
    searchable = vectors.filter("NOT surplus")
    n_vectors = searchable.count()
    n_lists = math.ceil(n_vectors / options.list_size)
    n_samples = min(n_lists * SAMPLES_PER_LIST, options.sample_size)
    n_lists = min(n_lists, math.ceil(n_samples / MIN_SAMPLES_PER_LIST))
    centroids = fit_balanced_centroids(
        _sample_by_hash(searchable, n_vectors, n_samples, seed=0).points, n_lists
    )

    def assign_lists(embeddings: pa.Array) -> pa.Array:
        assignments = assign_closure_lists(
            as_matrix(embeddings),
            centroids,
            options.max_replicas,
            options.boundary_ratio,
        )
        offsets = np.append(0, (assignments >= 0).sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), assignments[assignments >= 0]
        )

    list_ids = arrow_udf(assign_lists, "array<int>")("embedding")
    assigned = materialize(vectors.withColumn("lists", list_ids))
    postings = assigned.select(
        *vectors.columns, posexplode("lists").alias("replica", "list")
    )
    by_list = postings.filter("NOT surplus").groupBy("list")
    list_sizes, primary_counts = np.zeros((2, len(centroids)), np.int64)
    for list_id, *counts in by_list.agg(
        count("*"), expr("count_if(replica = 0)")
    ).collect():
        list_sizes[list_id], primary_counts[list_id] = counts

    # Training vectors pull their centroids closer and so need a larger ratio. Sample with a separate
    # seed so that the tuning queries contain the same fraction of them as real queries do.
    tuning_queries = _sample_by_hash(searchable, n_vectors, options.n_trials, seed=1)
    ratio = _tune_pruning_ratio(
        assigned.filter("NOT surplus"), centroids, tuning_queries, k, options
    )
    router = QueryRouter(
        CentroidGraph(centroids),
        ratio,
        primary_counts,
        _group_lists_by_size(list_sizes, options.tile_size),
    )
    return VectorIndex(postings, router, k, options.tile_size)


def _flag_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Flag duplicates beyond a vector's first `k` + 1 ids as `surplus`.

    To find the cutoff id, each task shuffles only its smallest ids per vector.
    """
    hashed = vectors.withColumn("digest", xxhash64("embedding"))
    rank = dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = hashed.select(
        "digest", col("vec_id").alias("first_surplus"), rank.alias("place")
    )
    cutoffs = ranked.filter(col("place") == k + 2).drop("place")
    joined = lookup_join(hashed, cutoffs, ["digest"], "left")
    return joined.selectExpr(
        "vec_id", "embedding", "(vec_id >= first_surplus) IS TRUE AS surplus"
    )


def _sample_by_hash(
    vectors: DataFrame, n_vectors: int, size: int, seed: int
) -> Vectors:
    """Sample the vectors with the smallest hashes, independently of partitioning.

    A prefilter on the hash keeps most other rows from being shuffled.
    """
    unit_hash = xxhash64(lit(seed), "vec_id", "embedding") / 2.0**64 + 0.5
    candidates = vectors.filter(unit_hash <= (1.1 * size + 100) / n_vectors)
    sample = candidates.orderBy(unit_hash).limit(size).toArrow()
    return Vectors.of(sample if sample.num_rows else vectors.limit(size).toArrow())


def _group_lists_by_size(list_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily pack consecutive lists into shards. An oversized list gets its own shard."""
    shard_ids, shard_id, shard_size = [], 0, 0
    for n_postings in list_sizes:
        if shard_size + n_postings > capacity:
            shard_id, shard_size = shard_id + 1, 0
        shard_ids.append(shard_id)
        shard_size += n_postings
    return np.array(shard_ids, np.int32)


def _exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries with a batched brute-force scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            pairs
            for batch in batches
            for pairs in find_candidate_pairs(queries, Vectors.of(batch), k)
        )
        return reduce_to_top_k(candidates, k)

    return _rank_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(scan_partition, PAIR_SCHEMA), k
    )


def _tune_pruning_ratio(
    assigned: DataFrame,
    centroids: np.ndarray,
    queries: Vectors,
    k: int,
    options: IndexOptions,
) -> float:
    """Return the smallest pruning ratio that achieves the target recall on `queries`."""
    ground_truth = broadcast(_exact_neighbours(assigned, queries, k))
    distances = {
        query_id: np.linalg.norm(centroids - query, axis=1)
        for query_id, query in zip(*queries)
    }
    neighbour_lists = (
        assigned.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("lists"))
    )
    required_ratios = [
        distances[query_id][list_ids].min() / min_distance
        for query_id, _, list_ids in neighbour_lists.collect()
        if (min_distance := distances[query_id].min())
    ]
    return float(
        np.quantile(required_ratios or [1.0], options.target_recall, method="higher")
    ) * (1 + 1e-9)


def _scan_lists(tile: pa.Table, k: int) -> Iterator[Pairs]:
    """Compare each posting list in a tile with the queries that probe it."""
    postings, probes = (
        tile.filter(tile[column].is_valid()) for column in ("list", "lists")
    )
    if not (postings.num_rows and probes.num_rows):
        return
    vectors = Vectors.of(postings)
    posting_list_ids = postings["list"].to_numpy()
    queries = Vectors.of(probes)
    probe_lists = probes["lists"].combine_chunks()
    query_indices = probe_lists.value_parent_indices().to_numpy()
    probed_list_ids = probe_lists.flatten().to_numpy()
    for list_id in np.intersect1d(posting_list_ids, probed_list_ids):
        list_queries = queries.take(query_indices[probed_list_ids == list_id])
        yield from find_candidate_pairs(
            list_queries, vectors.take(posting_list_ids == list_id), k
        )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    by_query = pairs.repartition("query_id")
    deduplicated = by_query.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(f"rank <= {k}")
