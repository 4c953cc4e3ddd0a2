"""Fund similarity: nearest neighbours by return correlation, and families of near duplicates.

Families are exact. The neighbour search is approximate and probes only the most likely cells, so
its cost is linear in the number of funds. Funds with identical returns are deduplicated before
any comparison, so even a very large group of duplicates costs no more than a few funds.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lit,
    row_number,
    sha2,
    zeroifnull,
)

from marketframe.models.cells import CELL_SIZE, Cells, Tile
from marketframe.operators.components import connected_components
from marketframe.operators.joins import lookup_join
from marketframe.scratch import materialize

TILE_SIZE = 2048
MIN_PROBES = 12
N_SAMPLE_QUERIES = 200
TARGET_RECALL = 0.96
CANDIDATE_SCHEMA = pa.schema(
    {
        "ticker": "string",
        "neighbour": "string",
        "correlation": "double",
        "cell": "int64",
    }
)
LINK_SCHEMA = pa.schema(
    {"ticker": pa.string(), "relative": pa.string(), "n_links": pa.int64()}
)


def similar_funds(
    vectors: DataFrame,
    count: int = 5,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the `count` other funds most correlated with each fund, within the cells it probes.

    Only `count` + 1 funds from each group of duplicates are searched, which is enough to fill any
    fund's results. The remaining duplicates get the group's first `count` funds as neighbours.
    """
    if vectors.isEmpty():
        schema = "ticker string, place int, neighbour string, correlation double"
        return vectors.sparkSession.createDataFrame([], schema)

    funds = _with_vector_hash(vectors)
    rank = row_number().over(Window.partitionBy("digest").orderBy("ticker"))
    representatives = materialize(
        funds.withColumn("place", rank).filter(col("place") <= count + 1)
    )
    first_duplicates = representatives.filter(col("place") <= count).select(
        "digest",
        "place",
        col("ticker").alias("neighbour"),
        lit(1.0).alias("correlation"),
    )
    extra_duplicates = funds.select("ticker", "digest").join(
        representatives, "ticker", "left_anti"
    )
    duplicate_matches = lookup_join(
        extra_duplicates, first_duplicates, ["digest"]
    ).drop("digest")

    index_vectors = representatives.select("ticker", "vector", lit(1).alias("n_copies"))
    cells = Cells.build(index_vectors, tile_size, cell_size)
    return (
        _find_nearest_neighbours(cells, plan_probes(cells, count), count)
        .drop("cell")
        .unionByName(duplicate_matches)
    )


def plan_probes(cells: Cells, count: int) -> DataFrame:
    """Assign each fund to the cells most likely to contain its `count` nearest neighbours.

    A fixed-size sample of funds is first searched exhaustively. If `MIN_PROBES` cells would miss
    the target recall on it, as when funds share no factors, all funds probe more cells.
    """
    n_cells = len(cells.shapes.sizes)
    n_probes = MIN_PROBES
    if n_cells > MIN_PROBES:
        sample = materialize(
            cells.members.orderBy(F.hash("ticker"), "ticker").limit(N_SAMPLE_QUERIES)
        )
        ground_truth = _find_nearest_neighbours(
            cells, cells.promising_visits(sample, n_cells, count), count
        )
        tickers, returns = zip(*sample.select("ticker", "vector").collect())
        cell_ranks = dict(
            zip(tickers, cells.shapes.preference(np.array(returns)).argsort(axis=1))
        )
        required_probes = [
            cell_ranks[row.ticker][row.cell] + 1 for row in ground_truth.collect()
        ]
        n_probes = max(
            n_probes, int(np.quantile(required_probes, TARGET_RECALL, method="higher"))
        )
    return cells.promising_visits(cells.members, n_probes, count)


def fund_families(
    vectors: DataFrame,
    threshold: float = 0.95,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group funds that are connected by correlations of at least `threshold`.

    Identical funds are deduplicated to their smallest ticker, which represents the whole group.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"the threshold must be a correlation: {threshold}")
    if vectors.isEmpty():
        schema = "ticker string, family string, family_size bigint, n_links bigint"
        return vectors.sparkSession.createDataFrame([], schema)

    funds = _with_vector_hash(vectors)
    representatives = materialize(
        funds.groupBy("digest").agg(
            F.min("ticker").alias("ticker"),
            first("vector").alias("vector"),
            F.count("*").alias("n_copies"),
        )
    )
    cells = Cells.build(representatives.drop("digest"), tile_size, cell_size)
    probes = cells.members.unionByName(cells.possible_visits(threshold))
    edges = materialize(
        cells.compare(probes, partial(_links, threshold=threshold), LINK_SCHEMA)
    )

    roots = connected_components(edges.select("ticker", "relative")).toDF(
        "ticker", "root"
    )
    degrees = edges.groupBy("ticker").agg(F.sum("n_links").alias("to_others"))
    assignments = materialize(
        representatives.join(roots, "ticker", "left")
        .join(degrees, "ticker", "left")
        .select(
            "digest",
            "n_copies",
            coalesce("root", "ticker").alias("family"),
            (zeroifnull("to_others") + col("n_copies") - 1).alias("n_links"),
        )
    )
    sizes = assignments.groupBy("family").agg(F.sum("n_copies").alias("family_size"))
    with_sizes = lookup_join(assignments, sizes, ["family"])
    all_funds = lookup_join(funds.select("ticker", "digest"), with_sizes, ["digest"])
    return all_funds.select("ticker", "family", "family_size", "n_links")


def _with_vector_hash(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("digest", sha2(col("vector").cast("string"), 256))


def _find_nearest_neighbours(cells: Cells, probes: DataFrame, count: int) -> DataFrame:
    candidates = cells.compare(
        probes, partial(_top_k_in_tile, count=count), CANDIDATE_SCHEMA
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("correlation"), "neighbour")
    rank = row_number().over(rank_window).alias("place")
    ranked = candidates.select("ticker", rank, "neighbour", "correlation", "cell")
    return ranked.filter(col("place") <= count)


def _top_k_in_tile(tile: Tile, count: int) -> dict[str, np.ndarray]:
    k = min(count, len(tile.members))
    top_idx = np.argpartition(tile.correlations, -k, axis=1)[:, -k:]
    values = np.take_along_axis(tile.correlations, top_idx, axis=1)
    is_valid = np.isfinite(values)
    return {
        "ticker": tile.visitors[is_valid.nonzero()[0]],
        "neighbour": tile.members[top_idx[is_valid]],
        "correlation": values[is_valid],
        "cell": np.full(is_valid.sum(), tile.cell),
    }


def _links(tile: Tile, threshold: float) -> dict[str, np.ndarray]:
    """Count a tile's edges, but emit only one per fund, which is enough to connect families."""
    adjacency = tile.correlations >= threshold
    roots = np.concatenate(_local_components(adjacency))
    # Probes from other cells run in one direction only, so count their edges for the members too.
    member_degrees = (tile.visitor_copies * tile.is_guest) @ adjacency
    degrees = np.append(adjacency @ tile.member_copies, member_degrees)
    has_edge = roots >= 0
    return {
        "ticker": np.concatenate([tile.visitors, tile.members])[has_edge],
        "relative": tile.visitors[roots[has_edge]],
        "n_links": degrees[has_edge],
    }


def _local_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the first row in its component, or -1 if it has no edges."""
    row_roots, col_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            reached_cols = adjacency[frontier].any(axis=0) & (col_roots < 0)
            col_roots[reached_cols] = root
            frontier = np.flatnonzero(
                adjacency[:, reached_cols].any(axis=1) & (row_roots < 0)
            )
    return row_roots, col_roots
