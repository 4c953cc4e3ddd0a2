"""A spatial index over return vectors that limits comparisons to potentially similar funds.

Each unit vector is reduced to a sketch: its leading principal coordinates plus the residual norm.
The distance between two sketches is a lower bound on the distance between their vectors, so
pruning on sketches produces no false negatives. Pivots are fitted by recursively bisecting a
sample of the sketches along its principal axis, and each fund is assigned to the cell of its
nearest pivot. Comparisons run in tiles of bounded size, with one matrix product per tile, and
each task emits only the per-tile results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketframe.models.algebra import as_matrix, map_vectors
from marketframe.models.vectors import principal_axes, unit_vectors, vector_shape
from marketframe.scratch import materialize

SKETCH_DIMENSIONS = 24
CELL_SIZE = 256
MIN_CELLS = 4
# Cell size stays constant up to eight million funds, at which point the index takes 20 MB per task.
MAX_CELLS = 32_768
SAMPLES_PER_CELL = 16
MAX_BOUNDS_PER_BATCH = 1 << 21
ROUNDING_MARGIN = 1e-6


class Tile(NamedTuple):
    """A block of correlations between query funds (`visitors`) and `members` of one `cell`.

    Both sides hold tickers and the number of funds each ticker represents. `is_guest` flags query
    funds that are assigned to another cell. Self-pairs are set to -inf in `correlations`.
    """

    cell: int
    visitors: np.ndarray
    visitor_copies: np.ndarray
    is_guest: np.ndarray
    members: np.ndarray
    member_copies: np.ndarray
    correlations: np.ndarray


class CellIndex(NamedTuple):
    """The projection axes of the sketches, and each cell's pivot, size and bounding box."""

    axes: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def preference(self, returns: np.ndarray) -> np.ndarray:
        """Rank all cells for each fund by descending expected correlation with their members."""
        expected_corr = unit_vectors(returns) @ self.axes @ self.pivots[:, :-1].T
        return np.argsort(
            np.where(self.sizes > 0, -expected_corr, np.inf), axis=1, kind="stable"
        )

    def best_possible(self, returns: np.ndarray) -> np.ndarray:
        """Return an upper bound on each fund's correlation with any member of each cell."""
        squared_distances = np.zeros((len(returns), len(self.sizes)))
        for coord, low, high in zip(
            _project_returns(returns, self.axes).T, self.lows.T, self.highs.T
        ):
            squared_distances += (
                np.clip(coord[:, None], low, high) - coord[:, None]
            ) ** 2
        return np.where(self.sizes > 0, 1 - squared_distances / 2, -np.inf)


TileProcessor = Callable[[Tile], dict[str, np.ndarray]]


@dataclass(frozen=True)
class Cells:
    """Funds partitioned into cells, together with the cell index.

    `members` has `ticker`, `vector`, `n_copies` and the assigned cell in both `home` and `cell`.
    """

    members: DataFrame
    shapes: CellIndex
    tile_size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, tile_size: int, cell_size: int = CELL_SIZE
    ) -> "Cells":
        """Index non-empty `vectors`, fitting the pivots to a sample selected by ticker hash."""
        n_funds, n_dims = vector_shape(vectors)
        axes = principal_axes(vectors, n_dims)[1][:, :SKETCH_DIMENSIONS]
        n_cells = min(
            max(math.ceil(n_funds / cell_size), MIN_CELLS), MAX_CELLS, n_funds
        )
        tickers_df = vectors.select("ticker").orderBy(xxhash64("ticker"), "ticker")
        sample_df = vectors.join(
            broadcast(tickers_df.limit(SAMPLES_PER_CELL * n_cells)), "ticker"
        )
        sketches_df = sample_df.select(
            "ticker", map_vectors(lambda returns: _project_returns(returns, axes))
        )
        pivots = np.array(
            _bisect_centroids(
                as_matrix(sketches_df.toArrow().sort_by("ticker")[1]), n_cells
            )
        )

        def assign_cells(returns: np.ndarray) -> np.ndarray:
            sketches = _project_returns(returns, axes)
            cell_ids = [
                ((pivots**2).sum(axis=1) - 2 * sketches[batch] @ pivots.T).argmin(
                    axis=1
                )
                for batch in _batch_slices(len(sketches), n_cells)
            ]
            return np.column_stack([sketches, np.concatenate(cell_ids)])

        assigned_df = vectors.withColumn("place", map_vectors(assign_cells))
        members_df = materialize(
            assigned_df.withColumn("home", element_at("place", -1).cast("int"))
        )
        coordinates = [col("place")[axis] for axis in range(pivots.shape[1])]
        bounds = (array(*map(agg_fn, coordinates)) for agg_fn in (F.min, F.max))
        stats = members_df.groupBy("home").agg(count("*"), *bounds).toArrow()
        sizes, (lows, highs) = np.zeros(n_cells, int), np.zeros((2, *pivots.shape))
        nonempty = stats[0].to_numpy()
        sizes[nonempty], lows[nonempty], highs[nonempty] = (
            stats[1],
            as_matrix(stats[2]),
            as_matrix(stats[3]),
        )
        members_df = members_df.drop("place").withColumn("cell", col("home"))
        return cls(members_df, CellIndex(axes, pivots, sizes, lows, highs), tile_size)

    def possible_visits(self, min_correlation: float) -> DataFrame:
        """Replicate members to each higher-numbered cell where `min_correlation` may be reached.

        Two funds from different cells are therefore compared only once, in the higher-numbered one.
        """
        index = self.shapes

        def select_cells(returns: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
            is_higher_cell = np.arange(len(index.sizes)) > home_cells[:, None]
            return is_higher_cell & (
                index.best_possible(returns) >= min_correlation - ROUNDING_MARGIN
            )

        return self._visits(self.members, select_cells)

    def promising_visits(
        self, funds_df: DataFrame, n_probes: int, min_candidates: int
    ) -> DataFrame:
        """Replicate the given members to their own cell and their `n_probes` top-ranked cells.

        More cells are probed only if those hold fewer than `min_candidates` other funds.
        """
        index = self.shapes

        def select_cells(returns: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
            ranking = index.preference(returns)
            n_preceding = index.sizes[ranking].cumsum(axis=1) - index.sizes[ranking]
            should_probe = (np.arange(ranking.shape[1]) < n_probes) | (
                n_preceding <= min_candidates
            )
            mask = np.empty_like(should_probe)
            np.put_along_axis(
                mask, ranking, should_probe | (ranking == home_cells[:, None]), axis=1
            )
            return mask

        return self._visits(funds_df, select_cells)

    def compare(
        self, queries_df: DataFrame, processor: TileProcessor, schema: pa.Schema
    ) -> DataFrame:
        """Correlate query funds with the members of their `cell` and run `processor` on each tile.

        Large cells are split on both sides, so a tile has at most about `tile_size` funds per side.
        """

        def count_splits(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(count("*") / self.tile_size).alias(output_col)
            )

        # One row per cell, so it is safe to broadcast.
        grid_df = count_splits(queries_df, "n_rows").join(
            count_splits(self.members, "n_columns"), "cell"
        )
        grid_df = broadcast(materialize(grid_df))

        def assign_tiles(
            df: DataFrame, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return df.join(grid_df, "cell").select(
                "cell",
                "ticker",
                "vector",
                "n_copies",
                "home",
                lit(hash_axis == "row").alias("is_visitor"),
                pmod(xxhash64("ticker"), col(f"n_{hash_axis}s")).alias(hash_axis),
                explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1)).alias(
                    replicate_axis
                ),
            )

        def process_group(tile: pa.Table) -> pa.Table:
            return _process_tile(tile, processor, schema)

        tiles_df = assign_tiles(queries_df, "row", "column").unionByName(
            assign_tiles(self.members, "column", "row")
        )
        by_tile = tiles_df.groupBy("cell", "row", "column")
        return by_tile.applyInArrow(process_group, from_arrow_schema(schema))

    def _visits(
        self,
        funds_df: DataFrame,
        select_cells: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        n_cells = len(self.shapes.sizes)

        @arrow_udf("array<int>")
        def get_probe_cells(vectors: pa.Array, home_cells: pa.Array) -> pa.Array:
            returns, home_cells = as_matrix(vectors), home_cells.to_numpy()
            masks = (
                select_cells(returns[batch], home_cells[batch])
                for batch in _batch_slices(len(home_cells), n_cells)
            )
            cell_ids = [
                np.flatnonzero(fund_mask) for mask in masks for fund_mask in mask
            ]
            return pa.array(cell_ids).cast(pa.list_(pa.int32()))

        return funds_df.withColumn("cell", explode(get_probe_cells("vector", "home")))


def _process_tile(
    tile: pa.Table, processor: TileProcessor, schema: pa.Schema
) -> pa.Table:
    is_query = tile["is_visitor"].to_numpy()
    if is_query.all() or not is_query.any():
        return schema.empty_table()
    normalized = unit_vectors(as_matrix(tile["vector"]))
    tickers = tile["ticker"].to_numpy()
    queries = tickers[is_query]
    members = tickers[~is_query]
    correlations = np.clip(normalized[is_query] @ normalized[~is_query].T, -1, 1)
    _, self_rows, self_cols = np.intersect1d(queries, members, return_indices=True)
    correlations[self_rows, self_cols] = -np.inf
    cell = tile["cell"][0].as_py()
    n_copies = tile["n_copies"].to_numpy()
    is_cross_cell = tile["home"].to_numpy()[is_query] != cell
    tile_fields = (
        queries,
        n_copies[is_query],
        is_cross_cell,
        members,
        n_copies[~is_query],
    )
    return pa.table(processor(Tile(cell, *tile_fields, correlations)), schema)


def _project_returns(returns: np.ndarray, axes: np.ndarray) -> np.ndarray:
    normalized = unit_vectors(returns)
    projected = normalized @ axes
    return np.column_stack(
        [projected, np.linalg.norm(normalized - projected @ axes.T, axis=1)]
    )


def _bisect_centroids(points: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return centroids of equal-sized groups, split recursively along their principal axis."""
    centroid = points.mean(axis=0)
    if n_cells == 1:
        return [centroid]
    centred = points - centroid
    sorted_points = points[
        np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    ]
    n_left = n_cells // 2
    split = len(points) * n_left // n_cells
    return _bisect_centroids(sorted_points[:split], n_left) + _bisect_centroids(
        sorted_points[split:], n_cells - n_left
    )


def _batch_slices(n_funds: int, n_cells: int) -> list[slice]:
    batch_size = 1 + MAX_BOUNDS_PER_BATCH // n_cells
    return [slice(start, start + batch_size) for start in range(0, n_funds, batch_size)]
