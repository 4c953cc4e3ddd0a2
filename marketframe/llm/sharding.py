"""Partition a corpus into equally sized shards of similar documents using a k-d tree.

Each node is split along its widest metadata dimension at the byte-weighted median, until each leaf
is the size of one shard. All nodes of a level are split together, and their medians are found by
histogram refinement, so a node's documents are never collected or sorted in one place.

Identical texts map to a single point in the tree. A heavy group (larger than half a shard) would
skew any nearby split, so it is assigned up front and the tree divides the remaining capacity.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DatetimeType, NumericType

from marketframe.operators.joins import lookup_join
from marketframe.operators.ranking import with_position
from marketframe.scratch import materialize, create_literal_df

DIMENSIONS = ("lang", "source", "n_chars")
# A sort key is a coordinate followed by a tiebreak hash, so a very common value can still be split.
COORDINATE_BITS = 20
TIEBREAK_BITS = 42
BINS_PER_PASS = 16_384
MIN_BINS_PER_NODE = 16
# The median search converges once its error is at most this fraction of a shard.
TOLERANCE = 0.001
# Duplicates that would skew a split by more than this fraction of a shard all go to the right child.
MAX_SPLIT_ERROR = 0.005
POINTS_PER_TASK = 100_000


class _SplitTolerance(NamedTuple):
    """Allowed split error in bytes: `usual` by default, `most` if the median is inside one key."""

    usual: float
    most: float


@dataclass
class _MedianSearch:
    """Search state for a node's median, which lies `wanted` bytes into the key range `low`..`high`.

    The right child receives the keys from `cut` upwards. While it has capacity (`room`), it also
    receives the heavy keys that were skipped (`passed`) because they straddled the median. Lighter
    keys up to `last` go to the left child to compensate.
    """

    axis: int
    wanted: int
    room: int
    low: int
    high: int
    last: int
    passed: list[int] = field(default_factory=list)
    cut: int | None = None

    def narrow(
        self, bins: list[tuple[int, int, int]], tolerance: _SplitTolerance
    ) -> None:
        """Narrow the range to the bin containing the median, and split there if within tolerance."""
        for self.low, self.high, bin_bytes in sorted(bins):
            if self.wanted <= bin_bytes:
                break
            self.wanted -= bin_bytes
        error = min(self.wanted, bin_bytes - self.wanted)
        if error > tolerance.usual and self.low < self.high:
            return
        if error > tolerance.most and bin_bytes <= self.room:
            self.passed.append(self.low)
            self.room, self.low, self.high = (
                self.room - bin_bytes,
                self.high + 1,
                self.last,
            )
        else:
            self.cut = self.low if 2 * self.wanted < bin_bytes else self.high + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, zero-based `shard` and `slot` in the shard.

    Pass exactly one of `n_shards` and `target_bytes`. `size` is the text's UTF-8 length plus 8
    bytes for the id, with null text treated as empty. Shard sizes deviate from the target by about
    one percent or by the size of the largest document. Identical texts, including duplicate rows,
    are co-located if they fit in one shard; larger groups fill whole shards and part of another.
    Co-location takes priority over balance, so some shards are oversized if there are more heavy
    groups than shards. Slots are consecutive and ordered by `doc_id`, nulls first, and each
    duplicate row gets its own slot. Empty input gives empty output, and other columns are ignored.

    Numeric and datetime dimensions preserve their order; other types only keep equal values
    together. Each dimension is min-max scaled over the corpus, with null and non-finite values
    mapped to the minimum.
    """
    if (n_shards is None) == (target_bytes is None) or (
        n_shards or target_bytes or 0
    ) < 1:
        raise ValueError(
            "give a positive value for exactly one of n_shards and target_bytes"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    coordinates = [
        _coordinate(docs, name).alias(axis) for name, axis in zip(dimensions, axes)
    ]
    rows = materialize(
        docs.select(
            *_identity_columns(), xxhash64(_text_bytes()).alias("tie"), *coordinates
        )
    )
    stats = rows.agg(count("*").alias("n_rows"), *_extent_aggregates(axes)).first()
    n_shards = n_shards or max(1, math.ceil((stats.bytes or 0) / target_bytes))
    shard_bytes = (stats.bytes or 0) / n_shards

    points = materialize(_build_sort_keys(rows, axes, stats, shard_bytes))
    heavy_points, loads = _assign_heavy_groups(
        points.filter("is_heavy"), n_shards, shard_bytes
    )
    capacities = _remaining_capacities(loads, stats.bytes or 0)
    # An internal node is identified by the index of its first shard.
    points = (
        points.filter("NOT is_heavy")
        .withColumn("shard", lit(0))
        .drop("tie", "is_heavy")
    )
    points = points.coalesce(1 + stats.n_rows // POINTS_PER_TASK)
    max_size = points.agg(F.max("size")).first()[0]
    nodes = {0: n_shards} if max_size else {}
    while nodes := {
        node_id: shard_count
        for node_id, shard_count in nodes.items()
        if shard_count > 1
    }:
        tolerance = _SplitTolerance(
            TOLERANCE * shard_bytes, max(MAX_SPLIT_ERROR * shard_bytes, max_size / 2)
        )
        points, nodes = _split_level(points, nodes, axes, capacities, tolerance)
    columns = ["doc_id", "size", "text_crc32", "shard"]
    assigned = points.select(columns).union(heavy_points.select(columns))
    ranked = with_position(assigned, ["shard"], ["doc_id", "text_crc32"])
    return ranked.select(*columns, col("position").alias("slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each `document` and `slot` to a new directory as sorted Parquet partitioned by shard."""

    def with_join_key(df: DataFrame, *payload: Column | str) -> DataFrame:
        return df.select(struct("doc_id", "size", "text_crc32").alias("key"), *payload)

    documents = with_join_key(
        docs.select(*_identity_columns(), struct("*").alias("document")), "document"
    )
    joined = with_join_key(assignment, "shard", "slot").join(
        documents.dropDuplicates(["key"]), "key"
    )
    joined.drop("key").orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _build_sort_keys(
    df: DataFrame, axes: list[str], stats: Row, shard_bytes: float
) -> DataFrame:
    """Convert each axis to a sort key shared by all duplicates of a text, and add `is_heavy`."""
    min_coordinates = array(*(F.min(axis) for axis in axes)).alias("corner")
    groups = df.groupBy("tie").agg(
        min_coordinates, F.sum("size").alias("bytes"), count("*").alias("n")
    )
    new_columns = {"is_heavy": coalesce("bytes", "size") > shard_bytes / 2}
    for index, axis in enumerate(axes):
        low = stats.lows[index] or 0.0
        high = stats.highs[index] or 0.0
        value = coalesce(col("corner")[index], axis)
        normalized = zeroifnull(
            try_divide(value / 2 - low / 2, lit(high / 2 - low / 2))
        )
        coordinate = floor(normalized * (2**COORDINATE_BITS - 1))
        new_columns[axis] = shiftleft(coordinate, TIEBREAK_BITS) + pmod(
            "tie", lit(2**TIEBREAK_BITS)
        )
    joined = lookup_join(df, groups.filter("n > 1").drop("n"), ["tie"], "left")
    return joined.withColumns(new_columns).drop("corner", "bytes")


def _assign_heavy_groups(
    points: DataFrame, n_shards: int, shard_bytes: float
) -> tuple[DataFrame, list[int]]:
    """Split heavy groups into parts of at most one shard and assign each to the least-loaded shard.

    Returns the rows with their `shard`, and each shard's load in bytes. There are fewer than two
    parts per shard.
    """
    if points.isEmpty():
        return points.withColumn("shard", lit(0)), [0] * n_shards
    part_index = floor(col("position") * col("size") / shard_bytes)
    with_parts = with_position(points, ["tie"], ["doc_id"]).withColumn(
        "part", part_index
    )
    parts = (
        with_parts.groupBy("tie", "part").agg(F.sum("size").alias("bytes")).collect()
    )
    load_heap = [(0, shard) for shard in range(n_shards)]
    assignments = []
    for *key, part_bytes in sorted(parts, key=lambda part: (-part.bytes, *part)):
        load, shard = heapq.heappop(load_heap)
        heapq.heappush(load_heap, (load + part_bytes, shard))
        assignments.append((*key, shard))
    lookup_df = create_literal_df(
        points.sparkSession, assignments, "tie long, part long, shard int"
    )
    shard_loads = sorted(load_heap, key=lambda entry: entry[1])
    return with_parts.join(broadcast(lookup_df), ["tie", "part"]), [
        load for load, _ in shard_loads
    ]


def _remaining_capacities(loads: list[int], n_bytes: int) -> list[float]:
    """Return the bytes to add to each shard so that all but the overloaded ones end up equal."""
    eligible_loads = sorted(loads)
    while eligible_loads[-1] > n_bytes / len(eligible_loads):
        n_bytes -= eligible_loads.pop()
    return [max(0.0, n_bytes / len(eligible_loads) - load) for load in loads]


def _split_level(
    points: DataFrame,
    nodes: dict[int, int],
    axes: list[str],
    capacities: list[float],
    tolerance: _SplitTolerance,
) -> tuple[DataFrame, dict[int, int]]:
    """Split every node in two, in proportion to the remaining capacity of its children."""
    searches, children = {}, {}
    for node in points.groupBy("shard").agg(*_extent_aggregates(axes)).collect():
        if shard_count := nodes.get(node.shard):
            widths = [
                (hi >> TIEBREAK_BITS) - (lo >> TIEBREAK_BITS)
                for lo, hi in zip(node.lows, node.highs)
            ]
            axis = widths.index(max(widths))
            n_left = shard_count // 2
            node_capacities = capacities[node.shard : node.shard + shard_count]
            left_bytes = round(
                node.bytes * sum(node_capacities[:n_left]) / sum(node_capacities)
            )
            low, high = node.lows[axis], node.highs[axis]
            searches[node.shard] = _MedianSearch(
                axis, left_bytes, node.bytes - left_bytes, low, high, high
            )
            children |= {node.shard: n_left, node.shard + n_left: shard_count - n_left}
    while pending := {
        node_id: search for node_id, search in searches.items() if search.cut is None
    }:
        for node_id, bins in _compute_histograms(points, pending, axes).items():
            pending[node_id].narrow(bins, tolerance)

    splits = create_literal_df(
        points.sparkSession,
        (
            (
                node_id,
                node_id + nodes[node_id] // 2,
                search.axis,
                search.cut,
                search.passed,
            )
            for node_id, search in searches.items()
        ),
        "left int, right int, axis int, cut long, passed array<long>",
    )
    joined = points.join(broadcast(splits), col("shard") == col("left"), "left")
    sort_key = array(*axes)[col("axis")]
    right_shard = when(
        (sort_key >= col("cut")) | array_contains("passed", sort_key), col("right")
    )
    reassigned = joined.withColumn("shard", coalesce(right_shard, "shard")).select(
        points.columns
    )
    return materialize(reassigned), children


def _compute_histograms(
    points: DataFrame, searches: dict[int, _MedianSearch], axes: list[str]
) -> dict[int, list[tuple[int, int, int]]]:
    """Return (min key, max key, total bytes) for each bin in each node's current search range."""
    n_bins = max(MIN_BINS_PER_NODE, BINS_PER_PASS // len(searches))
    ranges = create_literal_df(
        points.sparkSession,
        (
            (node_id, search.axis, search.low, search.high)
            for node_id, search in searches.items()
        ),
        "shard int, axis int, low long, high long",
    )
    keyed = points.join(broadcast(ranges), "shard")
    keyed = keyed.withColumn("key", array(*axes)[col("axis")]).filter(
        "key BETWEEN low AND high"
    )
    binned = keyed.groupBy(
        "shard", expr(f"(key - low) div ((high - low) div {n_bins} + 1)")
    )
    histograms = defaultdict(list)
    for node_id, _, *bin_stats in binned.agg(
        F.min("key"), F.max("key"), F.sum("size")
    ).collect():
        histograms[node_id].append(tuple(bin_stats))
    return histograms


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _identity_columns() -> list[Column]:
    size = octet_length(_text_bytes()).cast("long") + 8
    return [col("doc_id"), size.alias("size"), crc32(_text_bytes()).alias("text_crc32")]


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    value = col(col_name)
    data_type = docs.schema[col_name].dataType
    if isinstance(data_type, DatetimeType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    value = value.cast("double")
    return when(F.abs(value) < math.inf, value)


def _extent_aggregates(axes: list[str]) -> list[Column]:
    lows = array(*map(F.min, axes))
    highs = array(*map(F.max, axes))
    return [F.sum("size").alias("bytes"), lows.alias("lows"), highs.alias("highs")]
