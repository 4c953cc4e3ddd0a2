"""Link similar 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum
to d - m + 1. Any two fingerprints within Hamming distance d are then within the threshold in at
least one part. This holds for every such allocation, so each fingerprint uses the one with the
fewest estimated candidates: it skips parts where its value is common and uses a larger search
radius in others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    when,
)

from marketframe.operators.joins import fits_broadcast, lookup_join
from marketframe.scratch import materialize

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 128
HISTOGRAM_BINS = 65_521
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 4
FINGERPRINTS_PER_TASK = 50_000
LOOKUPS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, with frequency estimates for their values in the corpus.

    Attributes:
        mask: The bit mask, as a signed long.
        rings: For each distance from 0, all XOR masks that flip exactly that many of the bits.
        frequency: For each histogram bin, the expected number of fingerprints per value.
    """

    mask: int
    rings: list[np.ndarray]
    frequency: np.ndarray

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe and candidate cost by threshold (rows, from -1) and fingerprint."""
        values = (fingerprints & self.mask)[:, None]
        cost_by_distance = [
            self.frequency[(values ^ flip_masks) % HISTOGRAM_BINS].sum(axis=1)
            + PROBE_COST * len(flip_masks)
            for flip_masks in self.rings
        ]
        return np.cumsum([np.zeros(len(fingerprints)), *cost_by_distance], axis=0)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket: int = MAX_BUCKET_SIZE,
    n_parts: int | None = None,
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) between fingerprints within `max_distance` bits.

    Not every such pair is returned, but the edges yield the same connected components.

    The input must contain distinct `fingerprint` values and is scanned several times. No probe is
    compared with more than `max_bucket` candidates: fingerprints that belong to or probe a larger
    bucket are linked by an exact fallback that avoids pairwise comparison. `n_parts` affects only
    performance and by default is derived from the number of fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}: {max_distance}"
        )
    n_rows = fingerprints.count()
    fingerprints = fingerprints.select("fingerprint").coalesce(
        1 + n_rows // FINGERPRINTS_PER_TASK
    )
    bit_groups = group_bits(
        _bit_correlations(fingerprints, n_rows),
        n_parts or choose_num_parts(n_rows, max_distance),
    )
    values = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in bit_groups)
    )
    index = fingerprints.select(
        posexplode(values).alias("part", "value"), "fingerprint"
    )
    max_radius = math.ceil((max_distance + 1) / len(bit_groups))
    parts = [
        BitPartition(
            _bit_mask(bits),
            _flip_masks_by_distance(bits, min(max_radius, max_distance)),
            frequency,
        )
        for bits, frequency in zip(
            bit_groups, _estimate_frequencies(index, bit_groups, n_rows)
        )
    ]
    probes = fingerprints.mapInArrow(
        lambda batches: _generate_probes(batches, parts, max_distance),
        "part int, value long, fingerprint long",
    )

    bucket_sizes = index.groupBy("part", "value").count()
    hot_buckets = materialize(bucket_sizes.filter(col("count") > max_bucket))
    if not hot_buckets.count():
        return _verify_probes(probes, index, max_distance)
    entries = index.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True))
    )
    entries = lookup_join(entries, hot_buckets, ["part", "value"], "left")
    if not fits_broadcast(hot_buckets):
        # Recomputing entries is cheaper than materializing them, unless the join needs a shuffle.
        entries = materialize(entries)
    regular_entries = entries.filter("count IS NULL")
    edges = _verify_probes(
        regular_entries.filter("is_probe"),
        regular_entries.filter("NOT is_probe"),
        max_distance,
    )
    hot_fingerprints = (
        entries.filter("count IS NOT NULL").select("fingerprint").distinct()
    )
    return edges.unionByName(_link_via_midpoints(hot_fingerprints, max_distance))


def choose_num_parts(n_rows: int, max_distance: int) -> int:
    """Return the lowest-cost number of parts for `n_rows` uniformly distributed fingerprints.

    Larger inputs favour fewer, wider parts, which have smaller buckets.
    """

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        n_probes = sum(
            math.comb(width, step // n_parts) for step in range(max_distance + 1)
        )
        return PROBE_COST * n_parts + n_probes * (PROBE_COST + n_rows / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily keeping correlated bits together.

    This concentrates skew in a few parts, which fingerprints with a common value can skip.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_parts in range(n_parts, 0, -1):
        size = len(unassigned) // remaining_parts
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds per part (rows) and fingerprint by dynamic programming.

    `costs[part][threshold + 1]` holds one cost per fingerprint. The parts share a budget of
    `max_distance + 1` units, of which a threshold t consumes t + 1.
    """
    n_units = max_distance + 1
    fingerprint_idx = np.arange(costs[0].shape[1])
    min_costs = np.full((n_units + 1, len(fingerprint_idx)), np.inf)
    min_costs[0], backpointers = 0, []
    for part_costs in costs:
        candidate_costs = np.full((len(part_costs), *min_costs.shape), np.inf)
        for units in range(len(part_costs)):
            candidate_costs[units, units:] = (
                min_costs[: n_units + 1 - units] + part_costs[units]
            )
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))

    remaining_units = np.full(len(fingerprint_idx), n_units)
    thresholds = []
    for backpointer in reversed(backpointers):
        units = backpointer[remaining_units, fingerprint_idx]
        thresholds.append(units - 1)
        remaining_units -= units
    return np.array(thresholds[::-1])


def _bit_correlations(fingerprints: DataFrame, n_rows: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            raw_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
            bits = (
                np.unpackbits(raw_bytes, bitorder="little")
                .reshape(-1, FINGERPRINT_BITS)
                .astype(float)
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {
                "pair": np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS),
                "n": cooccurrences.ravel(),
            }
        )

    partial_counts = fingerprints.mapInArrow(count_bit_pairs, "pair long, n double")
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for pair, n in partial_counts.groupBy("pair").sum("n").collect():
        joint_probs.flat[pair] = n / max(n_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _estimate_frequencies(
    index: DataFrame, bit_groups: list[list[int]], n_rows: int
) -> np.ndarray:
    """Estimate value frequencies as a uniform baseline plus any significant excess in each bin."""
    mean = n_rows / HISTOGRAM_BINS
    histogram = index.groupBy("part", pmod("value", lit(HISTOGRAM_BINS))).count()
    frequencies = np.array(
        [np.full(HISTOGRAM_BINS, n_rows / 2 ** len(bits)) for bits in bit_groups]
    )
    for part_idx, bin_idx, count in histogram.filter(
        col("count") > mean + 4 * math.sqrt(mean) + 1
    ).collect():
        frequencies[part_idx, bin_idx] += count - mean
    return frequencies


def _generate_probes(
    batches: Iterator[pa.RecordBatch], parts: list[BitPartition], max_distance: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = 1 + LOOKUPS_PER_STEP // max(
        len(flip_masks) for part in parts for flip_masks in part.rings
    )
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            fingerprints = batch["fingerprint"][start : start + chunk_size].to_numpy()
            costs = [part.costs(fingerprints) for part in parts]
            thresholds = allocate_thresholds(costs, max_distance)
            for part_idx, part in enumerate(parts):
                for distance, flip_masks in enumerate(part.rings):
                    queries = fingerprints[thresholds[part_idx] >= distance]
                    columns = {
                        "part": np.full(
                            len(queries) * len(flip_masks), part_idx, np.int32
                        ),
                        "value": ((queries & part.mask)[:, None] ^ flip_masks).ravel(),
                        "fingerprint": queries.repeat(len(flip_masks)),
                    }
                    yield pa.record_batch(columns)


def _verify_probes(probes: DataFrame, index: DataFrame, max_distance: int) -> DataFrame:
    candidates = index.select("part", "value", col("fingerprint").alias("other"))
    is_within_distance = (
        f"other < fingerprint AND bit_count(fingerprint ^ other) <= {max_distance}"
    )
    return (
        probes.join(candidates, ["part", "value"])
        .filter(is_within_distance)
        .select("fingerprint", "other")
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link densely clustered fingerprints by grouping on the bit patterns halfway between them.

    Every fingerprint in a midpoint's group is within `max_distance` of any member at most
    `max_distance // 2` bits from the midpoint, so one edge per member is sufficient. With a
    `max_distance` of two, a group has at most 65 fingerprints.
    """
    flip_masks = np.concatenate(
        _flip_masks_by_distance(
            list(range(FINGERPRINT_BITS)), math.ceil(max_distance / 2)
        )
    )
    exploded = fingerprints.select(
        "fingerprint", explode(lit(flip_masks)).alias("flip")
    )
    representative = when(bit_count("flip") <= max_distance // 2, col("fingerprint"))
    midpoint_window = Window.partitionBy(expr("fingerprint ^ flip"))
    edges = exploded.select(
        "fingerprint", F.min(representative).over(midpoint_window).alias("other")
    )
    return edges.filter("fingerprint != other")


def _bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _flip_masks_by_distance(bits: list[int], radius: int) -> list[np.ndarray]:
    return [
        np.fromiter(map(_bit_mask, combinations(bits, n)), np.int64)
        for n in range(radius + 1)
    ]
