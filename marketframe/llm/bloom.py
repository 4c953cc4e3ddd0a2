"""A Bloom filter over 64-bit hashes, built with Spark and probed in Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, shiftright

BITS_PER_HASH = 64
N_PROBES = 8
MAX_BYTES = 1 << 26
# Double hashing: the lowest 30 bits give the first probe position and the next 30 the stride.
HALF_BITS = 30


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by the packed bit array `bits`.

    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, max_bytes: int = MAX_BYTES) -> "BloomFilter":
        """Build a filter from the `hash` column. The input is scanned twice."""
        target_bits = min(
            2 * BITS_PER_HASH * hashes_df.count(), 8 * max_bytes, 1 << HALF_BITS
        )
        mask = (1 << max(6, target_bits.bit_length() - 1)) - 1
        stride = f"(shiftright(hash, {HALF_BITS}) & {mask} | 1)"
        probes_df = hashes_df.select(
            "hash", explode(lit(list(range(N_PROBES)))).alias("probe")
        )
        positions_df = probes_df.selectExpr(
            f"((hash & {mask}) + probe * {stride}) & {mask} AS place"
        )
        by_word = positions_df.groupBy(shiftright("place", 6))
        word_indices, words = (
            by_word.agg(expr("bit_or(shiftleft(1L, place & 63))")).toArrow().columns
        )
        bits = np.zeros((mask + 1) // 64, "<i8")
        bits[word_indices.to_numpy()] = words.to_numpy()
        return cls(bits.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        mask = 8 * len(self.bits) - 1
        for probe in range(N_PROBES):
            positions = (hashes + probe * (hashes >> HALF_BITS | 1)) & mask
            is_set = self.bits[positions >> 3] >> (positions & 7) & 1 == 1
            indices, hashes = indices[is_set], hashes[is_set]
            if not len(indices):
                break
        return indices
