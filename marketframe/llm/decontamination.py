"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item inside a long document has very low Jaccard similarity to it, so matching uses
containment instead. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, here in
powers of two. An item's signature consists of its smallest shingle hashes, with the length chosen
per partition so that a document at the threshold contains some of them. A document's signature
consists of its hashes up to the largest item signature hash, prefiltered with a Bloom filter built
from the item signatures.

The corpus is scanned once, and most clean documents are eliminated in that scan. The remaining
signatures are joined with the item signatures, and candidate pairs are verified by comparing the
actual words of their shingles.
"""

import math
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from marketframe.llm.bloom import MAX_BYTES, BloomFilter
from marketframe.llm.texts import document_text, map_document_text, iter_word_blocks
from marketframe.operators.joins import (
    fits_broadcast,
    lookup_join,
    split_join,
    shuffle_partition_count,
)
from marketframe.scratch import materialize

# Scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and the Han ideographs.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\U00020000-\U0003FFFF"
)
# Matching hashes required for a candidate pair, unless fewer shingles already meet the threshold.
MIN_SIGNATURE_MATCHES = 3
# Shingles found in more items than this are boilerplate, used in signatures only as a last resort.
COMMON_SHINGLE_ITEMS = 8
ITEM_CHARS_PER_ROW = 1 << 19
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_UNSPACED_RUN = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]+")
_WORD_BOUNDARY = re.compile(f"[ \t-\r{UNSPACED_SCRIPT_RANGES}]")
# An odd multiplier (the 64-bit golden ratio constant) that makes shingle hashes order-sensitive.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and search settings for contamination detection.

    Attributes:
        shingle_words: Words per shingle; a shorter item forms a single shingle. Words are
            lowercased runs of letters and digits, or single characters in scripts without spaces.
        threshold: The minimum fraction of an item's distinct shingles a document must contain.
        miss_chance: The maximum probability that candidate generation misses a pair at the
            threshold.
        min_item_words: Items with fewer words, such as a bare "yes", are skipped. Must not exceed
            `shingle_words`. The default excludes nothing.
        max_filter_bytes: The size limit of the Bloom filter. Setting it too low lets more
            documents through to the join but does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-9
    min_item_words: int = 1
    max_filter_bytes: int = MAX_BYTES

    def __post_init__(self) -> None:
        is_in_range = 0 < self.threshold <= 1 and 0 < self.miss_chance < 1
        if not (is_in_range and 1 <= self.min_item_words <= self.shingle_words):
            raise ValueError(f"impossible search: {self}")

    def signature_length(self, partition: int) -> int:
        """Return the signature length for items with 2^(partition - 1) to 2^partition - 1 shingles.

        A signature is a random sample of an item's shingles. It must be large enough that it is
        unlikely to fall almost entirely among the shingles a matching document may be missing.
        """
        size = 2**partition
        max_missing = math.ceil((1 - self.threshold) * size)

        def miss_probability(length: int) -> float:
            insufficient_matches = range(min(MIN_SIGNATURE_MATCHES, length + 1))
            sample_counts = (
                math.comb(size - max_missing, n) * math.comb(max_missing, length - n)
                for n in insufficient_matches
            )
            return sum(sample_counts) / math.comb(size, length)

        return next(
            (n for n in range(1, size) if miss_probability(n) <= self.miss_chance), size
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row for each document and benchmark item it contains.

    The output has `doc_id`, `item_id`, `n_shingles` and `containment`.

    Text that is null or has no words never matches. Long texts are searched in blocks without
    truncation. An item shorter than one shingle matches wherever its words appear consecutively.
    Duplicate items are deduplicated, duplicate documents are each reported, and null IDs are
    preserved. If either input is empty, so is the result. Extra columns are ignored.
    """
    items = materialize(_distinct_benchmark_items(benchmark))
    candidate_docs, leaks = _find_leaks(docs, items, config)
    matches = lookup_join(candidate_docs["doc_id", "digest"], leaks, ["digest"])
    with_item_ids = lookup_join(matches, items["item", "item_id"], ["item"])
    return with_item_ids.select("doc_id", "item_id", "n_shingles", "containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` matches, preserving all columns.

    If the contaminated digests are too large to broadcast, a Bloom filter limits the shuffle to
    rows that might be contaminated.
    """
    _, leaks = _find_leaks(docs, _distinct_benchmark_items(benchmark), config)
    contaminated = materialize(leaks.select("digest").distinct())
    keyed_docs = docs.select(struct("*").alias("row"), _text_digest().alias("digest"))
    if fits_broadcast(contaminated):
        return keyed_docs.join(broadcast(contaminated), "digest", "left_anti").select(
            "row.*"
        )

    digest_hash = xxhash64("digest").alias("hash")
    bloom_filter = BloomFilter.of(
        contaminated.select(digest_hash), config.max_filter_bytes
    )

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(np.arange(len(hashes)), bloom_filter.passing(hashes.to_numpy()))
        )

    is_candidate = arrow_udf(might_contain, "boolean")(digest_hash)
    false_positives = split_join(
        materialize(keyed_docs.filter(is_candidate)),
        contaminated,
        ["digest"],
        "left_anti",
    )
    return keyed_docs.filter(~is_candidate).unionByName(false_positives).select("row.*")


def build_item_signatures(
    item_texts: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per `item` and signature `hash`, with shingle `width` and matches `needed`.

    Signatures are capped at the length that guarantees detection: the number of shingles a matching
    document may be missing, plus the required matches. A signature that avoids common shingles is
    not a random sample, so it always uses that full length.
    """

    def hash_item(text: str) -> tuple[int, np.ndarray]:
        width = _shingle_width(text, config.shingle_words)
        return width, _unique_hashes(shingle_hashes(text, [width] if width else []))

    hashed_items = item_texts.select(
        "item",
        map_document_text(hash_item, "width int, hashes array<long>").alias("set"),
    )
    hashes = materialize(
        hashed_items.filter(col("set.width") >= config.min_item_words).select(
            "item", "set.width", F.size("set.hashes").alias("n"), explode("set.hashes")
        )
    ).withColumnRenamed("col", "hash")
    common_shingles = (
        hashes.groupBy("hash").count().filter(col("count") > COMMON_SHINGLE_ITEMS)
    )
    item_window = Window.partitionBy("item")
    ranked = lookup_join(hashes, common_shingles, ["hash"], "left").withColumns(
        {
            "place": row_number().over(item_window.orderBy("count", "hash")),
            "is_random": isnull(F.max("count").over(item_window)),
        }
    )
    # Subtract an epsilon so floating-point error cannot make this stricter than the exact check.
    min_shared = greatest(ceil(col("n") * config.threshold - 1e-6), lit(1))
    required_matches = least(min_shared, lit(MIN_SIGNATURE_MATCHES))
    lengths = lit([config.signature_length(partition) for partition in range(33)])
    sample_length = when(col("is_random"), lengths[F.length(F.bin("n"))])
    signatures = ranked.filter(
        col("place") <= least(sample_length, col("n") - min_shared + required_matches)
    )
    return signatures.select("hash", "item", "width", required_matches.alias("needed"))


def shingle_hashes(text: str, widths: Collection[int]) -> Iterator[np.ndarray]:
    """Yield chunks of signed hashes for all shingles of the given widths. Hashes may repeat."""
    max_width = max(widths, default=0)
    for words in (
        iter_word_blocks(text, _words, max_width, _WORD_BOUNDARY) if widths else ()
    ):
        word_hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
        hashes = np.zeros(len(words) + 1, np.uint64)
        for offset in range(max_width):
            hashes = (hashes[:-1] + word_hashes[offset:]) * _HASH_MULTIPLIER
            if offset + 1 in widths:
                yield hashes.view(np.int64)


def compute_containments(
    text: str, items: list[str], shingle_words: int
) -> list[tuple[int, float]]:
    """Return each item's distinct shingle count and the exact fraction of them found in `text`."""
    shingle_sets = [
        set(_iter_shingles(item, _shingle_width(item, shingle_words))) for item in items
    ]
    all_shingles, matched = set().union(*shingle_sets), set()
    for width in set(map(len, all_shingles)):
        matched |= all_shingles.intersection(_iter_shingles(text, width))
    return [
        (len(shingles), len(shingles & matched) / len(shingles))
        for shingles in shingle_sets
    ]


def _find_leaks(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a non-empty signature and the leaked items per text `digest`."""
    item_texts = materialize(items.select("item", "text").distinct())
    item_signatures = materialize(build_item_signatures(item_texts, config))
    doc_signature = map_document_text(
        _make_signature_fn(item_signatures, config), "array<long>"
    ).alias("signature")
    with_signatures = docs.select(
        "doc_id", document_text().alias("text"), doc_signature
    )
    candidate_docs = materialize(
        with_signatures.filter("size(signature) > 0").withColumn(
            "digest", _text_digest()
        )
    )

    probes = candidate_docs.select(
        "digest", explode("signature").alias("hash")
    ).distinct()
    match_counts = (
        lookup_join(probes, item_signatures, ["hash"])
        .groupBy("digest", "item", "needed")
        .count()
    )
    candidate_pairs = match_counts.filter("count >= needed").select("digest", "item")
    return candidate_docs, _verify_candidates(
        lookup_join(candidate_pairs, item_texts, ["item"]), candidate_docs, config
    )


def _make_signature_fn(
    item_signatures: DataFrame, config: ContaminationConfig
) -> Callable[[str], np.ndarray]:
    widths, max_hash = item_signatures.agg(collect_set("width"), F.max("hash")).first()
    bloom_filter = BloomFilter.of(item_signatures, config.max_filter_bytes)

    def compute_signature(text: str) -> np.ndarray:
        hashes_in_range = (
            hashes[hashes <= max_hash] for hashes in shingle_hashes(text, widths)
        )
        return _unique_hashes(
            hashes[bloom_filter.passing(hashes)] for hashes in hashes_in_range
        )

    return compute_signature


def _verify_candidates(
    candidate_pairs: DataFrame, candidate_docs: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Verify each distinct text against its candidate items, joined in batches of bounded size."""
    result_type = pa.list_(
        pa.struct({"n_shingles": pa.int64(), "containment": pa.float64()})
    )

    def score_batches(texts: pa.Array, batches: pa.Array) -> pa.Array:
        pairs = ((text.as_py(), batch.as_py()) for text, batch in zip(texts, batches))
        return pa.array(
            [compute_containments(*pair, config.shingle_words) for pair in pairs],
            result_type,
        )

    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("digest").orderBy("item")
    )
    with_batch_ids = candidate_pairs.withColumn(
        "number", floor(cumulative_chars / ITEM_CHARS_PER_ROW)
    )
    item_batch = collect_list(struct("item", "text")).alias("bundle")
    item_batches = (
        with_batch_ids.groupBy("digest", "number").agg(item_batch).hint("merge")
    )
    # Verification is expensive, so spread it across all shuffle partitions even for small inputs.
    doc_texts = (
        candidate_docs["digest", "text"]
        .distinct()
        .repartition(shuffle_partition_count(candidate_docs), "digest")
    )
    containment_udf = arrow_udf(
        score_batches, "array<struct<n_shingles: long, containment: double>>"
    )
    scored = doc_texts.join(item_batches, "digest").select(
        "digest", "bundle.item", containment_udf("text", "bundle.text").alias("share")
    )
    pairs = scored.select("digest", inline(arrays_zip("item", "share")))
    return pairs.select("digest", "item", "share.*").filter(
        col("containment") >= config.threshold
    )


def _distinct_benchmark_items(benchmark: DataFrame) -> DataFrame:
    columns = (
        col("item_id").cast("long"),
        _text_digest().alias("item"),
        document_text().alias("text"),
    )
    return benchmark.select(*columns).distinct()


def _text_digest() -> Column:
    return unhex(sha2(document_text(), 256))


def _words(text: str) -> list[bytes]:
    text = text.lower()
    if not text.isascii():
        text = _UNSPACED_RUN.sub(
            lambda match: f" {' '.join(match[0])} ", _NON_ASCII_SEPARATOR.sub(" ", text)
        )
    return text.encode().translate(_ASCII_SEPARATOR_TABLE).split()


def _shingle_width(text: str, shingle_words: int) -> int:
    first_block = next(
        iter_word_blocks(text, _words, shingle_words, _WORD_BOUNDARY), ()
    )
    return min(shingle_words, len(first_block))


def _iter_shingles(text: str, width: int) -> Iterator[tuple[bytes, ...]]:
    for words in iter_word_blocks(text, _words, width, _WORD_BOUNDARY):
        yield from zip(*(words[offset:] for offset in range(width)))


def _unique_hashes(chunks: Iterator[np.ndarray]) -> np.ndarray:
    hashes = np.concatenate([np.empty(0, np.int64), *chunks])
    return np.unique(hashes) if len(hashes) > 1 else hashes
