"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    min_by,
    struct,
)

from marketframe.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_hamming_edges,
)
from marketframe.llm.texts import map_document_text, text_hash, iter_word_blocks
from marketframe.operators.components import connected_components
from marketframe.operators.joins import lookup_join
from marketframe.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
LINKS_PER_TASK = 1_000_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the text's XXH64 shingle hashes as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by
    frequency. A text shorter than one shingle is hashed as a single shingle, and a text with no
    words returns 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for words in iter_word_blocks(
        text, lambda block: block.encode().lower().split(), shingle_words
    ):
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.

    Null, empty and blank texts have fingerprint 0 and form one group. Duplicate rows are
    preserved. Rows with a null id are grouped normally but never supply the `component_id`. Empty
    input gives empty output, and other columns are ignored. Texts of any length are hashed in
    full, block by block.
    """
    groups = _with_group_representatives(
        docs, col("doc_id"), shingle_words, max_distance, max_bucket
    )
    return groups.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with columns unchanged.

    Rows are grouped by text only, so different texts with the same id or a null id are evaluated
    independently. Null ids sort last. Ties are broken by text hash, then by the other columns.
    """
    # Wrapping the id in a struct makes comparisons and joins null-safe.
    row_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", text_hash())
    groups = _with_group_representatives(
        docs, row_key, shingle_words, max_distance, MAX_BUCKET_SIZE
    )
    key_counts = groups.groupBy("name", expr("name = leader").alias("stays")).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    keyed = docs.select(row_key.alias("name"), struct("*").alias("row"))
    flagged = lookup_join(keyed, duplicate_keys, ["name"], "left")
    deduped = flagged.filter("stays IS NULL").select("row")
    if duplicate_keys.filter("stays").count():
        first_row = min_by("row", col("row").dropFields("text").cast("string")).alias(
            "row"
        )
        deduped = deduped.union(
            flagged.filter("stays").groupBy("name").agg(first_row).select("row")
        )
    return deduped.select("row.*")


def _with_group_representatives(
    docs: DataFrame,
    name: Column,
    shingle_words: int,
    max_distance: int,
    max_bucket: int,
) -> DataFrame:
    """Return each row's key (`name`), `fingerprint` and its group's smallest key (`leader`)."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_words}")
    fingerprint = map_document_text(lambda text: simhash(text, shingle_words), "long")
    fingerprinted = materialize(
        docs.select(name.alias("name"), fingerprint.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("name").alias("first"), count("*").alias("n")
        )
    )
    components = _find_components(
        find_hamming_edges(distinct_fingerprints, max_distance, max_bucket)
    )

    # The lookup table only needs fingerprints that occur in multiple rows or have an edge.
    members = components.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    )
    duplicates = distinct_fingerprints.join(members.distinct(), "fingerprint", "left")
    duplicates = materialize(
        duplicates.filter("n > 1 OR root IS NOT NULL").select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    representatives = duplicates.groupBy("root").agg(F.min("first").alias("leader"))
    lookup_df = lookup_join(duplicates, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprinted, lookup_df, ["fingerprint"], "left").select(
        "name", "fingerprint", coalesce("leader", "name").alias("leader")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting edges per partition to save distributed rounds."""
    edges = materialize(edges)
    coalesced = edges.coalesce(1 + edges.count() // LINKS_PER_TASK)
    return connected_components(
        coalesced.mapInArrow(_contract_edges, "node long, root long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= LINKS_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
