"""Exact counts of selected phrases, computed in a single pass without shuffling the corpus.

The selection is broadcast as flags in a Bloom-filter-style hash table of bounded size. Collisions
only cause extra phrases to be counted, and because a collision affects every occurrence of a
phrase, those counts are exact too. Counts are always keyed by the phrase text, never by its hash.
"""

import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from enum import IntFlag

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18
MAX_BUFFERED_PHRASES = 1 << 19
FLAGS_PER_TASK = 1_000_000
SLOTS_PER_FLAG = 8
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_SPACE, _BREAK = b" \n"
_REPEATED_SPACES = re.compile(rb"  +")
_REST_OF_WORD = re.compile(rb"[^ \n]*")
# Odd 64-bit multipliers derived from the golden ratio and sqrt(3), one per table hash function.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBB67AE8584CAA73B], np.uint64)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class PhraseFlag(IntFlag):
    """Flags that record a phrase's status and whether to count it."""

    FREQUENT = 1
    """A word or bigram known to meet the minimum count."""
    UNEXPLORED = 2
    """A frequent word whose successors have not been counted yet."""
    WANTED = 4
    """A phrase to count."""
    GROWING = 8
    """A phrase whose one-word extensions are counted: rightward, and leftward unless a unigram."""


class WordBuffer:
    """Word offsets into a byte block of single-language text, with newlines ending segments."""

    def __init__(self, lang: str, block: bytes) -> None:
        self._seed = np.uint64(zlib.crc32(lang.encode()))
        self._padded = b"\n" + block + b"\n" * 8
        data = np.frombuffer(self._padded, np.uint8)
        is_separator = (data == _SPACE) | (data == _BREAK)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.has_next = (data[self._ends] == _SPACE) & ~is_separator[self._ends + 1]

    def hashes(self) -> np.ndarray:
        """Return a fast hash of each word's language, length, and first and last eight bytes."""
        uint64_windows = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=1
        )
        lengths = self._ends - self.starts
        hashes = (
            uint64_windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) * _HASH_MULTIPLIERS[0]
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] += uint64_windows[
            self._ends[long_words] - 8
        ] * _HASH_MULTIPLIERS[1] + lengths[long_words].astype(np.uint64)
        return (hashes ^ hashes >> np.uint64(32)) + self._seed

    def phrases(self, start_indices: np.ndarray, n_words: int) -> Iterator[pa.Array]:
        """Yield arrays of the `n_words`-word phrases starting at the given ascending word indices.

        Taking every `n_words`-th phrase rules out overlaps, so each subset can be read directly
        from the block's buffer as alternating phrases and gaps.
        """
        for disjoint_starts in (
            start_indices[shift::n_words]
            for shift in range(min(n_words, len(start_indices)))
        ):
            offsets = np.column_stack(
                (
                    self.starts[disjoint_starts],
                    self._ends[disjoint_starts + n_words - 1],
                )
            )
            buffers = pa.py_buffer(offsets), pa.py_buffer(self._padded)
            with_gaps = pa.LargeStringArray.from_buffers(offsets.size - 1, *buffers)
            yield with_gaps.take(np.arange(0, offsets.size, 2))


PhraseSelector = Callable[[WordBuffer], Iterator[tuple[np.ndarray, int]]]


def count_words(texts: DataFrame) -> DataFrame:
    """Return `lang`, `phrase` and `count` per word. The empty phrase holds each language's total."""
    return _count_selected_phrases(
        texts, lambda words: iter([(np.arange(len(words.starts)), 1)]), 1
    )


def count_marked(
    texts: DataFrame,
    marks: DataFrame,
    max_words: int,
    min_count: int,
    max_table_bytes: int,
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases selected by `marks` that reach `min_count`.

    `marks` has the columns `lang`, `phrase` and `mark`. Phrases containing a bigram known to be
    infrequent are pruned, so `marks` must include every frequent word, and every frequent bigram
    that does not start with an unexplored word.
    """
    flag_table = texts.sparkSession.sparkContext.broadcast(
        _build_flag_table(marks, max_table_bytes)
    )
    counts = _count_selected_phrases(
        texts,
        lambda words: _select_flagged_phrases(words, flag_table.value, max_words),
        max_words,
    )
    return counts.filter((col("count") >= min_count) & (col("phrase") != ""))


def _count_selected_phrases(
    texts: DataFrame, selector: PhraseSelector, max_words: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = defaultdict(list)
        n_buffered = 0
        word_totals = Counter()
        for lang, batch in _split_by_language(batches):
            for block, n_owned_bytes in _iter_blocks(
                _normalize_to_bytes(batch["text"]), max_words - 1
            ):
                words = WordBuffer(lang, block)
                n_owned_words = int(words.starts.searchsorted(n_owned_bytes, "right"))
                word_totals[lang] += n_owned_words
                for start_indices, n_words in selector(words):
                    buffered[lang] += words.phrases(
                        start_indices[: start_indices.searchsorted(n_owned_words)],
                        n_words,
                    )
                    n_buffered += len(start_indices)
                if n_buffered >= MAX_BUFFERED_PHRASES:
                    yield from _emit_phrase_counts(buffered)
                    buffered, n_buffered = defaultdict(list), 0
        yield from _emit_phrase_counts(buffered)
        yield from (
            _rows(lang, pa.array([""]), pa.array([n]))
            for lang, n in word_totals.items()
            if n
        )
        pa.default_memory_pool().release_unused()

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, phrase string, count long"
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _select_flagged_phrases(
    words: WordBuffer, flag_table: np.ndarray, max_words: int
) -> Iterator[tuple[np.ndarray, int]]:
    """For each phrase length, yield the starting word indices of the phrases to count."""
    word_hashes = words.hashes()
    flags = _lookup_flags(word_hashes, flag_table)
    is_frequent = _has_flag(flags, PhraseFlag.FREQUENT)
    is_growing = _has_flag(flags, PhraseFlag.GROWING)
    is_unexplored = _has_flag(flags, PhraseFlag.UNEXPLORED)
    can_extend = words.has_next & is_frequent & np.roll(is_frequent, -1)
    start_indices = np.arange(len(word_hashes))
    hashes = word_hashes
    for n_words in range(2, max_words + 1):
        extendable = np.flatnonzero(can_extend[start_indices + n_words - 2])
        start_indices = start_indices[extendable]
        hashes = _extend_hashes(
            hashes[extendable], word_hashes[start_indices + n_words - 1]
        )
        flags = _lookup_flags(hashes, flag_table)
        is_selected = _has_flag(flags, PhraseFlag.WANTED) | is_growing[start_indices]
        if n_words == 2:
            can_extend[start_indices] = is_unexplored[start_indices] | _has_flag(
                flags, PhraseFlag.FREQUENT
            )
        else:
            is_selected |= is_growing[start_indices + 1]
        yield start_indices[is_selected], n_words
        is_growing = np.zeros(len(word_hashes), bool)
        is_growing[start_indices] = _has_flag(flags, PhraseFlag.GROWING)


def _build_flag_table(marks: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a hash table with one byte of flags per slot.

    Spark aggregates the flags into longs, so the collected row count is bounded by the table size.
    """
    n_flags = marks.count()
    n_slots = 1 << max(3, min(SLOTS_PER_FLAG * 2 * n_flags, max_bytes).bit_length() - 1)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            for slots in _slot_indices(_hash_phrases(lang, batch["phrase"]), n_slots):
                bits = batch["mark"].to_numpy().astype(np.int64) << slots % 8 * 8
                yield pa.record_batch({"long": slots // 8, "bits": bits})

    slot_bits = marks.coalesce(1 + n_flags // FLAGS_PER_TASK).mapInArrow(
        assign_slots, "long long, bits long"
    )
    indices, bits = slot_bits.groupBy("long").agg(bit_or("bits")).toArrow().columns
    flag_table = np.zeros(n_slots // 8, "<i8")
    flag_table[indices.to_numpy()] = bits.to_numpy()
    return flag_table.view(np.uint8)


def _hash_phrases(lang: str, phrases: pa.Array) -> np.ndarray:
    words = WordBuffer(lang, _normalize_to_bytes(phrases))
    word_hashes = words.hashes()
    last_indices = np.flatnonzero(~words.has_next)
    cursors = np.append(0, last_indices[:-1] + 1)
    hashes = word_hashes[cursors]
    while len(unfinished := np.flatnonzero(cursors < last_indices)):
        cursors[unfinished] += 1
        hashes[unfinished] = _extend_hashes(
            hashes[unfinished], word_hashes[cursors[unfinished]]
        )
    return hashes


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _normalize_to_bytes(texts: pa.Array) -> bytes:
    return b"\n".join(texts.cast(pa.large_binary()).to_pylist()).translate(
        _NORMALIZATION_TABLE
    )


def _iter_blocks(data: bytes, n_lookahead_words: int) -> Iterator[tuple[bytes, int]]:
    """Yield bounded-size blocks with lookahead words, and each block's length without them."""
    is_space = np.frombuffer(data, np.uint8) == _SPACE
    if (is_space[1:] & is_space[:-1]).any():
        data = _REPEATED_SPACES.sub(b" ", data)
    start = 0
    lookahead = re.compile(rb"(?: [^ \n]+){0,%d}" % n_lookahead_words)
    while start < len(data):
        end = _REST_OF_WORD.match(data, start + BLOCK_BYTES).end()
        yield data[start : lookahead.match(data, end).end()], end - start
        start = end


def _emit_phrase_counts(
    phrases_by_lang: dict[str, list[pa.Array]],
) -> Iterator[pa.RecordBatch]:
    for lang, phrases in phrases_by_lang.items():
        if phrases:
            yield _rows(lang, *pa.chunked_array(phrases).value_counts().flatten())


def _rows(lang: str, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    langs = pa.repeat(lang, len(phrases))
    return pa.record_batch(
        {"lang": langs, "phrase": phrases.cast(pa.string()), "count": counts}
    )


def _extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    return hashes * _HASH_MULTIPLIERS[0] + next_word_hashes


def _slot_indices(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = np.uint64(65 - n_slots.bit_length())
    return [
        (hashes * multiplier >> shift).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _lookup_flags(hashes: np.ndarray, flag_table: np.ndarray) -> np.ndarray:
    first_slots, second_slots = _slot_indices(hashes, len(flag_table))
    return flag_table.take(first_slots) & flag_table.take(second_slots)


def _has_flag(marks: np.ndarray, flag: PhraseFlag) -> np.ndarray:
    return marks & np.uint8(flag) != 0
