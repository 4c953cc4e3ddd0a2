"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so packing is planned on a histogram of piece lengths.
The histogram and the plan are bounded by the sequence capacity regardless of corpus size, while
still allowing any two pieces to share a sequence.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from marketframe.llm.texts import document_text
from marketframe.llm.token_counts import CHUNK_CHARS, OVERLAP_CHARS, iter_spliced_ids
from marketframe.llm.tokenizer import TOKEN_ID_DTYPE, CachingEncoder, TokenizerFile
from marketframe.operators.ranking import with_position
from marketframe.scratch import materialize, create_literal_df

SEQUENCE_CAPACITY = 4096
PIECES_PER_BATCH = 1024
MAX_UNSPLICED_BYTES = 1 << 18
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPE = pa.struct(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian uint32 values. Only a document's last piece can be short. A null or
    empty text yields just the EOS token, and duplicate rows yield duplicate pieces. Null ids pass
    through, empty input gives empty output, and other columns are ignored.

    Very long texts are encoded in spliced chunks, as in `token_counts`, and their pieces are
    streamed out as they fill. Tokenizer memory then scales only with the longest single word.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive: {capacity}")
    file = TokenizerFile(tokenizer_file)
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    eos_bytes = eos_id.to_bytes(bytes_per_token, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, pieces = CachingEncoder(file), []
        for batch in batches:
            for doc_id, chunks in zip(
                batch["doc_id"], _encode_id_chunks(encoder, file, batch["text"])
            ):
                for piece_index, piece_bytes in enumerate(
                    _rechunk_bytes(
                        chain(chunks, [eos_bytes]), capacity * bytes_per_token
                    )
                ):
                    metadata = (
                        piece_index,
                        piece_index * capacity,
                        len(piece_bytes) // bytes_per_token,
                    )
                    pieces.append((doc_id.as_py(), *metadata, piece_bytes))
                    if len(pieces) == PIECES_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(pieces, _PIECE_TYPE)
                        )
                        pieces = []
        yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))

    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are preserved,
    but any existing `sequence_id` and `offset` are replaced. Pieces of equal length are placed in
    `doc_id`, `piece` order and numbered with a distributed sort, so skew in the length
    distribution is not a problem.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    placements = create_literal_df(
        pieces.sparkSession,
        _plan_placements(length_counts, capacity),
        "length long, first long, end long, copies long, first_sequence long, first_offset long",
    )
    keyed = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    numbered = with_position(keyed, ["length"], ["doc_id", "piece"])
    joined = numbered.join(broadcast(placements), "length")
    return joined.filter("first <= position AND position < end").selectExpr(
        "row.*",
        "first_sequence + (position - first) div copies AS sequence_id",
        "first_offset + (position - first) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return sequences.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def choose_best_plan(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Run `plan_bins` with and without `longest_first` and return the plan with fewer bins.

    Without `longest_first`, the fullest patterns may consume all the short pieces early, leaving
    each long piece in its own bin.
    """
    plans = (
        list(plan_bins(length_counts, capacity, longest_first))
        for longest_first in (False, True)
    )
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def plan_bins(
    length_counts: Mapping[int, int], capacity: int, longest_first: bool = False
) -> Iterator[tuple[dict[int, int], int]]:
    """Greedily fill each bin with minimum slack, optionally starting with the longest piece.

    Yields each packing pattern (piece count per length) with the number of bins that use it. A
    pattern stays optimal until its pieces run out, so only a few patterns per length are needed.
    """
    available = dict(sorted(length_counts.items()))
    while available:
        if longest_first:
            longest = next(reversed(available))
            remaining = available | {longest: available[longest] - 1}
            pattern = _solve_subset_sum(remaining, capacity - longest)
            pattern[longest] = pattern.get(longest, 0) + 1
        else:
            pattern = _solve_subset_sum(available, capacity)
        n_bins = min(available[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            available[length] -= n_bins * copies
            if not available[length]:
                del available[length]
        yield pattern, n_bins


def _encode_id_chunks(
    encoder: CachingEncoder, file: TokenizerFile, texts: pa.Array
) -> Iterator[Iterable[bytes]]:
    """Yield each text's token ids as one or more consecutive byte chunks."""
    splice_mask = (
        pc.binary_length(texts).to_numpy() > MAX_UNSPLICED_BYTES
    ) & file.is_wordwise
    unspliced_ids = encoder.encode(texts.filter(~splice_mask))
    for text, needs_splicing in zip(texts, splice_mask):
        if needs_splicing:
            splice_args = text.as_py(), CHUNK_CHARS, OVERLAP_CHARS, file.reach
            chunks = iter_spliced_ids(encoder.tokenizer, *splice_args)
            yield (np.array(chunk, TOKEN_ID_DTYPE).tobytes() for chunk in chunks)
        else:
            yield [next(unspliced_ids).tobytes()]


def _rechunk_bytes(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Split a byte stream into chunks of `size` bytes. The last chunk may be shorter."""
    remainder = b""
    for chunk in chunks:
        data = remainder + chunk
        aligned_end = len(data) // size * size
        yield from (data[start : start + size] for start in range(0, aligned_end, size))
        remainder = data[aligned_end:]
    if remainder:
        yield remainder


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Solve bounded subset sum, preferring long pieces so that short ones remain to fill gaps.

    Bit `s` of `reachable[i]` is set if pieces of the `i` shortest lengths can sum to `s`.
    """
    lengths = list(available)
    capacity_mask = (2 << capacity) - 1
    reachable = [sums := 1]
    for length in lengths:
        if sums >> length == capacity_mask >> length:
            break  # Every sum that a longer piece could produce is already reachable.
        remaining_copies = min(available[length], capacity // length)
        group_size = 1
        while remaining_copies:
            group_size = min(group_size, remaining_copies)
            sums |= (sums << group_size * length) & capacity_mask
            remaining_copies = remaining_copies - group_size
            group_size = 2 * group_size
        reachable.append(sums)

    pattern, remaining_sum, index = {}, sums.bit_length() - 1, len(lengths)
    while remaining_sum:
        index = bisect_right(lengths, remaining_sum, hi=index) - 1
        length, shorter_sums = lengths[index], reachable[min(index, len(reachable) - 1)]
        max_copies = min(available[length], remaining_sum // length)
        if copies := next(
            n
            for n in range(max_copies, -1, -1)
            if shorter_sums >> (remaining_sum - n * length) & 1
        ):
            pattern[length] = copies
            remaining_sum -= copies * length
    return pattern


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rows that map position ranges of equal-length pieces to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_bins in choose_best_plan(length_counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            first_position = assigned_counts[length]
            assigned_counts[length] += n_bins * copies
            yield length, first_position, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += copies * length
        first_sequence += n_bins
