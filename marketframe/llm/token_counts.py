"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs over a hundred bytes of memory per character, so very large documents are encoded
in overlapping chunks. Tokens near a chunk boundary may be wrong, so adjacent chunks are spliced at
a position where both are known to be correct:

- The left chunk is correct from its own splice point until a few characters before its end, since
  the pre-tokenizer has no lookbehind and only that much lookahead.
- If the right chunk starts a word at one of those true word boundaries, it is correct from there
  on, since merges never cross a word boundary.

If an overlap contains no such boundary, it is doubled until it does.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull
from tokenizers import Encoding, Tokenizer

from marketframe.llm.texts import document_text
from marketframe.llm.tokenizer import CachingEncoder, TokenizerFile

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's `doc_id` with the UTF-8 `n_bytes` and `n_tokens` of its full text.

    The count matches tokenizing the unchunked text without BOS or EOS tokens. Null text is treated
    as empty and has zero tokens. Duplicate rows and null ids are counted normally, empty input
    gives empty output, and other columns are ignored. No shuffle is required.

    A single word is never split. Chunking is disabled for tokenizers whose word boundaries cannot
    be guaranteed.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError(
            f"the overlap must be positive and shorter than a chunk: {overlap_chars}"
        )
    definition = TokenizerFile(tokenizer_file)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachingEncoder(definition)
        for texts in batches:
            needs_chunking = (
                pc.utf8_length(texts).to_numpy() > chunk_chars
            ) & definition.is_wordwise
            counts = np.zeros(len(texts), np.int64)
            counts[~needs_chunking] = [
                len(ids) for ids in encoder.encode(texts.filter(~needs_chunking))
            ]
            for index in np.flatnonzero(needs_chunking):
                segments = iter_spliced_ids(
                    encoder.tokenizer,
                    texts[index].as_py(),
                    chunk_chars,
                    overlap_chars,
                    definition.reach,
                )
                counts[index] = sum(map(len, segments))
            yield pa.array(counts)

    return docs.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        arrow_udf(count_batches, "long")(document_text()).alias("n_tokens"),
    )


def iter_spliced_ids(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int, reach: int
) -> Iterator[list[int]]:
    """Yield the text's token ids in consecutive segments, with two chunks in memory at a time."""

    def encode(start: int, end: int) -> Encoding:
        return tokenizer.encode(text[start:end], add_special_tokens=False)

    start, end, overlap = 0, chunk_chars, overlap_chars
    left, first_token = encode(start, end), 0
    while end < len(text):
        right_start = end - overlap
        right_end = end + chunk_chars - overlap_chars
        right = encode(right_start, right_end)
        stable_range = range(right_start + reach, end - reach)
        left_word_starts = _find_word_starts(
            left, start, range(len(left) - 1, first_token, -1), stable_range
        )
        right_word_starts = _find_word_starts(
            right, right_start, range(1, len(right)), stable_range
        )
        if common_starts := left_word_starts.keys() & right_word_starts.keys():
            splice_point = min(common_starts)
            yield left.ids[first_token : left_word_starts[splice_point]]
            start, end, overlap = right_start, right_end, overlap_chars
            left = right
            first_token = right_word_starts[splice_point]
        else:
            end, overlap = end + overlap, 2 * overlap
            left = encode(start, end)
    yield left.ids[first_token:]


def _find_word_starts(
    chunk: Encoding, chunk_start: int, token_indices: Iterable[int], stable_range: range
) -> dict[tuple[int, int], int]:
    """Map (text offset, token id) to token index for tokens that start a word in `stable_range`."""
    word_starts = {}
    for index in token_indices:
        offset = chunk_start + chunk.token_to_chars(index)[0]
        if offset not in stable_range and word_starts:
            break
        if offset in stable_range and chunk.token_to_word(index) != chunk.token_to_word(
            index - 1
        ):
            word_starts[index] = offset
    ids = chunk.ids
    return {(offset, ids[index]): index for index, offset in word_starts.items()}
