"""Shared helpers for reading document text in Spark expressions and Python UDFs."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_CHARS = 1 << 19
_WHITESPACE = re.compile(r"[ \t-\r]")


def document_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_hash() -> Column:
    """Return a hash of `text` that distinguishes different texts with the same `doc_id`."""
    return xxhash64("text").alias("text_hash")


def map_document_text(func: Callable[[str], object], return_type: str) -> Column:
    """Apply `func` to each document's text and return a column of type `return_type`.

    Texts are transferred in Arrow batches and converted to Python strings one at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(document_text())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` wherever a lambda in `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def iter_word_blocks(
    text: str,
    split: Callable[[str], list],
    ngram_size: int,
    delimiter: re.Pattern = _WHITESPACE,
) -> Iterator[list]:
    """Yield the words of a text of any length in bounded-size blocks that end at a `delimiter`.

    Each n-gram of `ngram_size` words appears in exactly one block. A text with fewer words yields
    a single block containing all of them, and a text with no words yields nothing.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = delimiter.search(text, start + BLOCK_CHARS)
        end = boundary.start() if boundary else len(text)
        words += split(text[start:end])
        start = end
        if len(words) >= ngram_size:
            yield words
            words = words[len(words) - ngram_size + 1 :]
            is_short = False
    if words and is_short:
        yield words
