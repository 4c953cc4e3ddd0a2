"""Tests that packing fills each bin maximally and documents round-trip through sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketframe.llm import jobs, packing
from marketframe.llm.tokenizer import CachingEncoder, TokenizerFile, tokenizer_path
from marketframe.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    table,
    collect_sorted,
)


def reference_chunks(docs, capacity):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, ids[start : start + capacity]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
def test_each_bin_is_maximally_filled_from_remaining_pieces(counts):
    remaining = Counter(counts)
    for combination, n_bins in packing.plan_bins(counts, 40):
        subset_sums = {0}
        for length in remaining.elements():
            subset_sums |= {
                total + length for total in subset_sums if total + length <= 40
            }
        assert sum(length * count for length, count in combination.items()) == max(
            subset_sums
        )
        remaining.subtract(
            {length: n_bins * count for length, count in combination.items()}
        )
    assert not any(remaining.values())


def test_large_corpus_plan_is_compact_and_near_optimal():
    counts = {length: int(1e9 * math.exp(-length / 300)) for length in range(1, 1025)}
    plan = list(packing.plan_bins(counts, 1024))
    n_tokens = sum(length * count for length, count in counts.items())
    assert (
        len(plan) < 4 * 1024
        and sum(n_bins for _, n_bins in plan) < 1.001 * n_tokens / 1024
    )


def test_packing_job_packs_all_pieces_contiguously_and_near_optimally(spark, small_dir):
    docs = jobs.read_table(spark, small_dir, "documents").collect()
    rows = collect_sorted(jobs.packed_sequences(spark, small_dir))
    expected = [
        (*key, len(ids), zlib.crc32(ids)) for *key, ids in reference_chunks(docs, 4096)
    ]
    assert [row[:5] for row in rows] == sorted(expected)
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-2:]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_edge_case_long_and_duplicate_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(45_000, 1),
        "a " * 31,
        "a " * 32,
        *["the same text"] * 100,
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, None)]
    path = tokenizer_path(jobs.PACKING_TOKENIZER)
    pieces = packing.tokenize_pieces(table(spark, rows), path, 1, 32)
    pieces = pieces.selectExpr("*", "-1 AS position", "-1 AS first", "-1 AS offset")
    actual = []
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces, 32)
    ).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        assert sum(map(len, chunks)) <= 32
        actual += zip(sequence.doc_ids, (chunk.tolist() for chunk in chunks))
    expected = (
        (doc_id, ids.tolist()) for doc_id, _, _, ids in reference_chunks(rows, 32)
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_empty_manifest(spark):
    assert not jobs.build_packing_manifest(documents(spark, [])).collect()


def test_rejects_oversized_piece(spark):
    pieces = create_literal_df(
        spark, [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(pieces, 8)


def best_fit_decreasing(counts, capacity):
    free_capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return len(free_capacities)


@pytest.mark.parametrize(
    "counts",
    [
        {3000: 400, 1024: 400},
        Counter(random.Random(1).choices(range(500, 3501), k=2000)),
    ],
)
def test_best_plan_is_competitive_with_best_fit_decreasing(counts):
    plan = packing.choose_best_plan(counts, 4096)
    packed_counts = Counter()
    for combination, n_bins in plan:
        assert sum(length * count for length, count in combination.items()) <= 4096
        packed_counts.update(
            {length: n_bins * count for length, count in combination.items()}
        )
    assert packed_counts == counts
    assert sum(n_bins for _, n_bins in plan) <= 1.002 * best_fit_decreasing(
        counts, 4096
    )


def test_tokenizer_input_size_is_bounded_for_text_without_whitespace():
    rng = random.Random(1)
    sizes = [400_000, *[20_000] * 10]
    texts = [
        "".join(rng.choices("天地玄黄宇宙洪荒日月盈昃，。", k=size)) for size in sizes
    ]
    tokenizer_file = TokenizerFile(tokenizer_path(jobs.PACKING_TOKENIZER))
    encoder = CachingEncoder(tokenizer_file)
    hf_tokenizer = tokenizer_file.load()
    encoder.tokenizer = Mock(wraps=hf_tokenizer)
    for text, chunks in zip(
        texts,
        packing._encode_id_chunks(encoder, tokenizer_file, pa.array(texts)),
        strict=True,
    ):
        assert (
            np.frombuffer(b"".join(chunks), "<u4").tolist()
            == hf_tokenizer.encode(text).ids
        )
    assert (
        max(len("".join(call.args[0])) for call in encoder.tokenizer.method_calls)
        < 40_000
    )
