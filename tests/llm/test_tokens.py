"""Tests that word caching and chunk splicing give the same token IDs as encoding the full text."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketframe.llm import jobs, tokenizer
from marketframe.llm.token_counts import count_tokens, iter_spliced_ids
from marketframe.llm.tokenizer import CachingEncoder, TokenizerFile, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    table,
    collect_sorted,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!<|>_7aZéßİΣ😀語\x00\x1c\x85\xa0\u0301\u2028\u3000",
    *(
        "  ",
        "\n\n",
        "'ll",
        "'s",
        " word",
        "Word",
        "aaaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS), min_size=20, max_size=120
).map("".join)


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER]
)
def kit(request):
    path = tokenizer_path(request.param)
    tokenizer_file = TokenizerFile(path)
    hf_tokenizer = Tokenizer.from_file(path)
    return (
        tokenizer_file,
        CachingEncoder(tokenizer_file),
        lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=5))
def test_wordwise_encoding_matches_reference(kit, texts):
    tokenizer_file, encoder, reference_encode = kit
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert tokenizer_file.is_wordwise and [ids.tolist() for ids in encoded] == list(
        map(reference_encode, texts)
    )


def test_word_splitting_preserves_ids_for_unicode_text_with_small_cache(
    kit, monkeypatch
):
    monkeypatch.setattr(tokenizer, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 100_000)
    _, encoder, reference_encode = kit
    texts = [f"ab{c}. a{c} \n{c}'s {c}" for c in map(chr, range(0x3100))]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(reference_encode, texts)
    )


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(2, 80), st.integers(1, 50))
def test_spliced_chunks_match_reference_for_any_overlap(kit, text, stride, overlap):
    tokenizer_file, encoder, reference_encode = kit
    chunks = iter_spliced_ids(
        encoder.tokenizer, 3 * text, overlap + stride, overlap, tokenizer_file.reach
    )
    assert sum(chunks, []) == reference_encode(3 * text)


def test_overlap_expands_inside_long_word(kit):
    tokenizer_file, encoder, reference_encode = kit
    text = f"{random_text(200, 1)} {'ab' * 3000} {random_text(200, 2)}"
    chunks = list(
        iter_spliced_ids(encoder.tokenizer, text, 300, 64, tokenizer_file.reach)
    )
    assert sum(chunks, []) == reference_encode(text) and len(chunks) > 4


def test_token_counts_job_matches_reference(spark, small_dir):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.COUNTING_TOKENIZER))
    docs = collect_sorted(
        jobs.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    counts = [
        (doc_id, len(text.encode()), len(hf_tokenizer.encode(text)))
        for doc_id, text in docs
    ]
    assert collect_sorted(jobs.token_counts(spark, small_dir)) == [
        (*row, row[2] > 1024) for row in counts
    ]


@pytest.mark.parametrize("adds_prefix", [False, True])
def test_token_counts_match_reference_for_edge_case_and_long_texts(
    spark, tmp_path, adds_prefix
):
    config = json.loads(Path(tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = adds_prefix
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config))
    hf_tokenizer = Tokenizer.from_file(str(path))

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(40_000, 3), "<|endoftext|>"]),
        (None, "x"),
        (3, "one"),
    ]
    counts_df = count_tokens(
        table(spark, [(*row, None, None) for row in rows]), str(path)
    )
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(hf_tokenizer.encode(text or "")))
        for doc_id, text in rows
    )
    assert not count_tokens(documents(spark, []), str(path)).collect()
