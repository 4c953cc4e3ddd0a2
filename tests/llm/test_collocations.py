"""Test the branch-and-bound collocation search against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from marketframe.llm import collocations, jobs, phrase_counts
from marketframe.llm.collocations import CollocationConfig, mine_collocations
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, collect_sorted


def reference_ngram_counts(docs, max_words):
    counts = defaultdict(Counter)
    for text, lang in docs.select("text", "lang").collect():
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_collocations(docs, config):
    results = []
    for lang, freq in reference_ngram_counts(docs, config.max_words).items():
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words in freq
            if len(words) > 1 and freq[words] >= config.min_count
        }
        subsumed = {
            subphrase
            for words in candidates
            for subphrase in (
                words[i:j] for j in range(len(words) + 1) for i in range(j)
            )
            if subphrase != words
            and 100 * freq[words] >= config.absorbed_percent * freq[subphrase]
        }
        rows = []
        for words in candidates - subsumed:
            splits = (
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            )
            score, _, *split_counts = min(
                (1000 * freq[words] * n_words // (x * y), k, x, y) for k, x, y in splits
            )
            rows.append((" ".join(words), freq[words], *split_counts, n_words, score))
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(rows[: config.n_best], 1)
        ]
    return sorted(results)


def babble(seed, n_parts=400):
    """Generate random text of common words and fixed phrases, with mixed case and separators."""
    rng = random.Random(seed)
    parts = ["the", "The", "of", "a", "É", "é", "Ａ", "😀", "x\x00y", "a b"] * 3 + [
        "New York",
        "new york city",
        "the end of the road ahead",
        "of ad hoc",
        "http-same-a-ending one",
        "http-same-b-ending two",
    ]
    separators = [" "] * 12 + ["  ", "\t", " \t ", ". ", " ,", "\r\n", "\x0b", "?!"]
    return "".join(rng.choice(parts) + rng.choice(separators) for _ in range(n_parts))


def test_job_matches_brute_force(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir, "documents")
    expected = reference_collocations(docs, CollocationConfig())
    assert (
        expected
        and collect_sorted(jobs.strongest_phrases(spark, medium_dir)) == expected
    )


@pytest.mark.parametrize(
    "search",
    [
        CollocationConfig(min_count=3),
        CollocationConfig(n_best=7, min_count=2, max_words=3, absorbed_percent=60),
        CollocationConfig(n_best=40, min_count=4, max_table_bytes=256),
    ],
)
def test_edge_case_rows_and_multi_block_texts_match_brute_force(
    spark, monkeypatch, search
):
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 300)
    texts = [
        *map(babble, range(6)),
        *EDGE_CASE_TEXTS,
        "la " * 2000,
        "w" * 1000 + " long",
    ]
    rows = [
        (i, text, ("en", None, "und", "")[i % 4], None) for i, text in enumerate(texts)
    ]
    docs = table(spark, [*rows, rows[0], *[(None, *rows[-1][1:])] * 3])
    assert collect_sorted(mine_collocations(docs, search)) == reference_collocations(
        docs, search
    )


def test_prunes_words_below_score_bound_but_extends_ties(spark, monkeypatch):
    extended_phrases = set()
    count_marked = collocations.count_marked

    def count_marked_spy(texts, marks, *limits):
        growing_df = marks.filter(col("mark") == int(phrase_counts.PhraseFlag.GROWING))
        extended_phrases.update(row.phrase for row in growing_df.collect())
        return count_marked(texts, marks, *limits)

    monkeypatch.setattr(collocations, "count_marked", count_marked_spy)
    docs = documents(spark, ["y z. a b c d"] * 3 + ["the " * 1000])
    config = CollocationConfig(n_best=1, min_count=3)
    actual = collect_sorted(mine_collocations(docs, config))
    assert actual == reference_collocations(docs, config) and actual[0][2] == "a b c d"
    assert "the" not in extended_phrases


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 + 1
    n_words = 9 * 10**16 + 7
    left = 10**15 + 3
    right = 3 * 10**15 - 1
    score = collocations._scaled_ratio(
        [lit(count), lit(n_words)], [lit(left), lit(right)]
    )
    assert (
        spark.range(1).select(score).first()[0]
        == 1000 * count * n_words // (left * right)
        == 29_999
    )


def test_input_without_words_returns_no_phrases(spark):
    assert not mine_collocations(documents(spark, [])).collect()
    assert not mine_collocations(documents(spark, [None, "", " . "])).collect()
