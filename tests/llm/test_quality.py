"""Tests for the quality rules against a pure-Python reference using full lines and word lists."""

import re
from collections import Counter, defaultdict

import pytest

from marketframe.llm import jobs, quality
from marketframe.llm.quality import QualityRules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    table,
    collect_sorted,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def normalise_line(line):
    return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_verdicts(docs, rules=QualityRules()):
    rows = docs.select("doc_id", "text", "source").collect()
    docs_by_line = defaultdict(set)
    docs_by_source = defaultdict(set)
    for row in rows:
        docs_by_source[row.source].add(row)
        for line in (row.text or "").split("\n"):
            docs_by_line[row.source, normalise_line(line)].add(row)

    def is_boilerplate(source, line):
        n_docs = len(docs_by_line[source, normalise_line(line)])
        exceeds_max_percent = 100 * n_docs > rules.max_line_percent * len(
            docs_by_source[source]
        )
        return n_docs > rules.max_line_documents or (
            n_docs >= rules.min_line_documents and exceeds_max_percent
        )

    for doc_id, text, source in rows:
        lines, signals = (text or "").split("\n"), reference_signals(text or "")
        removed_indices = [
            n
            for n, line in enumerate(lines)
            if split_words(line) and is_boilerplate(source, line)
        ]
        n_removed_words = sum(len(split_words(lines[n])) for n in removed_indices)
        failed = signals[0] < rules.min_words or 2 * signals[4] > signals[0]
        mostly_boilerplate = 2 * n_removed_words > signals[0]
        yield doc_id, *signals, failed, not (
            failed or mostly_boilerplate
        ), mostly_boilerplate, n_removed_words, removed_indices


def test_quality_job_matches_reference_and_profiles_without_udfs_or_shuffles(
    spark, medium_dir, capsys
):
    expected = sort_rows(
        reference_verdicts(jobs.read_table(spark, medium_dir, "documents"))
    )
    assert any(row[-1] for row in expected) and any(row[5] for row in expected)
    assert collect_sorted(jobs.quality_verdicts(spark, medium_dir)) == expected
    quality._profile_documents(
        jobs.read_table(spark, medium_dir, "documents"), "source"
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_signals_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c d a b c",
        "x\n\nx\n \n \nx\r\nx\x0b\x0cy z #*$%&|<>😀",
        "a b c " * 50_000,
        f"{random_text(150_000, 1)}\t{random_text(70, 1)}",
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    docs = table(
        spark, [*rows, rows[3], (None, "one", "en", "a"), (None, "two", "en", "a")]
    )
    assert collect_sorted(quality.evaluate_quality(docs)) == sort_rows(
        reference_verdicts(docs)
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLACE_BITS", 62)
    docs = documents(
        spark, [random_text(200, 1), f"{random_text(200, 2)} {random_text(9, 2)}"]
    )
    assert [row[5] for row in collect_sorted(quality.evaluate_quality(docs))] == [0, 18]


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_removes_boilerplate_per_source_and_drops_mostly_boilerplate_documents(
    spark, request, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("no_broadcasts")
    boilerplate = random_text(60, 99)
    rows = [
        *(
            (n, f"Page {n} of  20\n\n{random_text(70, n)}\n{boilerplate}", "en", "hot")
            for n in range(20)
        ),
        (20, f"{random_text(55, 20)}\n PAGE 7 of 20 \n{boilerplate}", "en", "hot"),
        (21, f"Page 1 of 20\n{boilerplate}", "en", "other"),
        *[(22, random_text(60, 22), "en", "hot")] * 30,
        *((n, f"Home\n{random_text(60, n)}", "en", None) for n in range(23, 26)),
    ]
    docs = table(spark, rows)
    assert collect_sorted(quality.evaluate_quality(docs)) == sort_rows(
        reference_verdicts(docs)
    )

    cleaned_df = quality.clean_documents(docs)
    expected = [
        *((n, f"\n{random_text(70, n)}") for n in range(20)),
        rows[21][:2],
        *[rows[22][:2]] * 30,
        *((n, random_text(60, n)) for n in range(23, 26)),
    ]
    assert cleaned_df.dtypes == docs.dtypes
    actual = collect_sorted(cleaned_df.select("doc_id", "text", "n_chars"))
    assert actual == [(*row, len(row[1])) for row in expected]


def test_keeps_line_at_frequency_threshold(spark):
    def make_text(n):
        return "\n".join(
            [random_text(60, n), *["six"] * 2 * (n < 6), *["seven"] * (n < 7)]
        )

    docs = table(spark, [(n, make_text(n), "en", "a") for n in range(20)])
    removed_indices = [
        row[-1] for row in collect_sorted(quality.evaluate_quality(docs))
    ]
    assert removed_indices == [[3]] * 6 + [[1]] + [[]] * 13


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert not quality.evaluate_quality(documents(spark, [])).collect()
    assert not quality.clean_documents(documents(spark, [])).collect()
    with pytest.raises(ValueError, match="single document"):
        QualityRules(max_line_documents=0)
