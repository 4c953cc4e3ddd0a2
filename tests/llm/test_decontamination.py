"""Test the containment search against a brute-force reference built on shingle sets."""

import unicodedata
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, xxhash64

from marketframe.llm import decontamination, jobs
from marketframe.llm.bloom import BloomFilter
from marketframe.llm.decontamination import ContaminationConfig, find_contamination
from marketframe.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

CHINESE_QUESTION = (
    "一个水池有两根水管，甲管六小时注满，乙管四小时注满，两管同开几小时注满？"
)


def items(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def reference_tokenize(text):
    def normalize_char(character):
        is_ideograph = unicodedata.name(character, "").startswith("CJK")
        return (
            f" {character} "
            if is_ideograph
            else character if character.isalnum() else " "
        )

    return "".join(map(normalize_char, (text or "").lower())).split()


def reference_leaks(docs, benchmark):
    def shingles(words, width):
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    tokenized = (
        (key, reference_tokenize(text))
        for key, text in set(benchmark["item_id", "text"].collect())
    )
    item_sets = [
        (key, shingles(words, min(5, len(words)))) for key, words in tokenized if words
    ]
    pairs = []
    for doc_id, text in docs["doc_id", "text"].collect():
        words = reference_tokenize(text)
        doc_set = set().union(*(shingles(words, width) for width in range(1, 6)))
        pairs += (
            (doc_id, key, len(item_set), len(item_set & doc_set) / len(item_set))
            for key, item_set in item_sets
        )
    return sort_rows(pair for pair in pairs if pair[3] >= 0.8)


def test_job_matches_brute_force(spark, medium_dir):
    tables = (
        jobs.read_table(spark, medium_dir, name) for name in ("documents", "benchmark")
    )
    expected = reference_leaks(*tables)
    assert (
        expected and collect_sorted(jobs.benchmark_leaks(spark, medium_dir)) == expected
    )


def test_threshold_is_exact_across_item_and_document_sizes(spark):
    sizes = (5, 10, 100, 1000)
    texts = []
    expected = []
    for n_shingles, n_padding, n_missing in product(sizes, (0, 50, 5000), (0, 1)):
        words = random_text(n_shingles + 4, n_shingles).split()
        length = n_shingles * 4 // 5 + 4 - n_missing
        for start in {step * (len(words) - length) // 4 for step in range(5)}:
            expected += [(len(texts), n_shingles, n_shingles, 0.8)] * (not n_missing)
            texts.append(
                " ".join([random_text(n_padding, 1), *words[start : start + length]])
            )
    benchmark = items(spark, [(size, random_text(size + 4, size)) for size in sizes])
    assert (
        collect_sorted(find_contamination(documents(spark, texts), benchmark))
        == expected
    )


def test_signatures_are_short_and_avoid_boilerplate(spark):
    boilerplate = "which of the following statements is true"
    rows = [(-size, random_text(size + 4, size)) for size in (1, 20, 100, 10_000)]
    rows += [(i, f"{boilerplate} {random_text(10, 200 + i)}") for i in range(500)]
    texts = items(spark, rows).selectExpr("item_id AS item", "text")
    signatures = decontamination.build_item_signatures(texts, ContaminationConfig())
    lengths = collect_sorted(
        signatures.filter("item < 0").groupBy(-col("item")).count()
    )
    assert lengths == [(1, 1), (20, 7), (100, 16), (10_000, 18)]
    assert signatures.groupBy("hash").count().filter("count > 8").isEmpty()

    docs = documents(spark, [boilerplate, f"{boilerplate} {random_text(10, 207)}"])
    assert collect_sorted(find_contamination(docs, items(spark, rows))) == [
        (1, 7, 13, 1.0)
    ]


def test_mostly_templated_items_match_document_containing_template(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_CHARS_PER_ROW", 5000)
    benchmark = items(
        spark,
        [(i, f"{random_text(200, 0)} {random_text(40, i)}") for i in range(1, 20)],
    )
    docs = documents(spark, [random_text(200, 0), random_text(190, 0)])
    actual = collect_sorted(find_contamination(docs, benchmark))
    assert actual == reference_leaks(docs, benchmark) and len(actual) == 19


@pytest.mark.parametrize("max_filter_bytes", [8, 10**6])
def test_finds_short_cjk_and_reformatted_items_in_long_texts(spark, max_filter_bytes):
    item = random_text(12, 1)
    reformatted = "“" + item.upper().replace(" ", ",\n") + "”"
    contaminated = [
        f"{random_text(100_000, 2)} {reformatted}",
        "Yes!",
        f"{random_text(500, 3)} the Capital of Burkina-Faso is {random_text(500, 4)}",
        "天地玄黄宇宙洪荒" * 70_000 + f"请看{CHINESE_QUESTION}答案",
    ]
    docs = documents(
        spark,
        [
            *contaminated,
            "eyes of Burkina capital",
            CHINESE_QUESTION[:20],
            *EDGE_CASE_TEXTS,
        ],
    )
    short_items = [
        "burkina faso",
        "of Burkina Faso",
        "capital of Burkina Faso",
        CHINESE_QUESTION,
    ]
    rows = [(1, item), (1, item), (2, item), (None, "yes"), (3, None), (4, "?")]
    benchmark = items(spark, [*rows, *enumerate(short_items, 5)])
    config = ContaminationConfig(max_filter_bytes=max_filter_bytes)
    actual = collect_sorted(find_contamination(docs, benchmark, config))
    assert actual == reference_leaks(docs, benchmark)
    assert [row[1] for row in actual] == [1, 2, None, 5, 6, 7, 8]
    clean_df = decontamination.drop_contaminated(docs, benchmark, config)
    assert collect_sorted(clean_df) == collect_sorted(docs)[len(contaminated) :]


def test_min_item_words_excludes_only_shorter_items(spark):
    benchmark = items(spark, [(1, "yes"), (2, "say yes")])
    docs = documents(spark, ["I say yes"])
    matches = find_contamination(docs, benchmark, ContaminationConfig(min_item_words=2))
    assert collect_sorted(matches) == [(0, 2, 1, 1.0)]


def test_drops_heavily_duplicated_leak_without_broadcast(spark, no_broadcasts):
    texts = [random_text(12, i if i % 2 else 0) for i in range(300)]
    docs = documents(spark, texts).withColumn("digest", expr("map('extra', 1)"))
    benchmark = items(spark, [(i, random_text(12, i)) for i in range(8)])
    clean_df = decontamination.drop_contaminated(
        docs, benchmark, ContaminationConfig(max_filter_bytes=8)
    )
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(9, 300, 2))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(200_000).select(xxhash64("id").alias("hash"))
    hit_indices = BloomFilter.of(hashes.limit(5000)).passing(
        hashes.toArrow()["hash"].to_numpy()
    )
    assert hit_indices[:5000].tolist() == list(range(5000)) and len(hit_indices) < 5003


def test_empty_benchmark_returns_no_matches(spark):
    assert not find_contamination(
        documents(spark, EDGE_CASE_TEXTS), items(spark, [])
    ).collect()
