"""Tests for SimHash fingerprints and groups against brute force on typical, skewed and edge-case input."""

import random
import re
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from marketframe.llm import hamming, jobs, simhash, texts
from marketframe.operators.joins import MAX_BROADCAST_BYTES_KEY
from marketframe.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    table,
    collect_sorted,
)
from tests.market import session_options


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def within_hamming_distance(values, distance):
    values = np.array(values, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= distance


@pytest.mark.parametrize("block_chars", [1, 7, 10_000])
def test_fingerprint_is_independent_of_block_size(monkeypatch, block_chars):
    monkeypatch.setattr(texts, "BLOCK_CHARS", block_chars)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a b c a b c a b c",
        "A\x0bB\x0cC\x1cD",
        random_text(300, 1),
    ]:
        assert simhash.simhash(text) % 2**64 == reference_fingerprint(text)


def test_near_duplicates_job_matches_brute_force(spark, small_dir):
    docs = collect_sorted(
        jobs.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    labels = reference_connected_components(within_hamming_distance(fingerprints, 2))
    expected = [
        (doc[0], f"{h:016x}", docs[label][0])
        for doc, h, label in zip(docs, fingerprints, labels)
    ]
    assert collect_sorted(jobs.near_duplicates(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "max_bucket", "n_parts"),
    [(2, 1000, None), (2, 3, None), (2, 8, 2), (3, 3, None)],
)
def test_hamming_edges_are_within_distance_and_preserve_components(
    spark, distance, max_bucket, n_parts
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    values += [rng.getrandbits(14) << 50 for _ in range(150)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(set(values))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_literal_df(spark, zip(signed_values), "fingerprint long")

    adjacency = np.eye(len(values), dtype=bool)
    within_distance = within_hamming_distance(values, distance)
    for edge in (
        hamming.find_hamming_edges(fingerprints_df, distance, max_bucket, n_parts)
        .distinct()
        .collect()
    ):
        src, dst = map(signed_values.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert not (adjacency & ~within_distance).any()
    assert reference_connected_components(adjacency) == reference_connected_components(
        within_distance
    )


@pytest.mark.parametrize(("limit", "saves_probes"), [("1000000", False), ("0", True)])
def test_probes_are_materialized_only_when_skewed_buckets_exceed_broadcast_limit(
    spark, limit, saves_probes
):
    fingerprints_df = spark.range(16).toDF("fingerprint")
    with (
        session_options(spark, {MAX_BROADCAST_BYTES_KEY: limit}),
        patch.object(
            hamming, "materialize", wraps=hamming.materialize
        ) as materialize_spy,
    ):
        edges = hamming.find_hamming_edges(fingerprints_df, 2, max_bucket=3).collect()
    assert {fingerprint for edge in edges for fingerprint in edge} == set(range(16))
    assert (
        any(
            "is_probe" in call.args[0].columns
            for call in materialize_spy.call_args_list
        )
        == saves_probes
    )


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    rng = np.random.default_rng(0)
    costs = [
        np.vstack((np.zeros(50), rng.random((3, 50)).cumsum(axis=0))) for _ in range(3)
    ]
    thresholds = hamming.allocate_thresholds(costs, 2)
    feasible = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 0
    ]
    for row in range(50):
        optimal = min(
            feasible,
            key=lambda allocation: sum(
                c[t + 1, row] for c, t in zip(costs, allocation)
            ),
        )
        assert tuple(thresholds[:, row]) == optimal


def test_groups_correlated_bits_and_uses_fewer_parts_for_larger_corpora():
    correlations = np.eye(64)
    correlations[::4, ::4] = 0.9
    groups = hamming.group_bits(correlations, 3)
    assert set(range(0, 64, 4)) <= set(groups[0]) and sorted(sum(groups, [])) == list(
        range(64)
    )
    assert [hamming.choose_num_parts(n_rows, 2) for n_rows in (10**6, 10**10)] == [3, 2]


def test_keeps_one_document_per_group_for_edge_case_and_skewed_input(
    spark, no_broadcasts
):
    duplicate_text = random_text(900, 2)
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(n, duplicate_text + " x" * (n % 2), "en", "a") for n in range(100, 300)]
    rows += [rows[3], (None, random_text(50, 3), "en", "a")]
    docs = table(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted(deduplicated_df)] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        100,
    ]


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark, limit):
    duplicate_text = "a " + random_text(60, 4)
    unique_text_a = "z " + random_text(60, 5)
    unique_text_b = random_text(60, 6)
    null_id_text = "b c d"
    rows = [
        (1, duplicate_text, "b"),
        (1, duplicate_text, "a"),
        (2, duplicate_text, "a"),
        (2, unique_text_a, "a"),
        (2, unique_text_b, "a"),
    ]
    rows += [
        (None, text, "a")
        for text in (duplicate_text, null_id_text, null_id_text, null_id_text.upper())
    ]
    docs = table(spark, [(doc_id, text, "en", source) for doc_id, text, source in rows])
    with session_options(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
        deduplicated_df = simhash.drop_near_duplicates(docs).selectExpr(
            "doc_id", "lower(text)", "source"
        )
    expected = [
        (None, null_id_text, "a"),
        (1, duplicate_text, "a"),
        (2, unique_text_a, "a"),
        (2, unique_text_b, "a"),
    ]
    assert collect_sorted(deduplicated_df) == sort_rows(expected)


def test_transitive_near_duplicates_are_grouped_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 10)
    monkeypatch.setattr(simhash, "simhash", lambda text, _: 4 ** int(text) - 1)
    groups = simhash.find_near_duplicate_groups(
        documents(spark, map(str, [*range(20), 25]))
    )
    assert [row[2] for row in collect_sorted(groups)] == [0] * 20 + [20]
