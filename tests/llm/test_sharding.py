"""Tests that k-d tree partitioning on document metadata produces balanced shards."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import expr

from marketframe.llm import jobs
from marketframe.llm.sharding import assign_shards, write_shards
from marketframe.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    table,
    collect_sorted,
)


def validate_and_get_shard_sizes(assignments):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_sharding_job_balances_bytes_and_colocates_duplicates(spark, medium_dir):
    docs = dict(
        jobs.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assignments = jobs.shard_manifest(spark, medium_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in docs.items()}
    assert sorted(row[:4] for row in assignments) == sorted(
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    )
    sizes = validate_and_get_shard_sizes(assignments)
    assert sorted(sizes) == list(range(24))
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(size - sizes.total() / 24) <= max_doc_size for size in sizes.values()
    )
    assert len({(docs[row.doc_id], row.shard) for row in assignments}) == len(
        set(docs.values())
    )


def test_splits_on_widest_dimension(spark):
    grid = documents(spark, (f"{n:04}" for n in range(400)))
    grid = grid.withColumns({"x": expr("doc_id % 20"), "y": expr("doc_id div 20")})
    assignments = assign_shards(grid, target_bytes=1200, dimensions=["x", "y"])
    quadrants = [(n, 2 * (n % 20 >= 10) + (n >= 200)) for n in range(400)]
    assert collect_sorted(assignments.select("doc_id", "shard")) == quadrants


def reference_kd_tree(points, first_shard, count):
    """Assign (x, y, size, id) points to shards by splitting at exact size-weighted medians."""
    if count == 1:
        return [(point[3], first_shard) for point in points]
    widths = [max(values) - min(values) for values in list(zip(*points))[:2]]
    points, n_left = (
        sorted(points, key=lambda point: point[widths.index(max(widths))]),
        count // 2,
    )
    prefix_sums = list(accumulate((point[2] for point in points), initial=0))
    target_size = round(prefix_sums[-1] * n_left / count)
    split_idx = min(
        range(len(prefix_sums)), key=lambda n: (abs(prefix_sums[n] - target_size), -n)
    )
    left = points[:split_idx]
    right = points[split_idx:]
    return reference_kd_tree(left, first_shard, n_left) + reference_kd_tree(
        right, first_shard + n_left, count - n_left
    )


def test_shard_assignments_match_reference_kd_tree(spark):
    rng = random.Random(1)
    axes = (rng.sample(range(600), 600) for _ in "xy")
    points = [
        (x, y**2 / 599, rng.randint(12, 60), n) for n, (x, y) in enumerate(zip(*axes))
    ]
    rows = [(x, y, str(n).ljust(size - 8), n) for x, y, size, n in points]
    docs = create_literal_df(spark, rows, "x int, y double, text string, doc_id long")
    assignments = assign_shards(docs, 7, dimensions=["x", "y"])
    assert collect_sorted(assignments.select("doc_id", "shard")) == sorted(
        reference_kd_tree(points, 0, 7)
    )


def test_duplicate_groups_span_minimum_number_of_shards(spark):
    rows = [(n, "fits" if n < 60 else f"{n:04}", "en", f"s{n % 7}") for n in range(750)]
    assignments = assign_shards(
        table(spark, rows + [(7, "same", "en", "s")] * 250), 10
    ).collect()
    assert list(validate_and_get_shard_sizes(assignments).values()) == [100 * 12] * 10
    for text, expected_counts in ((b"fits", [60]), (b"same", [50, 100, 100])):
        counts_by_shard = Counter(
            row.shard for row in assignments if row.text_crc32 == zlib.crc32(text)
        )
        assert sorted(counts_by_shard.values()) == expected_counts


def test_all_identical_rows_are_distributed_evenly(spark):
    sizes = validate_and_get_shard_sizes(
        assign_shards(table(spark, [(1, "", None, None)] * 1000), 24).collect()
    )
    assert len(sizes) == 24 and set(sizes.values()) == {41 * 8, 42 * 8}


def test_small_corpus_duplicate_groups_are_not_split(spark, small_dir):
    assignments = jobs.shard_manifest(spark, small_dir).collect()
    checksum_shard_pairs = {(row.text_crc32, row.shard) for row in assignments}
    assert (
        len(checksum_shard_pairs) == len(dict(checksum_shard_pairs)) < len(assignments)
        and len(validate_and_get_shard_sizes(assignments)) == 24
    )


def test_skewed_text_and_source_are_split_across_shards(spark, no_broadcasts):
    rows = [
        (n, random_text(20, 0 if n % 2 else n + 1), "en", "hot") for n in range(1000)
    ]
    sizes = validate_and_get_shard_sizes(assign_shards(table(spark, rows), 5).collect())
    assert list(sizes.values()) == [200 * 127] * 5


def test_duplicates_spanning_median_are_colocated_and_shards_stay_balanced(spark):
    docs = documents(
        spark, ("copy" if 170 <= n < 230 else f"{n:04}" for n in range(400))
    )
    assignments = assign_shards(docs, 2, dimensions=["doc_id"]).collect()
    assert list(validate_and_get_shard_sizes(assignments).values()) == [200 * 12] * 2
    assert sorted(row.doc_id for row in assignments if not row.shard) == [
        *range(170),
        *range(230, 260),
    ]


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(50_000, 1)])
    ]
    docs = table(spark, [*rows, rows[3], (None, "no id", "en", "a")])
    assignments = assign_shards(docs, 3)
    assert collect_sorted(assignments)[1][:3] == (
        0,
        8,
        0,
    ) and validate_and_get_shard_sizes(assignments.collect())
    write_shards(docs, assignments, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows(tuple(row.document) for row in written_rows) == collect_sorted(
        docs
    )


def test_handles_empty_input_and_rejects_conflicting_size_arguments(spark):
    assert not assign_shards(documents(spark, []), 24).collect()
    with pytest.raises(ValueError, match="exactly one"):
        assign_shards(documents(spark, []), 2, 100)
