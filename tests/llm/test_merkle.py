"""Tests for the Merkle manifest against an in-memory reference built level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import isnotnull, lit

from marketframe.llm import jobs, merkle
from marketframe.llm.merkle import Manifest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    table,
    collect_sorted,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    values = (row[name] for name in merkle.LEAF_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree_levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [
            digest(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ]
        levels.append(nodes)
    return levels


def reference_proof_path(levels, index):
    for nodes in levels[:-1]:
        start = index // 16 * 16
        yield "".join(nodes[start:index]), "".join(nodes[index + 1 : start + 16])
        index //= 16


def reference_proofs(rows):
    """Return the expected (doc_id, source, leaf, subroot, proof, root) for each row."""
    leaves_by_source = defaultdict(list)
    for row in rows:
        leaves_by_source[row["source"]].append(
            (row["doc_id"], reference_leaf_hash(row))
        )
    sources = sorted(
        leaves_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    trees = [
        reference_tree_levels([leaf for _, leaf in sort_rows(leaves_by_source[source])])
        for source in sources
    ]
    top_tree = reference_tree_levels([levels[-1][0] for levels in trees])
    return sort_rows(
        (
            doc_id,
            source,
            leaf,
            *levels[-1],
            [
                *reference_proof_path(levels, leaf_idx),
                *reference_proof_path(top_tree, tree_idx),
            ],
            *top_tree[-1],
        )
        for tree_idx, (source, levels) in enumerate(zip(sources, trees))
        for leaf_idx, (doc_id, leaf) in enumerate(sort_rows(leaves_by_source[source]))
    )


def traverse_postorder(levels, level, index):
    for child in range(
        16 * index, min(16 * index + 16, len(levels[level - 1])) if level else 0
    ):
        yield from traverse_postorder(levels, level - 1, child)
    yield levels[level][index]


def test_document_proofs_job_matches_reference(spark, medium_dir):
    rows = jobs.read_table(spark, medium_dir, "documents").collect()
    assert collect_sorted(jobs.document_proofs(spark, medium_dir)) == reference_proofs(
        rows
    )


@pytest.mark.parametrize("builder_levels", [1, 2])
def test_log_stores_each_tree_in_postorder(spark, no_broadcasts, builder_levels):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "c": 256, "Ａ": 257, "😀": 4113}
    docs = table(
        spark,
        [(-n, "x", "en", source) for source in sizes for n in range(sizes[source])],
    )
    manifest = merkle.build_manifest(docs, builder_levels=builder_levels)
    nodes_by_tree = defaultdict(list)
    for node in manifest.log.orderBy("position").collect():
        nodes_by_tree[node.tree].append(node)
    assert sorted(nodes_by_tree) == list(range(-1, len(sizes)))
    for nodes in nodes_by_tree.values():
        levels = reference_tree_levels(
            [node.digest for node in nodes if not node.level]
        )
        expected = list(enumerate(traverse_postorder(levels, len(levels) - 1, 0)))
        assert [(node.position, node.digest) for node in nodes] == expected
    proofs = merkle.build_inclusion_proofs(manifest).withColumn(
        "root", lit(manifest.root())
    )
    assert collect_sorted(proofs) == reference_proofs(docs.collect())


def test_saved_manifest_verifies_edge_cases_and_rejects_tampered_rows(spark, tmp_path):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(200_000, 1)])
    ]
    rows += [
        *[rows[3]] * 40,
        (3, "namesake", None, None),
        *((None, t, "en", "a") for t in "xy"),
    ]
    merkle.build_manifest(table(spark, rows)).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    assert manifest.root() == reference_proofs(table(spark, rows).collect())[0][-1]

    # Deliberately corrupted rows: null to empty string, changed text, language or source, and a new ID.
    tampered_rows = [
        (0, "", None, None),
        (3, "One", None, None),
        (None, "x", "de", "a"),
    ]
    tampered_rows += [(4, "Two Words", None, "a"), (99, "new", None, None)]
    verification_df = merkle.verify_documents(
        manifest, table(spark, rows + tampered_rows)
    )
    actual = collect_sorted(
        verification_df.select("doc_id", "verified", isnotnull("proof"))
    )
    rejected = [(0, False, True), (3, False, True), (None, False, True)]
    unmatched = [(4, False, False), (99, False, False)]
    assert actual == sort_rows(
        [*((row[0], True, True) for row in rows), *rejected, *unmatched]
    )


def reference_changes(before, after):
    hashes_by_key = defaultdict(lambda: ([], []))
    for side, docs in enumerate((before, after)):
        for row in docs.collect():
            hashes_by_key[row.source, row.doc_id][side].append(reference_leaf_hash(row))
    return sort_rows(
        (
            *key,
            "added" if not old else "altered" if new else "removed",
            len(old),
            len(new),
        )
        for key, (old, new) in hashes_by_key.items()
        if sorted(old) != sorted(new)
    )


def test_manifest_diff_matches_full_row_comparison(spark, no_broadcasts):
    unchanged_rows = [
        (n, "same", "en", source)
        for n in range(100, 140)
        for source in ("a", "b", None)
    ]
    old_rows = [(1, None, "en", "a"), (2, "lost", "en", None), (3, "moves", "en", "c")]
    old_rows += [(4, "once", "en", "a"), (None, "x", "en", "a"), (None, "y", "en", "a")]
    new_rows = [(1, "", "en", "a"), (3, "moves", "en", "d"), (5, "new", None, "a")]
    new_rows += [(4, "once", "en", "a"), (None, "x", "en", "a")] * 2
    before = table(spark, unchanged_rows + old_rows)
    after = table(spark, new_rows + unchanged_rows)
    actual = collect_sorted(
        merkle.diff_manifests(*map(merkle.build_manifest, (before, after)))
    )
    assert actual == reference_changes(before, after) and len(actual) == 7


def test_diff_handles_identical_and_empty_manifests(spark):
    populated, empty = (
        merkle.build_manifest(documents(spark, texts)) for texts in (["one"], [])
    )
    assert not collect_sorted(merkle.diff_manifests(populated, populated))
    assert collect_sorted(merkle.diff_manifests(populated, empty)) == [
        ("src0", 0, "removed", 1, 0)
    ]


def test_single_document_root_equals_leaf_hash(spark):
    docs = documents(spark, ["alone"])
    (row,) = merkle.verify_documents(merkle.build_manifest(docs), docs).collect()
    assert row.leaf == row.subroot == row.root == reference_leaf_hash(docs.first())
    assert row.verified and row.proof == []


def test_empty_manifest_has_no_root_and_verifies_no_documents(spark):
    manifest = merkle.build_manifest(documents(spark, []))
    assert (
        manifest.root() is None
        and not merkle.build_inclusion_proofs(manifest).collect()
    )
    assert (
        not merkle.verify_documents(manifest, documents(spark, ["new"]))
        .first()
        .verified
    )
