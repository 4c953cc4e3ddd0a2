"""Merkle manifest of a corpus: a single root hash plus an inclusion proof for each document.

Each source has a tree over its documents, and a top-level tree is built over their subroots. Trees
are stored as append logs in post-order, so a node directly follows its last child. A node's log
position depends only on how many subtrees of each size are complete before it. Builders can
therefore write aligned ranges of the log without coordination, and proofs can locate siblings
arithmetically instead of following pointers.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketframe.operators.joins import lookup_join, split_join
from marketframe.operators.ranking import with_position
from marketframe.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT_BITS = 4
FAN_OUT = 1 << FAN_OUT_BITS
MAX_HEIGHT = 15
TOP_TREE_ID = -1
BUILDER_LEVELS = 3
NODES_PER_BATCH = 8192
LOG_SCHEMA = "tree long, n_leaves long, position long, level int, index long, digest string, doc_id long"
PROOF_TYPE = "array<struct<before: string, after: string>>"


class MerkleNode(NamedTuple):
    """A log entry for the node at `index` within its `level`. Leaves are at level 0."""

    tree: int
    n_leaves: int
    position: int
    level: int
    index: int
    digest: str
    doc_id: int | None = None

    @property
    def is_root(self) -> bool:
        """Whether this is the only node at its level."""
        return self.n_leaves <= FAN_OUT**self.level

    @property
    def ends_run(self) -> bool:
        """Whether this node is the last child of its parent."""
        n_nodes = self.index + 1
        return n_nodes % FAN_OUT == 0 or n_nodes * FAN_OUT**self.level >= self.n_leaves


@dataclass(frozen=True)
class Manifest:
    """The `log` of all nodes, and the `sources` with their `tree`, `height` and `subroot`.

    Trees are numbered from 0 in source order. The top-level tree over the subroots has id -1.
    """

    log: DataFrame
    sources: DataFrame

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        top_tree = self.log.where(col("tree") == TOP_TREE_ID)
        return top_tree.agg(max_by("digest", "position")).first()[0]

    def write(self, path: str) -> None:
        """Write the manifest to a new directory, with the log sorted by tree and position."""
        self.log.orderBy("tree", "position").write.parquet(f"{path}/log")
        self.sources.write.parquet(f"{path}/sources")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Read a saved manifest from a directory."""
        return cls(
            spark.read.parquet(f"{path}/log"), spark.read.parquet(f"{path}/sources")
        )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<bytes>:<value>`, or `-` if null."""

    def encode_field(col_name: str) -> Column:
        value = col(col_name).cast("string")
        n_bytes = octet_length(value).cast("string")
        return coalesce(concat(n_bytes, lit(":"), value), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def log_position(level: Column, index: Column, n_leaves: Column) -> Column:
    """Compute a node's position in its tree's log.

    Leaf `e` is preceded by the roots of `e // 16^h` complete subtrees for each height `h`. A
    node's position is that of its last leaf plus its own level.
    """
    last_leaf = least(_leaf_capacity(index + 1, level), n_leaves) - 1
    return sum(
        (shiftright(last_leaf, FAN_OUT_BITS * h) for h in range(MAX_HEIGHT + 1)), level
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    builder_levels: int = BUILDER_LEVELS,
) -> Manifest:
    """Hash each row's `fields` into a leaf and build the Merkle trees over the leaves.

    Within a source, leaves are sorted by `doc_id` (nulls first), then by digest; duplicate rows
    each get their own leaf. The hex digests of every 16 consecutive nodes (possibly fewer at the
    end of a level) are hashed into a parent until one node remains. Sources are sorted bytewise,
    null first. Null and empty values produce different leaves. Empty input gives an empty
    manifest, and other columns are ignored.

    Texts of any length are hashed before the first shuffle. Each builder processes at most
    `16^builder_levels` nodes, so arbitrary skew across sources is supported.
    """
    if builder_levels < 1:
        raise ValueError(f"a builder has to climb at least one level: {builder_levels}")
    hashed = materialize(docs.select(*_name(), leaf_digest(fields).alias("digest")))
    ranked = _with_row_index(hashed, ["source", "doc_id", "digest"], "rank")
    # Wrap the source in a struct to get a null-safe join key.
    ranked = ranked.withColumn("origin", struct("source"))
    source_ranges = ranked.groupBy("origin").agg(
        F.min("rank").alias("first_rank"), count("*").alias("n_leaves")
    )
    trees = materialize(_with_row_index(source_ranges, ["origin"], "tree"))
    leaves = lookup_join(ranked, trees, ["origin"])
    log = _build_append_log(
        leaves.withColumn("index", expr("rank - first_rank")), builder_levels
    )

    subroots = log.where(_is_root()).selectExpr(
        "tree", "level AS height", "digest AS subroot"
    )
    sources = materialize(
        trees.select("tree", "origin.source", "n_leaves").join(subroots, "tree")
    )
    top_leaves = sources.select(
        lit(TOP_TREE_ID).alias("tree"),
        lit(sources.count()).alias("n_leaves"),
        col("tree").alias("index"),
        col("subroot").alias("digest"),
        lit(None).alias("doc_id"),
    )
    return Manifest(log.union(_build_append_log(top_leaves, builder_levels)), sources)


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return `doc_id`, `source`, `leaf`, `subroot` and `proof` for each document in the manifest.

    A proof has one step per level, from the leaf through the subroot to the root. Each step holds
    the concatenated sibling digests `before` and `after` the node. Proofs are several kilobytes
    each, so they are only assembled after the last shuffle.
    """
    leaves = lookup_join(_select_leaves(manifest), manifest.sources, ["tree"])
    return _with_proofs(leaves, manifest).select(
        "doc_id", "source", "leaf", "subroot", "proof"
    )


def verify_documents(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify each row's digest against the proof of the leaf with the same `source` and `doc_id`.

    Returns each row's `doc_id` and `source`, the recorded `leaf`, `subroot`, `root` and `proof`,
    the recomputed `folded_root`, and a `verified` flag that is true if the two roots match. If
    several leaves share an id (including null), the first with a matching digest is used, falling
    back to the first overall. Rows missing from the manifest have no proof and fail verification.
    Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    doc_key = struct(*_name()).alias("name")
    doc_digests = materialize(
        docs.select(doc_key, leaf_digest(fields).alias("claimed"))
    )
    leaves = lookup_join(_select_leaves(manifest), manifest.sources, ["tree"]).select(
        doc_key, struct("index", "tree", "leaf", "subroot").alias("place")
    )
    first_by_key = leaves.groupBy("name").agg(
        F.min("place").alias("named"), count("*").alias("n")
    )
    first_by_key = materialize(first_by_key)
    duplicate_key_leaves = lookup_join(
        leaves, first_by_key.where("n > 1").select("name"), ["name"], "left_semi"
    )
    first_by_digest = (
        duplicate_key_leaves.groupBy("place.leaf")
        .agg(F.min("place"))
        .toDF("claimed", "equal")
    )
    matched = split_join(doc_digests, first_by_key.drop("n"), ["name"], "left")
    matched = lookup_join(matched, first_by_digest, ["claimed"], "left")
    resolved = matched.withColumn("place", coalesce("equal", "named"))

    root = lit(manifest.root()).cast("string").alias("root")
    computed_root = compute_root_from_proof(col("claimed"), col("proof")).alias(
        "folded_root"
    )
    proofs = _with_proofs(
        materialize(resolved.select("name.*", "claimed", "place.*")), manifest
    )
    result = proofs.select(
        "doc_id", "source", "leaf", "subroot", root, "proof", computed_root
    )
    return result.withColumn("verified", expr("(folded_root = root) IS TRUE"))


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return each (`source`, `doc_id`) key whose leaves differ between two manifests.

    `change` is `added`, `removed` or `altered`; `n_before` and `n_after` are the leaf counts.
    Unlike proof verification, this also detects missing and duplicated documents. A document that
    moved to another source is reported as removed and added. Null ids and sources are treated as
    regular key values.

    No text is read, and leaves of sources with matching subroots are never shuffled.
    """

    def get_candidate_leaves(
        manifest: Manifest, other: Manifest, side: str
    ) -> DataFrame:
        state = struct("source", "subroot").alias("state")
        other_states = other.sources.select(state)
        changed = manifest.sources.select("tree", state).join(
            other_states, "state", "left_anti"
        )
        leaves = lookup_join(
            _select_leaves(manifest), changed.select("tree", "state.source"), ["tree"]
        )
        return leaves.select("source", "doc_id", "leaf", lit(side).alias("side"))

    sides = ("n_before", "n_after")
    candidates = get_candidate_leaves(before, after, "n_before").union(
        get_candidate_leaves(after, before, "n_after")
    )
    leaf_counts = candidates.groupBy("source", "doc_id", "leaf").agg(
        *(count_if(col("side") == side).alias(side) for side in sides)
    )
    key_counts = leaf_counts.groupBy("source", "doc_id").agg(
        expr("bool_or(n_before != n_after) AS differs"),
        *(F.sum(side).alias(side) for side in sides),
    )
    change = when(col("n_before") == 0, "added").when(col("n_after") == 0, "removed")
    change = change.otherwise("altered").alias("change")
    return key_counts.where("differs").select("source", "doc_id", change, *sides)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests, concatenated level by level, left to right."""
    steps = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(steps, ""), 256)


def append_nodes(block: Iterable[MerkleNode], n_levels: int) -> Iterator[MerkleNode]:
    """Yield each node of an aligned, single-level block, followed by any ancestors it completes."""
    pending_by_level: list[list[str]] = [[] for _ in range(n_levels)]
    for node in block:
        yield node
        for child_digests in pending_by_level:
            child_digests.append(node.digest)
            if node.is_root or not node.ends_run:
                break
            digest = hashlib.sha256("".join(child_digests).encode()).hexdigest()
            parent_location = node.position + 1, node.level + 1, node.index // FAN_OUT
            node = MerkleNode(node.tree, node.n_leaves, *parent_location, digest)
            child_digests.clear()
            yield node


def _build_append_log(leaves: DataFrame, builder_levels: int) -> DataFrame:
    """Build the log bottom-up in tiers, using each tier's block roots as input to the next."""
    level = lit(0)
    schema = DataType.fromDDL(LOG_SCHEMA)
    position = log_position(level, col("index"), col("n_leaves"))
    nodes = leaves.withColumns({"level": level, "position": position}).to(schema)
    node_type = to_arrow_type(schema)
    block_size = FAN_OUT**builder_levels

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_nodes = (
            MerkleNode(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        blocks = groupby(
            input_nodes, lambda node: (node.tree, node.index // block_size)
        )
        output_nodes = (
            node for _, block in blocks for node in append_nodes(block, builder_levels)
        )
        while chunk := list(islice(output_nodes, NODES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, node_type))

    tiers = []
    for base_level in range(0, MAX_HEIGHT, builder_levels):
        partitioned = nodes.repartition("tree", expr(f"index div {block_size}"))
        tier = materialize(
            partitioned.sortWithinPartitions("tree", "index").mapInArrow(
                build_subtrees, schema
            )
        )
        tiers.append(tier.where(col("level") > base_level) if base_level else tier)
        nodes = tier.where((col("level") == base_level + builder_levels) & ~_is_root())
        if not nodes.count():
            break
    return reduce(DataFrame.union, tiers)


def _with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add a `proof` column to rows that reference a leaf by `tree` and `index`."""
    child_digests = materialize(_collect_child_digests(manifest.log))
    is_top = col("tree") == TOP_TREE_ID
    heights = dict(child_digests.groupBy(is_top).agg(F.max("level")).collect())
    root = manifest.log.where(is_top & _is_root()).select(
        "tree", col("level").alias("height"), array().cast(PROOF_TYPE).alias("proof")
    )
    subroots = manifest.sources.selectExpr(
        f"{TOP_TREE_ID}L AS tree", "tree AS index", "height"
    )
    subroots = _extend_proofs(
        _propagate_proofs(root, child_digests.where(is_top), heights.get(True, 0)),
        subroots,
    )
    subroots = materialize(subroots.selectExpr("index AS tree", "height", "proof"))
    parents = _propagate_proofs(
        subroots, child_digests.where(~is_top), heights.get(False, 0)
    )
    # The join key may be skewed: any number of rows can reference the same leaf, or no leaf.
    return _extend_proofs(parents, leaves, split_join)


def _collect_child_digests(log: DataFrame) -> DataFrame:
    """Collect each parent's child digests into a `run` array, looking them up by log position."""
    child_level = col("level") - 1
    n_leaves = col("n_leaves")
    child_index = col("child")
    first_child = col("index") * FAN_OUT
    children = log.where("level > 0").select(
        "*", explode(sequence(first_child, first_child + FAN_OUT - 1)).alias("child")
    )
    child_positions = children.where(
        _leaf_capacity(child_index, child_level) < n_leaves
    ).select(
        "tree",
        "level",
        "index",
        log_position(child_level, child_index, n_leaves).alias("position"),
    )
    joined = child_positions.join(
        log["tree", "position", "digest"].hint("merge"), ["tree", "position"]
    )
    sorted_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    return joined.groupBy("tree", "level", "index").agg(sorted_digests.alias("run"))


def _propagate_proofs(
    roots: DataFrame, child_digests: DataFrame, height: int
) -> DataFrame:
    """Propagate proofs down level by level. At most 16 children per parent means no hot keys."""

    def get_virtual_parents(level: int) -> DataFrame:
        return roots.where(col("height") == level).selectExpr(
            "tree", "0L AS index", "CAST(NULL AS array<string>) AS run", "proof"
        )

    parents = get_virtual_parents(height)
    for level in range(height, 0, -1):
        nodes = _extend_proofs(
            parents, child_digests.where(col("level") == level).drop("level")
        )
        parents = nodes.unionByName(get_virtual_parents(level - 1))
    return parents


def _extend_proofs(
    parents: DataFrame, nodes: DataFrame, join_fn: Callable | None = None
) -> DataFrame:
    """Add each node's `proof`: its siblings from the parent's `run`, then the parent's proof."""
    parent_proofs = parents.selectExpr(
        "tree", "index AS parent", "run AS siblings", "proof"
    )
    children = nodes.withColumn("parent", shiftright("index", FAN_OUT_BITS))
    join_keys = ["tree", "parent"]
    joined = (
        join_fn(children, parent_proofs, join_keys, "left")
        if join_fn
        else children.join(parent_proofs.hint("merge"), join_keys)
    )
    child_offset = (col("index") % FAN_OUT).cast("int")
    step = struct(
        array_join(F.slice("siblings", 1, child_offset), "").alias("before"),
        array_join(F.slice("siblings", child_offset + 2, FAN_OUT), "").alias("after"),
    )
    proof = when(isnull("siblings"), col("proof")).otherwise(
        array_prepend("proof", step)
    )
    return joined.select(*nodes.columns, proof.alias("proof"))


def _select_leaves(manifest: Manifest) -> DataFrame:
    doc_leaves = manifest.log.where((col("level") == 0) & (col("tree") != TOP_TREE_ID))
    return doc_leaves.select("tree", "index", "doc_id", col("digest").alias("leaf"))


def _name() -> list[Column]:
    return [
        col("source").cast("string").alias("source"),
        expr("bigint(doc_id) AS doc_id"),
    ]


def _with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    indexed = with_position(df.withColumn("corpus", lit(0)), ["corpus"], order_by)
    return indexed.select(*df.columns, col("position").alias(output_col))


def _leaf_capacity(n_nodes: Column, level: Column) -> Column:
    return call_function("shiftleft", n_nodes.cast("long"), FAN_OUT_BITS * level)


def _is_root() -> Column:
    return col("n_leaves") <= _leaf_capacity(lit(1), col("level"))
