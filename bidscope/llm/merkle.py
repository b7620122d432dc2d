"""Merkle manifest of a dataset: one digest that vouches for every document, and a proof for each.

Each language has a tree over its documents in ascending ``doc_id``; the trees'
roots, ordered by language, have a tree of their own.  Every node covers up to
eight nodes below it, and its digest is the SHA-256 of theirs as hex text.

Trees are stored as blocks of four levels, so a tree over many documents is built by
many tasks, and the roots of its blocks are the leaves of the next blocks above.
Within a block, nodes lie in van Emde Boas order: the upper half of the levels
first, then each subtree below it, each laid out in the same way.  Whatever the
size of a memory page, a walk from leaf to root then crosses few of them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.joins import dimension_join
from bidscope.operators.ordering import global_positions

FANOUT = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCKS = "tree long, place long, size long, digest binary, nodes binary"
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a document: its fields in order, each as byte count, colon and value, or ``-`` if null."""
    values = (F.col(c).cast("string") for c in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


# ---------------------------------------------------------------- one block


def _nodes(levels: int) -> int:
    """How many nodes a complete tree of so many levels has."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For each level of a complete tree, root first, where its nodes are stored."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    top = levels // 2
    bottom = levels - top
    bases = _nodes(top) + np.arange(FANOUT**top) * _nodes(bottom)
    return addresses(top) + tuple((bases[:, None] + below).ravel() for below in addresses(bottom))


def _height(leaves: int, of_tree: int, most: int) -> int:
    """Steps from a block's leaves to its root: as few as they need if the block is a whole tree, else ``most``."""
    return most if of_tree > FANOUT**most else next(h for h in range(most + 1) if FANOUT**h >= leaves)


def build_block(leaves: np.ndarray, height: int) -> np.ndarray:
    """All digests of a block, 32 bytes each, in stored order; places without a node stay zero."""
    at = addresses(height + 1)
    stored = np.zeros((_nodes(height + 1), 32), np.uint8)
    level = leaves
    stored[at[height][: len(level)]] = level
    for depth in range(height - 1, -1, -1):
        runs = (level[i : i + FANOUT].tobytes().hex().encode() for i in range(0, len(level), FANOUT))
        level = np.frombuffer(b"".join(hashlib.sha256(run).digest() for run in runs), np.uint8).reshape(-1, 32)
        stored[at[depth][: len(level)]] = level
    return stored


def sibling_paths(stored: np.ndarray, leaves: int, height: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf of a block: the digests beside it and beside each node over it, as hex text, lowest first.

    ``above`` is the path that continues from the block's root.
    """
    at = addresses(height + 1)
    paths = [above]
    for depth in range(1, height + 1):
        count = -(-leaves // FANOUT ** (height - depth))
        text = stored[at[depth][:count]].tobytes().hex()
        below = []
        for i in range(count):
            first = i - i % FANOUT
            beside = {"before": text[first * 64 : i * 64], "after": text[(i + 1) * 64 : (first + FANOUT) * 64]}
            below.append([beside, *paths[i // FANOUT]])
        paths = below
    return paths


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _build(table: pa.Table, levels: int) -> pa.Table:
    table = table.sort_by("place")
    size = table["size"][0].as_py()
    stored = build_block(_digests(table["digest"]), _height(len(table), size, levels))
    return pa.table({
        "tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // FANOUT**levels]), "size": pa.array([-(-size // FANOUT**levels)]),
        "digest": pa.array([stored[0].tobytes()], pa.binary()), "nodes": pa.array([stored.tobytes()], pa.binary())})


def _descend(below: pa.Table, block: pa.Table, columns: list[str]) -> pa.Table:
    below = below.sort_by("place")
    stored = np.frombuffer(block["nodes"][0].as_py(), np.uint8).reshape(-1, 32)
    height = next(h for h in range(len(stored)) if _nodes(h + 1) == len(stored))
    paths = sibling_paths(stored, len(below), height, block["path"][0].as_py())
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return below.append_column("path", pa.array(paths, kind)).select(columns)


# ---------------------------------------------------------------- whole dataset


@dataclass
class Manifest:
    """A stored manifest: the documents' leaves, and blocks of nodes from the lowest up, per language and above all languages."""

    leaves: DataFrame
    within: list[DataFrame]
    across: list[DataFrame]
    block_levels: int

    def root(self) -> str | None:
        """The digest that vouches for the whole dataset; none if it has no documents."""
        top = self.across[-1].select(F.lower(F.hex("digest"))).first()
        return top and top[0]


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT**levels))


def _levels(nodes: DataFrame, folder: str, block_levels: int) -> list[DataFrame]:
    """Build and store blocks over the nodes, then over the blocks' roots, until each tree has one root."""
    def build(nodes: pa.Table) -> pa.Table:
        return _build(nodes, block_levels)

    levels: list[DataFrame] = []
    while not levels or levels[-1].where("size > 1").limit(1).count():
        below = (levels[-1] if levels else nodes).select("tree", "place", "size", "digest")
        built = _in_blocks(below, block_levels).groupBy("tree", "block").applyInArrow(build, BLOCKS)
        levels.append(_stored(built, f"{folder}-{len(levels)}"))
    return levels


def write_manifest(documents: DataFrame, folder: str, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the manifest of a documents table and store it under ``folder``, which must be new.

    Rows with equal ``doc_id`` are leaves of their own, ordered by digest; a null id comes
    first.  Columns that are not part of a leaf are ignored.  An empty table has an empty manifest.
    """
    # A null language sorts before all others, the empty one included.
    language = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    found = documents.select(language.alias("language"), "doc_id", F.unhex(leaf_digest()).alias("digest"))
    placed = global_positions(found, [F.col("language"), F.col("doc_id").asc_nulls_first(), F.col("digest")], "at")
    trees = placed.groupBy("language").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    numbered = global_positions(trees, [F.col("language")], "tree")
    leaves = dimension_join(placed, numbered, "language", "inner").select(
        (F.col("tree") - 1).alias("tree"), (F.col("at") - F.col("first")).alias("place"), "size", "doc_id", "digest"
    )
    leaves = _stored(leaves, f"{folder}/leaves")
    within = _levels(leaves, f"{folder}/language", block_levels)
    subroots = _under_one_root(within[-1]).withColumn("size", F.lit(numbered.count()))
    return Manifest(leaves, within, _levels(subroots, f"{folder}/dataset", block_levels), block_levels)


def _under_one_root(roots: DataFrame) -> DataFrame:
    """The roots of all trees as leaves of one tree."""
    return roots.withColumn("place", F.col("tree")).withColumn("tree", F.lit(0).cast("long"))


# ---------------------------------------------------------------- proofs


def _with_paths(below: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """Add ``path`` to each node: the digests beside it on every level, up to the root of its block and then on."""
    columns = [c for c in below.columns if c != "path"] + ["path"]
    schema = below.withColumn("path", F.lit(None).cast(PATH)).select(columns).schema
    over = blocks.select("tree", F.col("place").alias("block"), "nodes", "path")
    return (
        _in_blocks(below, levels).groupBy("tree", "block").cogroup(over.groupBy("tree", "block"))
        .applyInArrow(partial(_descend, columns=columns), schema)
    )


def proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """The manifest's leaves, which may have further columns, with their ``path`` to the dataset's root.

    ``path`` lists, from the leaf up, the digests before and after each node in its run, joined to one text each.
    """
    blocks = manifest.across[-1].withColumn("path", F.array().cast(PATH))
    for below in manifest.across[-2::-1]:
        blocks = _with_paths(below, blocks, manifest.block_levels)
    roots = _with_paths(_under_one_root(manifest.within[-1]), blocks, manifest.block_levels)
    blocks = roots.withColumn("tree", F.col("place")).withColumn("place", F.lit(0).cast("long"))
    for below in [*manifest.within[-2::-1], leaves]:
        blocks = _with_paths(below, blocks, manifest.block_levels)
    return blocks


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the digests on its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def audit(received: DataFrame, manifest: Manifest) -> DataFrame:
    """Check a received copy of the documents against the manifest; one row per document of the manifest.

    ``leaf``, ``subroot`` (its language's root), ``root`` and ``proof_sha256`` (the digest of all siblings on
    the path) come from the manifest.  ``folded_root`` follows from the received document, and ``verified``
    says whether it is the root.  A document that was not received has no ``folded_root`` and is not verified;
    received documents that the manifest does not know are left out.  Rows with equal ``doc_id`` are compared in
    the order of their digests.
    """
    copies = Window.partitionBy("doc_id").orderBy("digest")
    known = manifest.leaves.withColumn("copy", F.row_number().over(copies))
    found = received.select("doc_id", F.unhex(leaf_digest()).alias("digest")).select(
        F.col("doc_id").alias("found_id"), F.row_number().over(copies).alias("found_copy"), F.col("digest").alias("found")
    )
    subroots = manifest.within[-1].select("tree", F.col("digest").alias("subroot"))
    leaves = known.join(found, known["doc_id"].eqNullSafe(found["found_id"]) & (F.col("copy") == F.col("found_copy")), "left")
    proven = proofs(dimension_join(leaves, subroots, "tree", "inner").select("tree", "place", "doc_id", "digest", "found", "subroot"), manifest)

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["before"], beside["after"])), "")
    return proven.select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), F.lit(manifest.root()).cast("string").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), folded(text("found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
