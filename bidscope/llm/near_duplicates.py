"""Near-duplicate documents: an exact similarity join on word shingles.

A document's set holds its distinct five-word shingles.  Two documents link
when their sets' Jaccard similarity reaches the threshold, and linked documents
form a group.  Every link between different texts counts, at any corpus size:

1. Equal sets are one from the start, however many copies there are.
2. Each set's first half, in fingerprint order, is dealt out by fingerprint.  A
   set that shares too few of them with any other cannot link and drops out.
3. Of the remaining sets, only the rarest shingles are joined.  Two sets that
   link must meet on one of these, so connected sets make up candidate groups.
4. A signature tree (see :mod:`bidscope.llm.signature_tree`) finds the links
   within each group, block by block where a group is large.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.hashing import dealt, mixed, slices, text_words, windows
from bidscope.llm.signature_tree import link
from bidscope.operators.devices import connected_components
from bidscope.operators.joins import selective_join
from bidscope.sources.tables import read_table

HEAD = 0.5
BUCKET_POSTINGS = 1_000_000
BLOCK_SHINGLES = 2_000_000
HASHED_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as ascending fingerprints.

    A text of fewer words than ``width`` has its whole word sequence as its one
    shingle; a text without words has none.  Texts are hashed a few at a time, which
    keeps the intermediate arrays small.
    """
    parts = slices([pa.record_batch({"text": texts})], limit=HASHED_BYTES)
    return [found for part in parts for found in _shingle_sets(part["text"], width)]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = text_words(texts, lower=True)
    values, _ = windows(words, width)
    counts = words.counts()
    ends = np.cumsum(np.maximum(counts - width + 1, 0))
    sets = []
    for i, end in enumerate(ends.tolist()):
        if counts[i] >= width:
            found = np.sort(values[end - (counts[i] - width + 1) : end])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif counts[i]:
            whole = words.hashes[words.first[i] : words.first[i + 1]]
            places = np.arange(1, len(whole) + 1, dtype=np.uint64)
            sets.append(mixed(mixed(whole * (places * np.uint64(2) + np.uint64(1))).sum(keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _identities(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent fingerprints of each whole set."""
    return tuple(
        np.array([mixed(s + np.uint64(seed)).sum() for s in sets], np.uint64).view(np.int64) for seed in (1, 2)
    )


def _summaries(batches, width: int):
    for batch in slices(batches):
        sets = shingle_sets(batch["text"], width)
        one, two = _identities(sets)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(one), pa.array(two)],
            ["doc_id", "n_shingles", "set_id", "set_check"],
        )


def _heads(batches, width: int, buckets: int):
    """Deal the first half of every set out by fingerprint.

    Fingerprints that several sets of a batch share are credited here; a single
    posting without owner tells the other batches about them.
    """
    for batch in slices(batches):
        sets = {int(i): s for i, s in zip(*_keyed(batch, width), strict=True) if len(s)}
        heads = [s[: math.ceil(HEAD * len(s))] for s in sets.values()]
        if not heads:
            continue
        owners = np.repeat(np.array(list(sets), np.int64), [len(h) for h in heads])
        values = np.concatenate(heads)
        _, first, inverse, count = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
        common = count[inverse] > 1
        credited, credits = np.unique(owners[common], return_counts=True)
        single = ~common
        single[first] = True
        values, owners, known = values[single], owners[single], common[single]
        rows = [(b, values[at].tobytes(), owners[at].tobytes(), known[at].tobytes()) for b, at in dealt(values, buckets)]
        rows[0] += (credited.tobytes(), credits.tobytes())
        columns = zip(*(r + (None,) * (6 - len(r)) for r in rows), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
            ["bucket", "hashes", "owners", "known", "credited", "credits"],
        )


def _keyed(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    sets = shingle_sets(batch["text"], width)
    return _identities(sets)[0], sets


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _credit(table: pa.Table) -> pa.Table:
    """Per set, how many of its fingerprints in this bucket another set has as well."""
    values, owners, known = (_joined(table[c], k) for c, k in (("hashes", np.uint64), ("owners", np.int64), ("known", bool)))
    order = np.argsort(values)
    starts = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1]))
    low, high = (f.reduceat(owners[order], starts) for f in (np.minimum, np.maximum))
    shared = (low != high) | np.logical_or.reduceat(known[order], starts)
    shared = np.repeat(shared, np.diff(np.append(starts, len(order))))
    gained, credits = np.unique(owners[order][shared & ~known[order]], return_counts=True)
    return pa.table({
        "set_id": np.append(gained, _joined(table["credited"], np.int64)),
        "credit": np.append(credits, _joined(table["credits"], np.int64)),
    })


def _all_shingles(batches, width: int):
    for batch in slices(batches):
        ids, sets = _keyed(batch, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"]
        )


def _candidates(documents: DataFrame, sets: DataFrame, width: int, similarity: float) -> DataFrame:
    """The sets that share enough shingles with others to link with one of them."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = math.ceil(total * HEAD / BUCKET_POSTINGS) + 7
    credit = (
        documents.mapInArrow(
            partial(_heads, width=width, buckets=buckets),
            "bucket long, hashes binary, owners binary, known binary, credited binary, credits binary",
        )
        .groupBy("bucket")
        .applyInArrow(_credit, "set_id long, credit long")
        .groupBy("set_id")
        .agg(F.sum("credit").alias("credit"))
    )
    least = (HEAD + similarity - 1) * similarity
    return (
        sets.join(credit, "set_id")
        .where(F.col("credit") >= least * F.col("n_shingles"))
        .select("doc_id", "set_id", "n_shingles")
        .checkpoint()
    )


def _candidate_groups(documents: DataFrame, chosen: DataFrame, width: int, similarity: float) -> DataFrame:
    """``(set_id, group)`` for all sets that meet another one on one of their rarest shingles."""
    shingles = (
        selective_join(documents, chosen.select("doc_id"), "doc_id", "inner")
        .mapInArrow(partial(_all_shingles, width=width), "set_id long, shingles array<long>")
        .select("set_id", F.explode("shingles").alias("shingle"))
    )
    # Written tables on one side let Spark split a shingle that very many sets hold.
    counts = shingles.groupBy("shingle").count().where("count > 1").checkpoint()
    by_rarity = Window.partitionBy("set_id").orderBy("count", "shingle")
    everywhere = Window.partitionBy("set_id")
    size = F.col("n_shingles")
    met = (
        shingles.join(counts, "shingle")
        .select("*", F.row_number().over(by_rarity).alias("place"), F.count("*").over(everywhere).alias("shared"))
        .join(chosen.select("set_id", "n_shingles"), "set_id")
        .where(F.col("place") + size - F.col("shared") <= size - F.ceil(similarity * size) + 1)
        .select("set_id", "shingle")
        .checkpoint()
    )
    centres = met.groupBy("shingle").agg(F.min("set_id").alias("dst"), F.count("*").alias("n")).where("n > 1").checkpoint()
    edges = (
        met.join(centres, "shingle").where("set_id != dst").select(F.col("set_id").alias("src"), "dst").distinct().checkpoint()
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(edges, nodes).select(F.col("node").alias("set_id"), F.col("component").alias("group"))


def _with_shingles(batches, width: int):
    for batch in slices(batches):
        sets = shingle_sets(batch["text"], width)
        yield batch.drop_columns(["doc_id", "text"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))


def _links(table: pa.Table, similarity: float) -> pa.Table:
    ids, tasks, labels = (table[c].to_numpy() for c in ("set_id", "task", "label"))
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    roots = link(sets, tasks, labels, similarity)
    linked = roots != np.arange(len(roots))
    return pa.table({"src": ids[linked], "dst": ids[roots[linked]]})


def _linked(documents: DataFrame, tasks: DataFrame, width: int, similarity: float) -> DataFrame:
    """Search each task's sets; ``tasks`` has doc_id, set_id, n_shingles, task and label."""
    tasks = tasks.checkpoint()
    total = tasks.agg(F.sum("n_shingles")).first()[0] or 0
    parts = math.ceil(4 * total / BLOCK_SHINGLES) + 7  # so many that full blocks seldom share one
    return (
        selective_join(documents, tasks.select("doc_id", "set_id", "task", "label"), "doc_id", "inner")
        .mapInArrow(partial(_with_shingles, width=width), "set_id long, task long, label long, shingles binary")
        .groupBy(F.pmod(F.xxhash64("task"), F.lit(parts)))
        .applyInArrow(lambda table: _links(table, similarity), "src long, dst long")
        .checkpoint()
    )


def _groups(documents: DataFrame, chosen: DataFrame, width: int, similarity: float) -> DataFrame:
    """``(node, component)`` of all sets that link with another one."""
    groups = _candidate_groups(documents, chosen, width, similarity).checkpoint()
    sizes = groups.join(chosen, "set_id").groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = (
        groups.join(sizes.checkpoint(), "group")
        .join(chosen, "set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
        .checkpoint()
    )

    def components(links: DataFrame) -> DataFrame:
        nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
        return connected_components(links, nodes).checkpoint()

    def search(rows: DataFrame, *task) -> DataFrame:
        return _linked(documents, rows.withColumn("task", F.xxhash64("group", *task)), width, similarity)

    links = search(members.withColumn("label", F.col("set_id")), "block")
    found = components(links)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return found

    def labelled() -> DataFrame:
        return large.join(found, large["set_id"] == found["node"], "left").withColumn("label", F.coalesce("component", "set_id")).drop("node", "component")

    # Large groups: every block meets the first one, which connects groups of close copies;
    # then the sets outside a group's largest part, in blocks of their own, meet all blocks.
    rows = labelled()
    first = rows.where("block = 0").withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)))
    found = components(links := links.union(search(rows.where("block > 0").unionByName(first), "block")))
    rows = labelled().checkpoint()
    parts = rows.groupBy("group", "label").count()
    largest = parts.groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    rest = rows.join(largest, "group").where("label != main").drop("main").checkpoint()
    shares = rest.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("shares")).checkpoint()
    every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    against = rows.join(shares, "group").withColumn("share", every_share)
    asked = rest.join(shares, "group").withColumn("share", F.pmod(F.xxhash64("set_id", F.lit(1)), "shares")).withColumn("block", every_block)
    both = against.unionByName(asked).dropDuplicates(["group", "block", "share", "set_id"])
    return components(links.union(search(both, "block", "share")))


def near_duplicates(documents: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row per document with its group's smallest ``doc_id``.

    A document without words, or with a null text, has no shingles and is a
    group of its own.  A row with a null ``doc_id`` belongs to the group of its
    text but never names one.  Repeated rows stay repeated.  ``similarity``
    must be over 0.5.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    documents = documents.select("doc_id", "text")
    rows = documents.mapInArrow(
        partial(_summaries, width=width), "doc_id long, n_shingles long, set_id long, set_check long"
    ).checkpoint()
    named = rows.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("set_id", "set_check").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")).checkpoint()
    chosen = _candidates(documents, sets, width, similarity)
    found = _groups(documents, chosen, width, similarity)
    labels = sets.join(found, sets["set_id"] == found["node"], "left").select(
        "set_id", "set_check", "doc_id", F.coalesce("component", "set_id").alias("component")
    )
    names = labels.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    named_sets = labels.join(names, "component").select("set_id", "set_check", "component_id").checkpoint()
    return (
        rows.join(named_sets, ["set_id", "set_check"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def one_per_group(documents: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Of repeated rows with one ``doc_id``, all stay or all go.
    """
    found = near_duplicates(documents, similarity, width)
    gone = found.where("component_id != doc_id").select("doc_id").distinct().checkpoint()
    return selective_join(documents, gone, "doc_id", "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
