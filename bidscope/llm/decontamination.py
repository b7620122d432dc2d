"""Finds benchmark items inside documents by greedy string tiling.

Word runs of ``seed`` words that a document shares with an item are the seeds.
Seeds on one diagonal grow into matches; the longest match is marked first, then
the longest among the words still free on both sides, until none of ``seed``
words is left.  A document is contaminated by an item when the marked words
cover enough of the item, in whatever order its passages appear.
"""

from __future__ import annotations

import heapq
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.hashing import slices, text_words, windows
from bidscope.sources.tables import read_table

BLOCK_BYTES = 32 << 20
PAIRS = 2_000_000
SLICE_BYTES = 1 << 20
FOUND = (
    "doc_id long, item_id long, item_words long, matched_words long, coverage double, "
    "tiles array<struct<doc_word: long, item_word: long, n_words: long>>"
)


class Seeds:
    """The word runs of a block of benchmark items, ordered for lookup."""

    def __init__(self, ids: list[int], texts: list[str], seed: int):
        words = text_words(pa.array(texts, pa.string()), lower=True)
        hashes, at = windows(words, seed)
        item = np.searchsorted(words.first, at, side="right") - 1
        order = np.argsort(hashes, kind="stable")
        self.seed, self.ids, self.sizes = seed, ids, words.counts()
        self.hashes, self.item, self.place = hashes[order], item[order], (at - words.first[item])[order]
        self.by_item = np.argsort(self.item, kind="stable")
        self.first = np.searchsorted(self.item[self.by_item], np.arange(len(ids) + 1))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[hashes >> np.uint64(44)] = True

    def of(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of one item's runs, ascending, and their places."""
        own = self.by_item[self.first[item] : self.first[item + 1]]
        return self.hashes[own], self.place[own]


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range ``low:high``, after the index of its range."""
    n = high - low
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def tiles(doc: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Longest matches first, without overlap on either side: ``(doc_word, item_word, n_words)``.

    ``doc`` and ``item`` hold where each shared run of ``seed`` words starts.
    Ties go to the match that starts first in the document, then in the item.
    """
    order = np.lexsort((doc, doc - item))
    doc, item = doc[order], item[order]
    edges = np.flatnonzero((np.diff(doc - item) != 0) | (np.diff(doc) != 1)) + 1
    waiting = [(-(len(run) + seed - 1), int(run[0]), int(at[0]))
               for run, at in zip(np.split(doc, edges), np.split(item, edges), strict=True)]
    heapq.heapify(waiting)
    used_doc, used_item, found = set(), set(), []
    while waiting:
        n, d, i = heapq.heappop(waiting)
        free = [k for k in range(-n) if d + k not in used_doc and i + k not in used_item]
        if len(free) == -n:
            found.append((d, i, -n))
            used_doc.update(range(d, d - n))
            used_item.update(range(i, i - n))
            continue
        for part in np.split(np.array(free, np.int64), np.flatnonzero(np.diff(free) != 1) + 1):
            if len(part) >= seed:
                heapq.heappush(waiting, (-len(part), d + int(part[0]), i + int(part[0])))
    return found


def reachable(row: np.ndarray, hashes: np.ndarray, seeds: Seeds, coverage: float):
    """``(row, item)`` pairs where the shared runs, even with overlaps, cover enough of the item.

    Each different run of a text counts once, so neither a line that a text repeats nor one that
    many items share takes much memory.
    """
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    once = np.append(True, (np.diff(row) != 0) | (hashes[1:] != hashes[:-1]))[: len(row)]
    row, hashes = row[once], hashes[once]
    low, high = (np.searchsorted(seeds.hashes, hashes, side=s) for s in ("left", "right"))
    # Whole texts at a time, up to about PAIRS shared runs.
    ends = np.flatnonzero(np.append(np.diff(row) != 0, True)[: len(row)]) + 1
    part = np.cumsum(high - low)[ends - 1] // PAIRS
    cuts = ends[np.flatnonzero(np.append(np.diff(part) != 0, True)[: len(part)])]
    for a, b in zip([0, *cuts.tolist()], cuts.tolist(), strict=False):
        at, seed = spread(low[a:b], high[a:b])
        r, item, place = row[a:b][at], seeds.item[seed], seeds.place[seed]
        order = np.lexsort((place, item, r))
        r, item, place = r[order], item[order], place[order]
        starts = np.flatnonzero(np.append(True, (np.diff(r) != 0) | (np.diff(item) != 0))[: len(r)])
        if not len(starts):
            continue
        words = np.minimum(np.diff(place, append=0), seeds.seed)
        words[np.append(starts[1:], len(r)) - 1] = seeds.seed
        enough = np.add.reduceat(words, starts) >= coverage * seeds.sizes[item[starts]]
        yield from zip(r[starts[enough]].tolist(), item[starts[enough]].tolist(), strict=True)


def matches(texts: pa.Array, seeds: Seeds, coverage: float):
    """``(row, item, tiles)`` for every text that covers enough of an item."""
    words = text_words(texts, lower=True)
    hashes, at = windows(words, seeds.seed)
    maybe = np.flatnonzero(seeds.filter[hashes >> np.uint64(44)])
    hashes, at = hashes[maybe], at[maybe]
    row = np.searchsorted(words.first, at, side="right") - 1
    for r, i in reachable(row, hashes, seeds, coverage):
        own = slice(*np.searchsorted(row, [r, r + 1]))
        known, places = seeds.of(i)
        hit, seed = spread(*(np.searchsorted(known, hashes[own], side=s) for s in ("left", "right")))
        found = tiles(at[own][hit] - words.first[r], places[seed], seeds.seed)
        if sum(n for _, _, n in found) >= coverage * seeds.sizes[i]:
            yield r, i, found


def _blocks(benchmark: DataFrame, seed: int) -> list:
    """The benchmark in blocks of bounded size, each as a broadcast of its seeds."""
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES)
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).orderBy("item_id", "text").collect()
        yield items.sparkSession.sparkContext.broadcast(Seeds([r.item_id for r in rows], [r.text for r in rows], seed))


def _report(batches, block, coverage: float):
    for batch in slices(batches, limit=SLICE_BYTES):
        seeds, ids = block.value, batch["doc_id"]
        found = [
            {"doc_id": ids[r].as_py(), "item_id": seeds.ids[i], "item_words": int(seeds.sizes[i]),
             "matched_words": (n := sum(t[2] for t in marked)), "coverage": n / int(seeds.sizes[i]),
             "tiles": [dict(zip(("doc_word", "item_word", "n_words"), t, strict=True)) for t in sorted(marked)]}
            for r, i, marked in matches(batch["text"], seeds, coverage)
        ]
        if found:
            tile = pa.struct([(k, pa.int64()) for k in ("doc_word", "item_word", "n_words")])
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int64()), ("matched_words", pa.int64()),
                ("coverage", pa.float64()), ("tiles", pa.list_(tile))]))


def contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = 5) -> DataFrame:
    """One row per document and benchmark item whose words the document covers to ``coverage`` or more.

    Words are compared in lower case (A-Z only).  Items of fewer than ``seed``
    words cannot be told from common phrases and match nothing; null texts and
    null item ids are left out.  Repeated documents are reported once each.
    """
    rows = documents.select("doc_id", "text")
    reports = [rows.mapInArrow(partial(_report, block=b, coverage=coverage), FOUND) for b in _blocks(benchmark, seed)]
    if not reports:
        return documents.sparkSession.createDataFrame([], FOUND)
    whole = reports[0]
    for report in reports[1:]:
        whole = whole.unionByName(report)
    return whole


def _clean(batches, block, coverage: float):
    for batch in slices(batches, limit=SLICE_BYTES):
        keep = np.ones(len(batch), bool)
        keep[[r for r, _, _ in matches(batch["text"], block.value, coverage)]] = False
        yield batch.filter(pa.array(keep))


def without_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = 5) -> DataFrame:
    """The documents, all columns kept, that cover no benchmark item to ``coverage`` or more."""
    for block in _blocks(benchmark, seed):
        documents = documents.mapInArrow(partial(_clean, block=block, coverage=coverage), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table that holds most of a benchmark item, with the matching passages."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
