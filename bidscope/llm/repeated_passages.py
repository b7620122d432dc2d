"""Removes passages that occur more than once in a corpus.

Every run of ``width`` words is fingerprinted and dealt out by its smallest short
word run, so that all occurrences of a passage meet wherever they stand.  A word is
removed when some run that covers it also starts elsewhere, in the same document
or another one.  All copies go, the first included; runs are judged on the
corpus as it came.

Occurrences that meet in one batch are settled there, and one of them tells the
rest of the corpus, so that no task gathers all places of a frequent passage.
Where a short run is so frequent that too many different passages would meet, they
are dealt out by their own fingerprints instead.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.hashing import Words, anchors, dealt, slices, text_words, windows
from bidscope.sources.tables import read_table

BUCKET_WINDOWS = 2_000_000
SLICE_BYTES = 4 << 20
BUCKET = "bucket long, hashes binary, known binary, owners binary, counts binary, places binary, settled boolean"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as steps from one to the next, byte by byte: small steps leave long runs of zeros."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` wrote."""
    columns = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).view(np.int64).ravel())


def _places(owners: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places in text order, with each owner named once."""
    edges = np.flatnonzero(np.diff(owners, prepend=~owners[:1]))
    return owners[edges].tobytes(), packed(np.diff(np.append(edges, len(owners)))), packed(places)


def _count(batches, width: int, buckets: int):
    """How many runs of words the anchors would send to each bucket."""
    counts = np.zeros(buckets, np.int64)
    for batch in slices(batches, limit=SLICE_BYTES):
        words = text_words(batch["text"])
        _, at = windows(words, width)
        if len(at):
            counts += np.bincount((anchors(words, width, at) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])


def _deal(batches, width: int, buckets: int, crowded: np.ndarray):
    """Deal the batch's runs of words out by anchor, those of ``crowded`` buckets by fingerprint."""
    for batch in slices(batches, limit=SLICE_BYTES):
        words = text_words(batch["text"])
        hashes, at = windows(words, width)
        if not len(at):
            continue
        row = np.searchsorted(words.first, at, side="right") - 1
        owners, places = batch["row_key"].to_numpy()[row], at - words.first[row]
        order = np.argsort(hashes)
        begins = np.append(True, hashes[order][1:] != hashes[order][:-1])
        repeated = np.zeros(len(at), bool)
        repeated[order] = ~(begins & np.append(begins[1:], True))
        sent = ~repeated
        sent[order[begins]] = True
        rows = []
        if repeated.any():
            own, where = owners[repeated], places[repeated]
            rows.extend((bucket, b"", b"", *_places(own[i], where[i]), True) for bucket, i in dealt(own.view(np.uint64), buckets))
        keys = anchors(words, width, at)[sent]
        keys = np.where(np.isin(keys % np.uint64(buckets), crowded), hashes[sent], keys)
        hashes, known, owners, places = hashes[sent], repeated[sent], owners[sent], places[sent]
        for bucket, i in dealt(keys, buckets):
            rows.append((bucket, hashes[i].tobytes(), np.packbits(known[i]).tobytes(), *_places(owners[i], places[i]), False))
        kinds = [pa.int64(), *[pa.binary()] * 5, pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["bucket", "hashes", "known", "owners", "counts", "places", "settled"],
        )


def _repeats(table: pa.Table) -> pa.Table:
    """The places in one bucket whose run of words occurs elsewhere too."""
    blocks = table.to_pylist()
    hashes = np.frombuffer(b"".join(b["hashes"] for b in blocks), np.uint64)
    order = np.argsort(hashes)
    begins = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = ~(begins & np.append(begins[1:], True)[: len(order)])
    known = np.concatenate([np.unpackbits(np.frombuffer(b["known"], np.uint8), count=len(b["hashes"]) // 8) for b in blocks]).astype(bool)
    starts = np.flatnonzero(begins)
    if len(starts):
        told = np.repeat(np.logical_or.reduceat(known[order], starts), np.diff(np.append(starts, len(order))))
        repeated[order] |= told
    repeated &= ~known  # those are settled already
    keys, lists, at = [], [], 0
    for b in blocks:
        owners = np.repeat(np.frombuffer(b["owners"], np.int64), unpacked(b["counts"]))
        places = unpacked(b["places"])
        if not b["settled"]:
            here = repeated[at : at + len(places)]
            at += len(places)
            owners, places = owners[here], places[here]
        edges = np.flatnonzero(np.diff(owners)) + 1
        if len(owners):
            keys.extend(owners[np.append(0, edges)].tolist())
            lists.extend(packed(p) for p in np.split(places, edges))
    return pa.table({"row_key": pa.array(keys, pa.int64()), "places": pa.array(lists, pa.binary())})


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Every text with only its kept words, joined by single blanks."""
    row = np.repeat(np.arange(len(words.first) - 1), words.counts())[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    lengths = ends - starts + ~last
    offsets = np.append(0, np.cumsum(lengths))
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    out = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    out[offsets[1:][~last] - 1] = 32
    bounds = offsets[np.searchsorted(row, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _remove(batches, width: int):
    for batch in slices(batches, limit=SLICE_BYTES):
        words = text_words(batch["text"])
        change = np.zeros(len(words.hashes) + 1, np.int64)
        for first, found in zip(words.first.tolist(), batch["places"].to_pylist(), strict=False):
            for places in found or ():
                at = first + unpacked(places)
                np.add.at(change, at, 1)
                np.add.at(change, at + width, -1)
        kept = np.cumsum(change[:-1]) == 0
        before = np.append(0, np.cumsum(~kept))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], joined_words(words, kept), pa.array(words.counts()), pa.array(np.diff(before[words.first]))],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def _dealt_out(rows: DataFrame, width: int) -> DataFrame:
    """All runs of words and settled places, in buckets of bounded size."""
    # A text has at most half as many words as bytes; typical words have about six.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / 6 / BUCKET_WINDOWS) + 7
    counts = rows.select("text").mapInArrow(partial(_count, width=width, buckets=buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    crowded = np.array([r.bucket for r in counts.where(F.col("n") > 2 * BUCKET_WINDOWS).collect()], np.uint64)
    return rows.mapInArrow(partial(_deal, width=width, buckets=buckets, crowded=crowded), BUCKET)


def without_repeated_passages(documents: DataFrame, width: int = 35) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: every document without the passages that repeat.

    Words are the runs between ASCII white space, compared unchanged.  The new
    text joins the words that are left by single blanks.  Null and blank texts
    have no words and give an empty text; texts of fewer than ``width`` words
    stay whole.  Repeated rows count as separate documents, so they remove each
    other's passages.  Other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = (
        _dealt_out(rows, width)
        .groupBy("bucket")
        .applyInArrow(_repeats, "row_key long, places binary")
        .groupBy("row_key")
        .agg(F.collect_list("places").alias("places"))
    )
    return rows.join(found, "row_key", "left").select("doc_id", "text", "places").mapInArrow(
        partial(_remove, width=width), "doc_id long, text string, n_words long, n_removed long"
    )


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated passages cost it, and a digest of what is left."""
    cleaned = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
