"""Removal of repeated passages against a plain search for equal runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidscope.llm import repeated_passages as rp
from bidscope.llm.hashing import text_words, windows
from tests.llm.texts import documents, phrase


def brute_force(texts, width):
    split = [[w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for t in texts]
    seen = Counter(tuple(ws[i : i + width]) for ws in split for i in range(len(ws) - width + 1))
    out = []
    for ws in split:
        gone = {j for i in range(len(ws) - width + 1) if seen[tuple(ws[i : i + width])] > 1 for j in range(i, i + width)}
        out.append((" ".join(w for j, w in enumerate(ws) if j not in gone), len(ws), len(gone)))
    return out


@pytest.mark.parametrize("partitions", [1, 20])
def test_same_as_plain_search(spark, partitions):
    rng = random.Random(5)
    passage, long_one = phrase(rng, 12), phrase(rng, 40)
    texts = [" ".join(phrase(rng, rng.randrange(60)) + rng.choice([passage, passage[1:], long_one, []]) + phrase(rng, 9))
             for _ in range(60)]
    texts += [None, "", "\n \t", "é  ß\n日本", "one two", " ".join(passage), " ".join(passage * 3), "a " * 500, texts[3], texts[3]]
    got = rp.without_repeated_passages(documents(spark, texts).repartition(partitions), width=10).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id)] == brute_force(texts, 10)


def test_no_rows_and_repeated_ids(spark):
    text = " ".join(phrase(random.Random(1), 40))
    docs = documents(spark, [text, text, "other words"], ids=[1, 1, None])
    got = sorted((tuple(r) for r in rp.without_repeated_passages(docs).collect()), key=str)
    assert got == [(1, "", 40, 40), (1, "", 40, 40), (None, "other words", 2, 0)]
    assert rp.without_repeated_passages(docs.limit(0)).collect() == []


def test_packed_numbers_come_back():
    for values in ([], [0], [5, 2, 2**40, -7], list(range(100))):
        assert rp.unpacked(rp.packed(np.array(values, np.int64))).tolist() == values


def _rows(spark, texts):
    return documents(spark, texts).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def test_settled_places_spread_over_the_buckets(spark):
    rng = random.Random(7)
    texts = [" ".join(phrase(rng, 20)) for _ in range(60)]
    dealt = rp._dealt_out(_rows(spark, texts * 2).repartition(1), 10).where("settled").groupBy("bucket").agg(F.sum(F.length("owners")).alias("n")).collect()
    assert len(dealt) > 5
    assert max(r.n for r in dealt) < 0.4 * sum(r.n for r in dealt)


def test_runs_around_a_frequent_phrase_spread_over_the_buckets(spark, monkeypatch):
    rng = random.Random(8)
    # Two words that nearly all windows of ten share as their smallest pair.
    pairs = [[f"p{i}", f"q{i}"] for i in range(3000)]
    words = text_words(pa.array([" ".join(p) for p in pairs]))
    hashes, _ = windows(words, 2)
    common = pairs[int(np.argmin(hashes))]
    texts = [" ".join(phrase(rng, 9, 10**6) + common + phrase(rng, 9, 10**6)) for _ in range(500)]
    expected = brute_force(texts + texts[:3], 10)
    monkeypatch.setattr(rp, "BUCKET_WINDOWS", 1000)
    dealt = rp._dealt_out(_rows(spark, texts), 10).groupBy("bucket").agg(F.sum(F.length("hashes") / 8).alias("n")).collect()
    assert sum(r.n for r in dealt) == 500 * 11
    assert max(r.n for r in dealt) < 2000
    got = rp.without_repeated_passages(documents(spark, texts + texts[:3]), width=10).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id)] == expected
