"""Greedy string tiling against a direct search for the longest free match."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from bidscope.llm import decontamination as dc
from tests.llm.texts import documents, phrase


def brute_tiles(doc, item, seed):
    free_doc, free_item, found = [True] * len(doc), [True] * len(item), []
    while True:
        best = (seed - 1, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and free_doc[d + n] and free_item[i + n]:
                    n += 1
                if n > best[0]:
                    best = (n, d, i)
        n, d, i = best
        if n < seed:
            return sorted(found)
        found.append((d, i, n))
        free_doc[d : d + n], free_item[i : i + n] = [False] * n, [False] * n


def test_same_tiles_as_direct_search(spark):
    rng = random.Random(2)
    items = [phrase(rng, n, 60) for n in (30, 12, 25, 4)]
    texts = []
    for item in items * 8:
        a, b = sorted(rng.sample(range(len(item) + 1), 2))
        texts.append(phrase(rng, 5, 60) + item[b:] + phrase(rng, 3, 60) + item[a:b] + item[:a] + phrase(rng, 4, 60) + item[: a // 2])
    benchmark = spark.createDataFrame([(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(9, None), (None, "a b c d e f")], "item_id long, text string")
    docs = documents(spark, [" ".join(t) for t in texts] + [None, "", "short"])
    got = {(r.doc_id, r.item_id): [tuple(t) for t in r.tiles] for r in dc.contamination(docs, benchmark, 0.5, 3).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            found = brute_tiles(text, item, 3)
            if sum(n for _, _, n in found) >= 0.5 * len(item):
                expected[d, i] = found
    assert got == expected
    left = {r.doc_id for r in dc.without_contamination(docs, benchmark, 0.5, 3).collect()}
    assert left == set(range(len(texts) + 3)) - {d for d, _ in expected}


def test_benchmark_in_blocks_and_empty_tables(spark, monkeypatch):
    rng = random.Random(4)
    items = [" ".join(phrase(rng, 20)) for _ in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"before {t} after" for t in items] + ["nothing here"])
    monkeypatch.setattr(dc, "BLOCK_BYTES", 300)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in dc.contamination(docs, benchmark).collect()) == [(i, i, 1.0) for i in range(12)]
    assert [r.doc_id for r in dc.without_contamination(docs, benchmark).collect()] == [12]
    assert dc.contamination(docs, benchmark.limit(0)).collect() == []
    assert dc.without_contamination(docs, benchmark.limit(0)).count() == 13
    assert dc.contamination(docs.limit(0), benchmark).collect() == []


def test_common_phrase_takes_little_memory():
    """Many items share a line that one text repeats: only items with words of their own in the text are looked at."""
    line, rng = phrase(random.Random(1), 12), random.Random(2)
    items = [line + phrase(rng, 14, 10**6) for _ in range(2000)]
    text = " ".join(line * 5000 + items[7])
    seeds = dc.Seeds(list(range(2000)), [" ".join(i) for i in items], 5)
    tracemalloc.start()
    found = [(r, i, sum(t[2] for t in tiles)) for r, i, tiles in dc.matches(pa.array(["other", text]), seeds, 0.5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(1, 7, 26)]
    assert peak < 200 << 20


def test_many_texts_take_little_memory():
    """A task looks at about 1 MB of texts at a time, however many a batch holds."""

    class Block:
        value = dc.Seeds([1], ["one two three four five six seven"], 5)

    text = " ".join(phrase(random.Random(3), 300))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5000), "text": [text] * 4999 + ["one two three four five six seven"]})
    list(dc._clean([batch.slice(4990)], Block, 0.5))
    tracemalloc.start()
    kept = sum(len(b) for b in dc._clean([batch], Block, 0.5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kept == 4999
    assert peak < 60 << 20
