"""Source targets, evenness of the schedule and words taken."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bidscope.llm import mixing
from tests.llm.texts import documents, phrase


def brute_targets(sizes, weights=(5, 2, 1), volume=1.5, most=2):
    """Share by weight; take back what is over a source's limit and share it again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = volume * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    names = ["b", "a", "hot", "ü", None, "", "Z", "small", "empty"]
    texts, sources = [], []
    for i in range(700):
        source = "hot" if i % 3 == 0 else "small" if i == 1 else rng.choice(names[:7])
        texts.append(" ".join(phrase(rng, rng.choice([1, 20, 60, 400]))))
        sources.append(source)
    return documents(spark, texts + [None, " ", ""], sources=sources + ["empty", "hot", None])


def test_words_taken_come_near_the_targets(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = mixing.words_taken(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(703))
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 2 * r.size
    expected = brute_targets(sizes)
    for s, words in expected.items():
        assert target[s] == pytest.approx(words)
        assert taken[s] == pytest.approx(words, abs=20)
    assert sorted(map(tuple, mixing.words_taken(spark, scratch).collect())) == sorted(map(tuple, rows))


def test_every_stretch_holds_the_sources_in_their_shares(docs):
    rows = mixing.schedule(docs, slots=2000).where("slot is not null").collect()
    total = sum(r.n_words for r in rows)
    target = {r.source: r.target for r in rows}
    for low in range(0, 2000, 500):
        part = [r for r in rows if low < r.slot <= low + 500]
        for s, words in target.items():
            assert sum(r.n_words for r in part if r.source == s) / total == pytest.approx(words / total / 4, abs=0.005)


def test_mixed_documents_are_whole(spark, docs):
    got = mixing.mixed(docs)
    assert got.schema == docs.schema
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = got.collect()
    assert all(texts[r.doc_id] == r.text for r in rows) and len(rows) > 300
    assert mixing.mixed(docs.limit(0)).collect() == []


def test_small_sources_keep_their_share_in_a_large_mix(spark):
    rng = random.Random(4)
    small = {f"s{i}": 40 + i for i in range(12)}
    texts = [" ".join(phrase(rng, 500)) for _ in range(200)] + [" ".join(phrase(rng, n)) for n in small.values()] + ["one"]
    docs = documents(spark, texts, sources=["large"] * 200 + list(small) + ["tiny"])
    taken, target = defaultdict(int), {}
    for r in mixing.schedule(docs, slots=50).collect():
        taken[r.source] += r.n_words * (r.slot is not None)
        target[r.source] = r.target
    for s in small:
        assert taken[s] == pytest.approx(target[s], rel=0.15)
    assert taken["tiny"] > 0
    assert taken["large"] == pytest.approx(target["large"], rel=0.02)


def test_blocks_stay_small_however_few_slots_are_asked_for(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 30)
    rows = mixing.schedule(docs, slots=10).where("slot is not null").collect()
    assert max(r.n_words for r in rows) == 30
