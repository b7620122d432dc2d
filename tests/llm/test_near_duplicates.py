"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from bidscope.llm import near_duplicates as nd
from bidscope.llm.signature_tree import link
from tests.llm.texts import changed, documents, phrase


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_force(ids, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(ids)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min(i for i, h in zip(ids, group, strict=True) if h == g) for g in group}
    return sorted((i, len(s), names[g]) for i, s, g in zip(ids, sets, group, strict=True))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    bases = [phrase(rng, n) for n in (5, 9, 40, 80, 200, 200, 900)]
    shared = phrase(rng, 60)
    made = [" ".join(changed(rng, base, rng.randrange(0, 1 + len(base) // 18))) for base in bases for _ in range(9)]
    made += [" ".join(phrase(rng, 90) + shared + phrase(rng, 20)) for _ in range(12)]
    odd = [None, "", " \n\t", "a", "A", "a b c d", "a  b\nc D", "a b c d e", "é b c", "x " * 3000]
    return made + odd + made[:5] + [made[20].upper()]


def test_same_groups_as_all_pairs(spark, texts):
    got = nd.near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == brute_force(range(len(texts)), texts)


def test_large_groups_are_searched_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 300)
    got = nd.near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == brute_force(range(len(texts)), texts)


def test_one_document_of_each_group_stays(spark, texts):
    left = sorted(r.doc_id for r in nd.one_per_group(documents(spark, texts)).collect())
    assert left == sorted({name for _, _, name in brute_force(range(len(texts)), texts)})


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "a b c d e f", None], ids=[4, 4, None, None])
    assert sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str) == [
        (4, 2, 4), (4, 2, 4), (None, 0, None), (None, 2, 4)]
    assert nd.near_duplicates(docs.limit(0)).collect() == []


def test_tree_finds_every_link():
    rng = np.random.default_rng(3)
    for _ in range(20):
        bases = [rng.integers(0, 2**63, 30, dtype=np.uint64) for _ in range(4)]
        sets = [np.unique(np.append(bases[rng.integers(4)][: rng.integers(20, 31)], rng.integers(0, 2**63, rng.integers(0, 9), dtype=np.uint64)))
                for _ in range(70)]
        kinds = rng.integers(0, 2, 70)
        expected = list(range(70))
        for i in range(70):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if kinds[i] == kinds[j] and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                    old, new = expected[i], expected[j]
                    expected = [new if g == old else g for g in expected]
        got = link(sets, kinds, np.arange(70), 0.75).tolist()
        assert len(set(zip(got, expected, strict=True))) == len(set(got)) == len(set(expected))
