"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidscope.llm import merkle
from tests.llm.texts import SCHEMA, documents


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])))


def walk(nodes):
    """The root over the nodes, and each node's siblings up to it."""
    beside = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, group in enumerate(groups):
            first = at - at % 8
            for i in group:
                beside[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        groups = [sum(groups[i : i + 8], []) for i in range(0, len(groups), 8)]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows):
    """``(leaf, subroot, root, digest of the siblings)`` of every row."""
    found, subroots = {}, []
    languages = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    for language in languages:
        mine = sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in rows if r["lang"] == language)
        subroot, beside = walk([m[2] for m in mine])
        subroots.append(subroot)
        found[language] = [(m[1] if m[0] else None, m[2], b) for m, b in zip(mine, beside, strict=True)]
    root, over = walk(subroots)
    return sorted(
        (repr(doc_id), digest, subroot, root, h(*(a + b for a, b in own + above)))
        for language, subroot, above in zip(languages, subroots, over, strict=True) for doc_id, digest, own in found[language]
    )


def made(spark, n, languages, seed=1):
    rng = random.Random(seed)
    ids = rng.sample(range(-5, 10 * n), n)
    return documents(spark, [rng.choice([None, "", "Text é", f"T{i}"]) for i in range(n)], ids=ids, langs=[rng.choice(languages) for _ in range(n)],
                     sources=[rng.choice([None, "web"]) for _ in range(n)])


@pytest.mark.parametrize(("n", "levels"), [(1, 4), (2, 1), (9, 1), (300, 1), (700, 2), (700, 4)])
def test_against_plain_python(spark, scratch, n, levels):
    docs = made(spark, n, ["en"] * 5 + [None, "", "de", "日", "\U0001f600", "z1", "z2", "z3", "z4", "z5"])
    got = merkle.audit(docs, merkle.write_manifest(docs, f"{scratch}/manifest", levels)).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected([r.asDict() for r in docs.collect()])
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_missing_and_unknown_documents(spark, scratch):
    docs = made(spark, 40, ["en", "de"]).withColumn("digest", F.lit("own column"))
    some = [r.doc_id for r in docs.limit(10).collect()]
    manifest = merkle.write_manifest(docs, f"{scratch}/manifest")
    received = docs.withColumn("text", F.when(F.col("doc_id").isin(some[:5]), "forged").otherwise(F.col("text"))).where(~F.col("doc_id").isin(some[5:]))
    new = spark.createDataFrame([(10**9, "new", "en", None, 3)], SCHEMA)
    got = {r.doc_id: r for r in merkle.audit(received.unionByName(new, allowMissingColumns=True), manifest).collect()}
    assert {i for i, r in got.items() if not r.verified} == set(some)
    assert {i for i, r in got.items() if r.folded_root is None} == set(some[5:])
    assert len(got) == 40


def test_repeated_and_null_ids_and_no_rows(spark, scratch):
    rows = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (1, "b", "de", "s", 1), (None, "a", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.audit(docs, merkle.write_manifest(docs, f"{scratch}/some")).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected([r.asDict() for r in docs.collect()])
    assert all(r.verified for r in got)
    nothing = merkle.write_manifest(docs.limit(0), f"{scratch}/none")
    assert nothing.root() is None
    assert merkle.audit(docs, nothing).collect() == []


def test_stored_order():
    """Each node has one place, and subtrees of half the height lie together."""
    levels = merkle.addresses(4)
    assert sorted(np.concatenate(levels)) == list(range((8**4 - 1) // 7))
    assert levels[0].tolist() == [0]
    assert levels[1].tolist() == list(range(1, 9))
    assert levels[2][:2].tolist() == [9, 18]
    assert levels[3][:8].tolist() == list(range(10, 18))
