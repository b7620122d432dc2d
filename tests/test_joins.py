"""Joins that select rows of a large table: equal to plain joins, with little sent through the driver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscope.llm import near_duplicates as nd
from bidscope.operators import joins
from tests.llm.texts import documents


@pytest.mark.parametrize("how", ["inner", "left_anti"])
@pytest.mark.parametrize("max_rows", [10, 10_000])
def test_selective_join_equals_a_plain_join(spark, how, max_rows):
    some = F.when(F.col("id") % 50 != 0, F.xxhash64("id"))  # some keys are null
    fact = spark.range(3000).select(some.alias("key"), F.col("id").cast("string").alias("text"))
    fact = fact.union(fact.limit(100))
    dim = spark.range(0, 6000, 7).select(F.xxhash64("id").alias("key"), F.col("id").alias("n"))
    found = joins.selective_join(fact, dim, "key", how, max_rows)
    plain = fact.join(dim, "key", how)
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_many_near_duplicates_are_not_broadcast(spark, monkeypatch):
    """Above the bound only bitmaps are broadcast, however many documents have near duplicates."""
    sent = []
    broadcast = F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append((df.columns, df.count())) or broadcast(df))
    words = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]  # made-up texts
    docs = documents(spark, [w + end for end in ("", " more") for w in words])
    monkeypatch.setattr(joins.selective_join, "__defaults__", ("inner", 5))
    kept = {r.doc_id for r in nd.one_per_group(docs).collect()}
    assert kept == {r.doc_id for r in docs.collect() if not r.text.endswith("more")}
    assert sent and all(columns == ["_bitmap", "_bits"] or n <= 5 for columns, n in sent)
