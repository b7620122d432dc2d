"""Made-up documents for the tests of text preparation."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def phrase(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def changed(rng: random.Random, words: list[str], n: int) -> list[str]:
    """The words with ``n`` of them replaced by new ones."""
    words = list(words)
    for i in rng.sample(range(len(words)), min(n, len(words))):
        words[i] = f"x{rng.randrange(10**6)}"
    return words


def documents(spark, texts, ids=None, sources=None, langs=None):
    """A documents table with the given texts."""
    n = len(texts)
    rows = zip(ids or range(n), texts, langs or [None] * n, sources or [f"s{i % 3}" for i in range(n)],
               [None if t is None else len(t) for t in texts], strict=True)
    return spark.createDataFrame(list(rows), SCHEMA)
