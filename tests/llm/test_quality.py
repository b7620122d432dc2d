"""Text measures and rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bidscope.llm import quality
from tests.llm.texts import documents, phrase


def measures(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_measures_and_verdicts(spark, scratch):
    rng = random.Random(3)
    clean = [" ".join(phrase(rng, 120, 9000)) for _ in range(5)]
    bad = ["! ".join(phrase(rng, 80, 9000)), "# ".join(phrase(rng, 80, 9000)), " ".join("ABC" + w for w in phrase(rng, 80, 9000)), "\n".join(["same line here"] * 30 + phrase(rng, 20)),
           "a b " * 70, "few words", " ".join("abcdefghijklmno" + w for w in phrase(rng, 80, 9000))]
    odd = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "é é é é", "a\n\na\n b\nb \n", "x y " * 4000 + "日本 語"]
    mixed = [" ".join(phrase(rng, rng.randrange(300), rng.randrange(3, 40))) for _ in range(40)]
    texts = clean + bad + odd + mixed
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(quality.document_quality(spark, scratch).collect(), key=lambda r: r.doc_id)
    assert [tuple(r)[1:6] for r in got] == [measures(t) for t in texts]
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert [r.kept for r in got[: len(clean) + len(bad)]] == [True] * len(clean) + [False] * len(bad)
    left = quality.acceptable(documents(spark, texts).withColumn("rejected_by", F.lit("own column")))
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in got if r.kept}
    assert left.columns[-1] == "rejected_by"


def test_cheap_and_selective_rules_come_first(spark):
    docs = documents(spark, ["some words " * 200] * 400 + ["# "] * 400)
    rules = {"never": quality.words_in_repeated_windows() < 0, "often": F.col("text") == "# "}
    assert quality.by_rejection_per_cost(docs, rules) == ["often", "never"]
    assert quality.acceptable(docs.limit(0)).collect() == []


def test_long_text_of_different_words(spark):
    """Millions of windows, none of them twice."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: F.hex(i)), " ")
    assert spark.range(1).select(text.alias("text")).select(quality.words_in_repeated_windows()).first()[0] == 0
