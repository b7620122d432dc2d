"""Token counts of spliced pieces against the tokenizer run on whole texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidscope.llm import token_counts as tc
from tests.llm.texts import documents, phrase

ODD = [None, "", " ", "\n\n", "▁▁ a", "<s> </s> <unk> <0x0A>", "日本語。" * 900, "-" * 5000, "aaab" * 1500, " " * 4000, "\U0001f600é" * 700, "x\u0000y", "word " * 30_000]


@pytest.fixture(scope="module")
def small():
    """A tokenizer that cuts texts into very short pieces."""
    return tc.PieceTokenizer(tc.default_tokenizer(), piece=40, overlap=4)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab-= \n▁é日\U0001f600the.") | st.characters(exclude_categories=["Cs"]), max_size=400))
def test_pieces_give_the_count_of_the_whole(small, text):
    assert small.count(text) == len(small.whole.encode(text))


def test_long_runs_and_words(small):
    rng = random.Random(2)
    for text in [t for t in ODD if t] + [" ".join(phrase(rng, 2000)), "".join(rng.choices("ab", k=5000)), "=" * 501 + "ab" * 300]:
        assert small.count(text) == len(small.whole.encode(text))


def test_splices_need_no_second_look_at_the_whole(small, monkeypatch):
    text = " ".join(phrase(random.Random(1), 3000))
    expected, lengths = len(small.whole.encode(text)), []
    whole = small.whole
    monkeypatch.setattr(small, "whole", type("Watched", (), {"encode": lambda self, t: lengths.append(len(t)) or whole.encode(t)})())
    assert small.count(text) == expected
    assert lengths == [40]


def test_documents(spark):
    docs = documents(spark, ODD + ["same", "same"], ids=[*range(len(ODD)), 77, 77]).withColumnRenamed("source", "n_tokens")
    got = sorted(tc.token_counts(docs, tc.default_tokenizer(), limit=1000).collect())
    whole = tc.PieceTokenizer(tc.default_tokenizer()).whole
    expected = [(i, len((t or "").encode()), len(whole.encode(t or ""))) for i, t in enumerate(ODD)] + [(77, 4, len(whole.encode("same")))] * 2
    assert [tuple(r) for r in got] == [(*e, e[2] > 1000) for e in expected]
    assert tc.token_counts(docs.limit(0), tc.default_tokenizer()).collect() == []
