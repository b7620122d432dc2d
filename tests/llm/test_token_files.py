"""Token files: an exact round trip against the tokenizer run on whole texts."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest

from bidscope.llm import token_files as tf
from tests.llm.texts import documents, phrase

ODD = [None, "", " \n", "It's, well... the a.b, end.,", "ÉCOLE Été. naïve, Straße", "a\u00a0b\u2003c d\u0301 e \u0301f", "x_1.5,2, #!? 日本。語.", "don't I'LL we've 's",
       "<|endoftext|> text", "ΣΑΣ. İstanbul, ﬁne.", "word " * 9000, "\u200bzero\u0085next"]


def expected(texts):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(tf.default_tokenizer())
    return [coder.encode(t or "", add_special_tokens=False).ids + [tf.END] for t in texts]


def test_round_trip(spark, scratch):
    rng = random.Random(1)
    texts = ODD + [" ".join(phrase(rng, rng.randrange(40))) + "." for _ in range(50)]
    ids = rng.sample(range(-5, 10**6), len(texts))
    parts = tf.write_tokens(documents(spark, texts, ids=ids), scratch + "/tokens", tf.default_tokenizer())
    rows = sorted(tf.read_tokens(parts).collect(), key=lambda r: r.start)
    start = 0
    for r, (doc_id, tokens) in zip(rows, sorted(zip(ids, expected(texts), strict=True)), strict=True):
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, tokens)
        start += len(tokens)


def test_given_texts(spark, sf0001):
    rows = {r.doc_id: r for r in tf.tokenized_documents(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    start = 0
    for doc, tokens in zip(docs, expected([d.text for d in docs]), strict=True):
        crc = zlib.crc32(np.array(tokens, "<u4").tobytes())
        assert tuple(rows[doc.doc_id]) == (doc.doc_id, start, len(tokens), crc)
        start += len(tokens)


def test_null_ids_repeated_rows_and_no_rows(spark, scratch):
    docs = documents(spark, ["b", "a", "c", None], ids=[3, 3, None, 1])
    parts = tf.write_tokens(docs, scratch + "/some", tf.default_tokenizer())
    assert sorted((r.doc_id, r.start) for r in tf.read_tokens(parts).collect()) == [(1, 0), (3, 1), (3, 3)]
    assert tf.read_tokens(tf.write_tokens(docs.limit(0), scratch + "/none", tf.default_tokenizer())).collect() == []


def test_few_known_words(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tf, "CACHED_WORDS", 3)
    coder = tf.WordTokenizer(tf.default_tokenizer())
    for texts in (["one two", "three four."], ["five one", "two, two"]):
        ids, counts = coder.encode(pa.array(texts))
        assert ids.tolist() == [i for t in expected(texts) for i in t[:-1]]
        assert counts.tolist() == [len(t) - 1 for t in expected(texts)]


def test_remembered_words_take_little_memory():
    import pyarrow as pa

    coder = tf.WordTokenizer(tf.default_tokenizer())
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdeghiklmnorstu", k=7)) for _ in range(60_000)})  # made up for the test
    texts = pa.array([" ".join(words)])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    _, counts = coder.encode(texts)
    used = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert counts[0] >= len(words)
    assert used < 80 * len(words)


def test_words_of_letters_are_encoded_as_running_text():
    import pyarrow as pa

    class Watched:
        """The tokenizer, with a note of the words it is given one by one."""

        def __init__(self, tokenizer):
            self.tokenizer, self.single = tokenizer, []

        def encode(self, words, **options):
            self.single += words
            return self.tokenizer.encode(words, **options)

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

    coder = tf.WordTokenizer(tf.default_tokenizer())
    coder.tokenizer = Watched(coder.tokenizer)
    rng = random.Random(2)
    # Made-up words; the dotted capital I becomes two characters, of which one is no letter.
    words = sorted({"".join(rng.choices("abcdeéñßσ한", k=rng.randrange(1, 12))) for _ in range(3000)})
    texts = [" ".join(words) + "!?", "ends*** with' marks_ a1. İx", "word<|endoftext|>."]
    ids, counts = coder.encode(pa.array(texts))
    assert ids.tolist() == [i for t in expected(texts) for i in t[:-1]]
    assert counts.tolist() == [len(t) - 1 for t in expected(texts)]
    assert {"a1.", "İx", "!?"} <= set(coder.tokenizer.single)
    assert len(coder.tokenizer.single) < tf.LINE_WORDS + 20


@pytest.mark.parametrize("width", [2, 4])
def test_part_reads_plain_numbers(scratch, width):
    for suffix, kind, values in (("bin", f"<u{width}", [7, 8, 9]), ("idx", "<u8", [0, 1, 3]), ("doc", "<i8", [4, 5])):
        np.array(values, kind).tofile(f"{scratch}/p.{suffix}")
    part = tf.TokenPart(f"file://{scratch}", "p", width)
    assert [part[i].tolist() for i in range(len(part))] == [[7], [8, 9]]
