"""Language identification: held-out accuracy, spans, and the path search against all paths."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from bidscope.llm import language
from bidscope.llm.hashing import text_words
from tests.llm.texts import documents

TEXTS = {
    "en": "the house is near the river and they would like to have bread with butter this evening",
    "fr": "la maison est près de la rivière et nous voulons avoir du pain avec des œufs ce soir",
    "ru": "дом стоит у реки и мы хотим есть хлеб с маслом сегодня вечером",
}


def test_best_path_of_all():
    rng = np.random.default_rng(1)
    first = np.array([0, 4, 4, 5, 11])
    scores = rng.normal(0, 3, (11, 3))
    got = language.best_path(scores, first, 2.0)
    for a, b in zip(first, first[1:]):
        def value(path, a=a):
            return sum(scores[a + i, k] for i, k in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=b - a)))
        assert np.isclose(value(got[a:b]), best)


def test_mixed_text_and_odd_rows(spark):
    train = documents(spark, [*TEXTS.values(), None, "no language"], langs=[*TEXTS, "en", None])
    model = language.train(train)
    assert model.languages == ["en", "fr", "ru"]
    texts = [*TEXTS.values(), f"{TEXTS['fr']} {TEXTS['en']}\n{TEXTS['en']}", None, "", "123 !?", "х", f"{TEXTS['en']} " * 300]
    rows = sorted(language.predict(documents(spark, texts), model).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in rows] == ["en", "fr", "ru", "en", "und", "und", "und", "ru", "en"]
    n = len(TEXTS["fr"].split())
    assert [(s.lang, s.first_word) for s in rows[3].spans] == [("fr", 0), ("en", n)]
    assert all(0 <= r.score <= 1 for r in rows) and rows[8].score == 1
    assert language.predict(documents(spark, texts).limit(0), model).collect() == []


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, sf001).collect() if r.held_out and r.lang_pred != "und"]
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) >= 0.97 * len(rows) > 200


def test_long_texts_follow_the_whole_path():
    """A stretch between two languages goes to the one before it, however long it is."""
    scores = np.array([[0.0, 0.0]] * 5000)
    scores[0] = 20, 0
    scores[1:4999, 1] = 0.002  # in all less than a change of language costs
    assert set(language.best_path(scores, np.array([0, 5000]), 12.0).tolist()) == {0}
    words = text_words(pa.array([f"{TEXTS['en']} " * 200 + f"{TEXTS['fr']} " * 200]))
    known = language.Model(["a", "b"], np.full((2, language.FEATURES + 1), 0.0, np.float32), np.full(2, 0xFFFF, np.uint16))
    assert set(language.word_languages(words, known).tolist()) == {0}


def test_nothing_learned(spark):
    docs = documents(spark, ["some text", None, ""])
    for rows in (docs, docs.limit(0)):
        model = language.train(rows)
        assert sorted((r.doc_id, r.lang_pred, r.score) for r in language.predict(docs, model).collect()) == [(i, "und", 0.0) for i in range(3)]
