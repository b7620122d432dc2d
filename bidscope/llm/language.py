"""Language identification for documents, also where they mix languages.

Every word gets a score per language from its letter sequences (byte trigrams,
hashed).  The script of its letters leaves only languages that are written in
it.  The most likely path through the words, with a penalty for each change of
language, then splits the text into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.hashing import Words, slices, text_words
from bidscope.sources.tables import read_table

FEATURES = 1 << 16
TRAINING_ROWS = 20_000
SWITCH = 12.0
OTHER_SCRIPT = 1000.0

# First UTF-8 byte of a letter, from and to, per script or group of scripts.
SCRIPTS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "Greek": [(0xCD, 0xCF)],
    "Cyrillic": [(0xD0, 0xD4)],
    "Hebrew": [(0xD6, 0xD7)],
    "Arabic": [(0xD8, 0xDB)],
    "South and Southeast Asian": [(0xE0, 0xE1)],
    "Kana": [(0xE3, 0xE3)],
    "Han": [(0xE4, 0xE9)],
    "Hangul": [(0xEA, 0xED)],
}
_SCRIPT = np.zeros(256, np.uint16)
for _bit, _ranges in enumerate(SCRIPTS.values()):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1] |= 1 << _bit


@dataclass
class Model:
    """Log probabilities of letter sequences, and the scripts in use, per language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _features(words: Words) -> np.ndarray:
    """For each byte, the hashed sequence of it and its neighbours; white space gets the last index."""
    data = np.where(np.isin(words.data, (9, 10, 11, 12, 13)), np.uint8(32), words.data).astype(np.uint32)
    near = np.concatenate(([32], data, [32])).astype(np.uint32)
    mixed = near[:-2] * np.uint32(0x9E3779B1) + near[1:-1] * np.uint32(0x85EBCA77) + near[2:] * np.uint32(0xC2B2AE3D)
    out = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.int64)
    out[data == 32] = FEATURES
    return out


def _scripts(words: Words) -> np.ndarray:
    """Bits of the scripts that each word has letters of."""
    return np.bitwise_or.reduceat(_SCRIPT[words.data], words.starts) if len(words.starts) else np.zeros(0, np.uint16)


def _count(batches):
    for batch in slices(batches):
        languages = batch["lang"].to_pylist()
        for language in sorted(set(languages)):
            words = text_words(batch.filter(pa.array([x == language for x in languages]))["text"])
            found = np.bincount(_features(words), minlength=FEATURES + 1)[:FEATURES]
            used = [int(np.count_nonzero(_scripts(words) & (1 << bit))) for bit in range(len(SCRIPTS))]
            yield pa.RecordBatch.from_pydict({"lang": [language], "counts": [np.append(found, used).astype("<i8").tobytes()]})


def _total(table: pa.Table) -> pa.Table:
    return pa.table({"lang": table["lang"][:1], "counts": [sum(np.frombuffer(c, "<i8") for c in table["counts"].to_pylist()).tobytes()]})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from the ``text`` and ``lang`` of about ``rows`` documents at most, chosen by their text's hash.

    Rows with a null text or language are left out.  The model's size depends
    on the number of languages only.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, rows / max(1, labelled.where("lang is not null").count()))
    found = (
        known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
        .mapInArrow(_count, "lang string, counts binary")
        .groupBy("lang")
        .applyInArrow(_total, "lang string, counts binary")
        .orderBy("lang")
        .collect()
    )
    counts = np.array([np.frombuffer(r.counts, "<i8") for r in found]).reshape(len(found), FEATURES + len(SCRIPTS))
    letters, used = counts[:, :FEATURES] + 0.1, counts[:, FEATURES:]
    scores = np.log(letters / letters.sum(axis=1, keepdims=True))
    common = used * 50 > used.sum(axis=1, keepdims=True)
    return Model([r.lang for r in found], np.hstack([scores, np.zeros((len(found), 1))]).astype(np.float32),
                 (common * (1 << np.arange(len(SCRIPTS)))).sum(axis=1).astype(np.uint16))


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language for every word, where each change costs ``switch``; text i has words first[i]:first[i + 1].

    All texts advance together, word by word, the longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts longer than t words
    back = np.zeros(scores.shape, np.int16)
    kinds = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(starts), scores.shape[1]), np.float64)
    for t in range(longest):
        now = total[: active[t]]
        leader = now.argmax(axis=1)
        moved = now[np.arange(len(now)), leader][:, None] - switch
        stay = now >= moved
        at = starts[: active[t]] + t
        back[at] = np.where(stay, kinds, leader[:, None])
        now[:] = np.where(stay, now, moved) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = back[at, state[: active[t]]]
    return labels


def word_languages(words: Words, model: Model, switch: float = SWITCH) -> np.ndarray:
    """The language of every word, on the best path through each whole text."""
    if not len(words.starts):
        return np.zeros(0, np.int16)
    features, scripts = _features(words), _scripts(words)
    scores = np.stack([np.add.reduceat(table[features], words.starts) for table in model.scores], axis=1)
    foreign = (scripts[:, None] & ~model.scripts[None, :]) != 0
    scores[foreign & ~foreign.all(axis=1, keepdims=True)] -= OTHER_SCRIPT
    return best_path(scores, words.first, switch)


def _predict(batches, model, switch: float) -> Iterator[pa.RecordBatch]:
    model = model.value
    for batch in slices(batches, limit=(64 << 20) // max(8, len(model.languages))):
        words = text_words(batch["text"])
        labels = word_languages(words, model, switch)
        weight = np.where(_scripts(words) != 0, words.ends - words.starts, 1e-6)
        row = np.repeat(np.arange(len(batch)), words.counts())
        n = len(model.languages)
        shares = np.bincount(row * n + labels, weight, len(batch) * n).reshape(len(batch), n)
        best, letters = shares.argmax(axis=1), batch["letters"].to_numpy(zero_copy_only=False)
        score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9)
        edges = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        spans = pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in labels[edges]], pa.string()), pa.array(edges - words.first[row[edges]]),
             pa.array(np.diff(np.append(edges, len(row))))], ["lang", "first_word", "n_words"])
        bounds = pa.array(np.searchsorted(edges, words.first).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([model.languages[i] if ok else "und" for i, ok in zip(best, letters, strict=True)], pa.string()),
             pa.array(np.where(letters, np.clip(score, 0, 1), 0.0)), pa.ListArray.from_arrays(bounds, spans)],
            ["doc_id", "lang_pred", "score", "spans"],
        )


def predict(documents: DataFrame, model: Model, switch: float = SWITCH) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)``: each document's main language, its share, and the spans of each language.

    Only ``text`` is looked at.  A null text, or one without letters, is ``und``
    with score 0.  ``spans`` covers all words in order.  If the model knows no language, every
    text is ``und`` and has no spans.
    """
    if not model.languages:
        none = F.array().cast("array<struct<lang: string, first_word: long, n_words: long>>")
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), none.alias("spans"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        partial(_predict, model=shared, switch=switch),
        "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = train(documents.where(~held_out))
    return predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
