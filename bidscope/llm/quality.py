"""Quality rules for documents, cheapest rejection first.

A document goes as soon as one rule rejects it.  The rules' order does not change
which documents stay, only the work: on a sample, each rule's running time and
share of rejected documents are measured, and rules that reject most per second
come first.  Later rules are not computed for documents that are rejected already.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.columns import let, word_count, words
from bidscope.sources.tables import read_table

SAMPLE_ROWS = 2000


def occurrences(characters: str) -> Column:
    """How many characters of the text belong to a regular expression's character class."""
    return F.length("text") - F.length(F.regexp_replace("text", characters, ""))


def word_characters() -> Column:
    """Code points of the text's words."""
    return F.length(F.array_join(words("text"), ""))


def lines() -> Column:
    """The text's lines that hold a word."""
    return F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines() -> Column:
    """How many lines equal an earlier line."""
    return let(lines(), lambda found: F.size(found) - F.size(F.array_distinct(found)))


def words_in_repeated_windows(width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds more than once.

    Each window becomes one number: its hash, with the lowest part replaced by
    the window's place.  Sorted, equal windows are neighbours.  Others can be neighbours by
    chance in very long texts, so the whole hashes of those found are then compared in the same way.
    """
    def places(w: Column) -> Column:
        n = F.size(w).cast("long")

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a - F.pmod(a, n) == b - F.pmod(b, n), F.lit(False))

        keys = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: let(F.shiftright(window(w, i), 1), lambda h: h - F.pmod(h, n) + i))
        again = let(F.sort_array(keys), lambda k: F.filter(k, lambda x, i: same(x, F.get(k, i + 1)) | ((i > 0) & same(x, F.get(k, i - 1)))))
        return F.sort_array(let(F.transform(again, lambda x: F.pmod(x, n).cast("int")), lambda p: equal(w, p)))

    def window(w: Column, i: Column) -> Column:
        return F.xxhash64(*(F.get(w, i + k) for k in range(width)))

    def equal(w: Column, found: Column) -> Column:
        runs = F.sort_array(F.transform(found, lambda i: F.struct(window(w, i).alias("hash"), i.alias("place"))))

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["hash"] == b["hash"], F.lit(False))

        again = let(runs, lambda r: F.filter(r, lambda x, i: same(x, F.get(r, i + 1)) | ((i > 0) & same(x, F.get(r, i - 1)))))
        return F.transform(again, lambda x: x["place"])

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return let(words("text"), lambda w: F.when(F.size(w) > width, let(places(w), covered)).otherwise(0))


def style_rules() -> dict[str, Column]:
    """Rules on how a text is written; a rule is true for documents to reject."""
    n = word_count("text")
    return {
        "symbols": occurrences(r"[#*$%&|<>]") * 10 > n,
        "exclamations": occurrences("[!]") * 5 > n,
        "capitals": occurrences(r"\p{Lu}") * 10 > word_characters() * 3,
        "word_length": (word_characters() < n * 3) | (word_characters() > n * 10),
        "repeated_lines": repeated_lines() * 2 > F.size(lines()),
    }


def base_rules() -> dict[str, Column]:
    """Rules on length and repetition."""
    n = word_count("text")
    return {"few_words": n < 50, "repetition": words_in_repeated_windows() * 2 > n}


def by_rejection_per_cost(documents: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, most rejected documents per second first, measured on about ``sample_rows`` rows."""
    fraction = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.select("text").sample(fraction, seed=1).persist()

    def measured(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count(F.when(rule, 1))).first()[0]
        return time.perf_counter() - began, rejected

    measured(F.lit(True))
    idle = measured(F.length("text") > 0)[0]
    found = {name: measured(rule) for name, rule in rules.items()}
    sample.unpersist()
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0] - idle, 1e-3))


def with_verdict(documents: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """The documents with ``rejected_by``: the first rule that rejects them, or null.

    A null or blank text has no words and is rejected by ``few_words``; style
    rules alone let it pass.  Any ``rejected_by`` column of the input is replaced.
    """
    return documents.withColumn("rejected_by", _verdict(documents, rules or base_rules() | style_rules()))


def _verdict(documents: DataFrame, rules: Mapping[str, Column]) -> Column:
    """Name of the first rule that rejects a document, as one conditional that stops there."""
    verdict = F
    for name in by_rejection_per_cost(documents, rules):
        verdict = verdict.when(rules[name], name)
    return verdict


def acceptable(documents: DataFrame) -> DataFrame:
    """The documents that no rule rejects, columns unchanged."""
    return documents.where(_verdict(documents, base_rules() | style_rules()).isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the rules keep it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def zero(count: Column) -> Column:
        return F.coalesce(count, F.lit(0)).cast("long")

    counted = with_verdict(documents, style_rules()).select(
        "doc_id", "rejected_by", word_count("text").alias("n_words"), zero(word_characters()).alias("word_chars"),
        zero(occurrences(r"[#*$%&|<>]")).alias("n_symbols"), zero(repeated_lines()).alias("n_dup_lines"),
        zero(words_in_repeated_windows()).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.withColumn("base_failed", failed).select(
        "*", (~failed & F.col("rejected_by").isNull()).alias("kept")
    ).drop("rejected_by")
