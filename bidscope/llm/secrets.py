"""Finds credentials in documents and sorts out what only looks like one.

Long strings with digits are candidates, and so is whatever follows a word such as
password or key.  A random forest trained on labelled findings then judges each by its length, how often its characters change kind,
how much of it dictionary words cover, the document's path, and the words around
it.  Results hold a digest of the string, never the string itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 16
CONTEXT_CHARS = 200
LONG = re.compile(rf"[A-Za-z0-9+/_.@-]{{{SHORTEST},}}")
DIGIT = re.compile("[0-9]")
# A user's name on a command line gives what follows its colon.  A name with one of these words gives its value after = : or >; on its own, the word also gives what simply follows it.
NAMES = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|key|auth|bearer)"
NAMED = re.compile(
    rf"""(?:(?<!\S)(?:-u|--user)[\s=]{{1,20}}[\w.@-]{{1,100}}:|{NAMES}[\w.-]{{0,40}}["'`\])]{{0,3}}\s{{0,20}}[:=]{{0,2}}[=:>]|(?<![a-z]){NAMES}s?(?:[_-][\w-]{{0,40}})?["'`]?(?=\s)(?:\s{{1,20}}(?:is|was)(?=[\s:]):?)?)\s{{0,20}}"""
    r"""(?:\\"(?=([^"\\\n]+)\\")|"(?=((?:[^"\\\n]|\\.)+)")|'(?=([^'\n]+)')|`(?=([^`\n]+)`)|["'`]?(?=[^\s"'`]))""",
    re.ASCII | re.IGNORECASE,
)
# Where a value without quotes ends: at white space, a quote, a tag, or a mark that another name follows.
END = re.compile(r"""[\s"'`]|</|[,;&]+(?:[\w.-]{1,40}[=:]|["'`\s{}]|$)|$""", re.ASCII)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TRAINING_ROWS = 20_000
CONTEXT_FEATURES = 1024

# Common words in identifiers, addresses and file names, longest first.
DICTIONARY = (
    "checksum configuration directory document download example default message package password release version "
    "address account content database output project public report request response server service session source "
    "string system update upload client config commit error field final group image index input local login build "
    "model order paper query start state store table token value admin cache class count event file data date host "
    "html http icon info item json link list mail main name page path post read room site test text time type user "
    "view com net org www key log new"
)
NUMBERS = ("_length", "_changes", "_digits", "_upper", "_distinct", "_dictionary")


def _spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates stand, each stretch once."""
    spans = {m.span() for m in LONG.finditer(text) if DIGIT.search(m[0])}
    bare: dict[int, list[int]] = {}
    stop = 0
    for m in NAMED.finditer(text):
        if m.lastindex:
            spans.add(m.span(m.lastindex))
        else:
            if m.end() >= stop:
                stop = END.search(text, m.end()).start()
            bare.setdefault(stop, []).append(m.end())
    for stop, starts in bare.items():
        end = starts[0] + len(text[starts[0] : stop].rstrip(".,:;)]}"))  # closing marks belong to the text around
        # Names may follow each other, as in password=token=...: the first and the last then give a value.
        spans |= {(start, end) for start in (starts[0], starts[-1]) if start < end}
    return sorted(spans)


def _found(text: str | None) -> list[tuple[int, str, str, str]]:
    """The candidates of one text: place, value, what stands before and the word after."""
    spans = _spans(text or "")
    if not spans:
        return []
    starts, ends = zip(*(m.span() for m in WORD.finditer(text)), strict=True)
    rows = []
    for start, end in spans:
        word, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1)
        before = text[max(starts[max(0, word - 2)], start - CONTEXT_CHARS) : start]
        after = text[starts[last] : min(ends[last], starts[last] + CONTEXT_CHARS)] if last < len(starts) else ""
        rows.append((word, text[start:end], before, after))
    return rows


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, path, word, value, before, after)``: every long string with a digit and every named value, with its neighbours.

    Named values follow a word such as password, secret, token or key, and may
    have any length.  One word may hold several candidates.  ``word`` is the word's place in the text.
    ``before`` holds the two words before it and what precedes the value within
    its own word, up to ``CONTEXT_CHARS`` characters in all.
    """
    found = F.udf(_found, "array<struct<word: int, value: string, before: string, after: string>>", useArrow=True)
    return documents.select("*", F.explode(found("text")).alias("_found")).select(*documents.columns, "_found.*").drop("text")


def with_features(found: DataFrame) -> DataFrame:
    """Add what the forest looks at."""
    value, n = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "\u0001"), "[a-z]+", "\u0002"), "[A-Z]+", "\u0003"), "[^\u0001-\u0003]+", "\u0004")
    rest = F.regexp_replace(F.lower(value), "|".join(DICTIONARY.split()), "")
    around = F.concat_ws(" ", "before", F.coalesce("after", F.lit("")))
    context = F.array_remove(F.split(F.lower(around), r"[^\p{L}]+"), "")
    path = F.transform(F.array_remove(F.split(F.lower(F.coalesce("path", F.lit(""))), r"[^\p{L}]+"), ""), lambda p: F.concat(F.lit("path:"), p))
    return found.withColumns({
        "_length": n.cast("double"), "_changes": (F.length(kinds) - 1) / n, "_digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / n,
        "_upper": F.length(F.regexp_replace(value, "[^A-Z]", "")) / n, "_distinct": F.size(F.array_distinct(F.split(value, ""))) / n,
        "_dictionary": 1 - F.length(rest) / n, "_context": F.concat(context, path),
    })


def train(findings: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn from about ``rows`` labelled findings at most: text around and with the string, path, and whether it is a ``secret``.

    Without any labelled finding there is no model.
    """
    share = min(1.0, rows / max(1, findings.count()))
    chosen = findings.where("secret is not null").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=40, maxDepth=10, featureSubsetStrategy="0.4", seed=1)
    steps = [HashingTF(inputCol="_context", outputCol="_near", numFeatures=CONTEXT_FEATURES, binary=True),
             VectorAssembler(inputCols=[*NUMBERS, "_near"], outputCol="_features"), forest]
    known = with_features(candidates(chosen)).withColumn("_label", F.col("secret").cast("double")).persist()
    model = None if known.isEmpty() else Pipeline(stages=steps).fit(known)
    known.unpersist()
    return model


def scan(documents: DataFrame, model: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """``(doc_id, word, n_chars, value_sha256, probability, is_secret)``: one row per candidate.

    ``documents`` has doc_id, text and path.  Null texts have no candidates; a null
    path says nothing.  Without a model nothing speaks against a candidate: all are secrets, with probability 1.
    """
    found = candidates(documents.select("doc_id", "text", "path"))
    judged = model.transform(with_features(found)).withColumn("probability", vector_to_array("probability")[1]) if model else found.withColumn("probability", F.lit(1.0))
    return judged.select(
        "doc_id", "word", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "probability",
        (F.col("probability") >= least).alias("is_secret"))
