"""Finds licence notices in documents with a trained paragraph classifier.

Paragraphs, wrapped lines joined, that use the vocabulary of licences are classified by their
word runs of one to three words: a sparse logistic regression over the licence
families and an ``unknown`` class.  A family counts only above a probability
that, on labelled paragraphs kept out of training, nearly no unknown one
reaches.  One of the family's own texts confirms the finding if the paragraph shares
enough of its wording, and does not name another licence or version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.columns import let

UNKNOWN = "unknown"
TRAINING_ROWS = 20_000
FEATURES = 1 << 14
ACCEPTED_UNKNOWN = 0.001
LEAST_SHARED = 0.5

# Words of which every licence notice uses at least one.
VOCABULARY = r"(?i)licen[cs]|copyright|warrant|permission|redistribut|public domain|all rights reserved|gpl|apache|creative commons|\bcc[ -]?(?:by|0)\b|\bmpl\b"

# Short notices of common licence families, as their texts word them.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "lgpl": "This library is licensed under the GNU Lesser General Public License",
    "agpl-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright, released under CC0 1.0 into the public domain",
}

# Headers and paragraphs of the licences themselves.
PARAGRAPHS = (
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("apache-2.0", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("mit", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("mit", 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-3.0", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    ("gpl-3.0", "You should have received a copy of the GNU General Public License along with this program. If not, see"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("lgpl", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."),
    ("agpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("agpl-3.0", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("bsd", 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'),
    ("cc-by-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit"),
    ("cc-by-nc-4.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of this license, visit"),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-2.0", "Released under the GPLv2 license"),
    ("gpl-3.0", "Released under the GPLv3 license"),
    ("mpl-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("isc", 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.'),
    ("cc-by-sa-4.0", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license, visit"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
)
TEXTS = (*NOTICES.items(), *PARAGRAPHS)

# Names of licences in lower case, and per family how its own name reads and what would make it another one.
ANY_NAME = r"general public|gpl|apache|mozilla|\bmpl\b|creative commons|\bcc ?(by|0)\b|\bisc li|\bmit li|\bbsd li"
OWN_NAMES = (
    ("apache-2.0", "apache", r"\b1\.[01]|general public|mozilla"),
    ("mit", r"\bmit\b", "general public|apache|mozilla"),
    ("isc", r"\bisc\b", "general public|apache|mozilla"),
    ("bsd", r"\bbsd\b", "general public|apache|mozilla"),
    ("gpl-2.0", "general public|gpl", "lesser|library|lgpl|affero|agpl|version 3|gpl ?v?3"),
    ("gpl-3.0", "general public|gpl", "lesser|library|lgpl|affero|agpl|version 2|gpl ?v?2"),
    ("lgpl", "(lesser|library) general public|lgpl", "affero"),
    ("agpl-3.0", "affero|agpl", "lesser"),
    ("mpl-1.1", r"mozilla|\bmpl\b", r"\b2\.0"),
    ("mpl-2.0", r"mozilla|\bmpl\b", r"\b1\.[01]"),
    ("cc-by-4.0", r"creative commons|\bcc by", r"non ?commercial|share ?alike|no ?deriv|by (nc|sa|nd)|\b[123]\.[05]"),
    ("cc-by-nc-4.0", "non ?commercial|by nc", r"share ?alike|no ?deriv|nc (sa|nd)|\b[123]\.[05]"),
    ("cc-by-sa-4.0", "share ?alike|by sa", r"non ?commercial|by nc|\b[123]\.[05]"),
    ("cc0-1.0", r"\bcc ?0|public domain", r"\bcc by"),
)

NARROWEST, LONGEST_WRAPPED = 60, 100
OPENINGS = "^(" + "|".join(sorted({" ".join(n.split()[:2]) for n in NOTICES.values()})) + ") "
MARKS = r"^[\s*#/;%>-]+|\s+$"  # of comments


def paragraphs(text: Column) -> Column:
    """``(line, text)`` of every paragraph, with the lines it was wrapped into joined.

    A line goes on in the next one if that one's first word would not have fitted
    into the longest line around, and does not open a notice of its own.  Blank
    lines, and lines too long to be wrapped, stand alone.
    """
    def bare(line: Column) -> Column:
        return F.regexp_replace(line, MARKS, "")

    def cut(lines: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(lines) - 1)
        sizes = F.transform(lines, lambda x: F.length(bare(x)))

        def widest(z: Column, i: Column) -> Column:
            near = [F.coalesce(F.get(z, i + d), F.lit(0)) for d in (-2, -1, 0, 1, 2)]
            return F.greatest(F.lit(NARROWEST), *(F.when(n <= LONGEST_WRAPPED, n).otherwise(0) for n in near))

        def begins(z: Column, i: Column) -> Column:
            before, here = F.get(z, i - 1), F.get(z, i)
            line = bare(F.get(lines, i))
            first = F.length(F.substring_index(line, " ", 1))
            joined = (before > 0) & (here > 0) & (before <= LONGEST_WRAPPED) & (here <= LONGEST_WRAPPED) & (before + 1 + first > widest(z, i - 1)) & ~line.rlike(OPENINGS)
            return (i == 0) | ~joined

        starts = let(sizes, lambda z: F.filter(at, lambda i: begins(z, i)))
        return let(starts, lambda s: F.transform(s, lambda i, k: F.struct(
            i.alias("line"), F.array_join(F.slice(lines, i + 1, F.coalesce(F.get(s, k + 1), F.size(lines)) - i), "\n").alias("text"))))

    return let(F.split(text, "\n"), cut)


def tokens(text: Column) -> Column:
    """Lower-case runs of letters, digits and inner full stops."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"\.(?![0-9])", " "), r"[^\p{L}\p{N}.]+"), "")


def word_runs(words: Column, longest: int = 3) -> Column:
    """All runs of one to ``longest`` words."""
    runs = [words]
    for n in range(2, longest + 1):
        at = F.sequence(F.lit(1), F.size(words) - n + 1)
        runs.append(F.when(F.size(words) >= n, F.transform(at, lambda i, n=n: F.array_join(F.slice(words, i, n), " "))).otherwise(F.array()))
    return F.concat(*runs)


@dataclass
class Classifier:
    """The fitted steps, the classes in order, and the probability above which a family counts."""

    steps: PipelineModel
    families: list[str]
    least: float


def _classified(paragraphs: DataFrame, steps: PipelineModel, families: list[str]) -> DataFrame:
    chances = vector_to_array("probability")
    known = F.array(*(F.struct(chances[i].alias("probability"), F.lit(f).alias("family")) for i, f in enumerate(families) if f != UNKNOWN))
    return steps.transform(paragraphs).withColumn("_best", F.array_max(known))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Learn from ``(text, family)`` paragraphs, about ``rows`` at most; ``unknown`` marks those of no licence.

    A fifth of them, by hash, is kept out to set the least probability.  The texts in ``TEXTS`` are always
    learned, so an empty table gives a classifier too.
    """
    labelled = labelled.where("text is not null and family is not null").select("text", "family")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.withColumn("_draw", F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6 / share).where("_draw < 1")
    known = labelled.sparkSession.createDataFrame(TEXTS, "family string, text string")
    chosen = chosen.unionByName(known.withColumn("_draw", F.lit(0.5)))
    chosen = chosen.withColumn("_runs", word_runs(tokens(F.col("text")))).persist()
    index = StringIndexer(inputCol="family", outputCol="_label", stringOrderType="alphabetAsc").fit(chosen)
    hashing = HashingTF(inputCol="_runs", outputCol="_features", numFeatures=FEATURES, binary=True)
    model = Pipeline(stages=[hashing, LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3, elasticNetParam=0.5, maxIter=60)]).fit(
        index.transform(chosen.where("_draw >= 0.2")))
    unknown = _classified(chosen.where(f"_draw < 0.2 and family = '{UNKNOWN}'"), model, index.labels)
    highest = unknown.agg(F.percentile("_best.probability", 1 - ACCEPTED_UNKNOWN)).first()[0]
    chosen.unpersist()
    return Classifier(model, index.labels, max(0.5, highest or 0.0))


def licence_notices(documents: DataFrame, classifier: Classifier, notices: dict[str, str] | None = None) -> DataFrame:
    """``(doc_id, line, text, family, probability, shared, confirmed)``: one row per paragraph that names a licence.

    ``line`` is the paragraph's first line, from 0.  ``shared`` is the largest part of one of the
    family's texts whose runs of up to three words the paragraph has; from ``LEAST_SHARED`` on, it
    confirms the family, unless the paragraph names another licence, version or condition.  Paragraphs that use licence vocabulary but fit no family have the
    family ``unknown``.  Null and blank texts have no paragraphs.
    """
    spark = documents.sparkSession
    templates = spark.createDataFrame(list(notices.items() if notices else TEXTS), "family string, notice string").groupBy("family").agg(
        F.collect_list(F.array_distinct(word_runs(tokens(F.col("notice"))))).alias("_notices"))
    judged = (
        documents.where(F.col("text").rlike(VOCABULARY))
        .select("doc_id", F.inline(paragraphs(F.col("text"))))
        .where(F.col("text").rlike(VOCABULARY))
        .withColumn("_runs", word_runs(tokens(F.col("text"))))
    )
    accepted = F.col("_best.probability") >= classifier.least
    found = _classified(judged, classifier.steps, classifier.families).select(
        "doc_id", "line", "text", "_runs", F.when(accepted, F.col("_best.family")).otherwise(UNKNOWN).alias("family"),
        F.when(accepted, F.col("_best.probability")).otherwise(1 - F.col("_best.probability")).alias("probability"))
    shared = F.coalesce(F.array_max(F.transform("_notices", lambda n: F.size(F.array_intersect(n, F.col("_runs"))) / F.size(n))), F.lit(0.0))
    names = spark.createDataFrame(OWN_NAMES, "family string, _own string, _other string")
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}.]+", " ")
    fits = F.coalesce(~plain.rlike(ANY_NAME) | F.expr("_plain rlike _own and not _plain rlike _other"), F.lit(True))
    return (
        found.join(F.broadcast(templates.join(names, "family", "left")), "family", "left").withColumn("_plain", plain)
        .select("doc_id", "line", "text", "family", "probability", shared.alias("shared"), ((shared >= LEAST_SHARED) & fits).alias("confirmed"))
    )
