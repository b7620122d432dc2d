"""Licence notices: every family is found again, in other wording too, and other text is left alone."""

from __future__ import annotations

import random
import textwrap

from bidscope.llm import licenses
from tests.llm.texts import documents, phrase


def example(rng, i):
    """A made-up labelled paragraph."""
    family, notice = rng.choice(list(licenses.NOTICES.items()))
    if i % 2:
        text = " ".join(w for w in notice.split() if rng.random() > 0.1)
        return " ".join(phrase(rng, rng.randrange(4))) + " " + text, family
    words = phrase(rng, 8) + rng.choice([[], ["driving", "licence"], ["permission", "to", "go"], ["no", "warranty"]])
    return " ".join(words), licenses.UNKNOWN


def test_families_and_odd_rows(spark):
    rng = random.Random(1)
    model = licenses.train(spark.createDataFrame([example(rng, i) for i in range(1200)] + [(None, "mit"), ("x", None)], "text string, family string"))
    texts = [f"{' '.join(phrase(rng, 30))}\n{n}.\nmore" for n in licenses.NOTICES.values()]
    texts += [None, "", "my driving licence is old", " ".join(phrase(rng, 90)), "licence " * 5000]
    found = {r.doc_id: r for r in licenses.licence_notices(documents(spark, texts), model).collect()}
    assert [found[i].family for i in range(len(licenses.NOTICES))] == list(licenses.NOTICES)
    assert all(found[i].confirmed and found[i].line == 1 for i in range(len(licenses.NOTICES)))
    rest = {i - len(licenses.NOTICES): r.family for i, r in found.items() if i >= len(licenses.NOTICES)}
    assert rest == {2: licenses.UNKNOWN, 4: licenses.UNKNOWN}
    assert licenses.licence_notices(documents(spark, texts).limit(0), model).collect() == []


def test_wrapped_paragraphs_of_every_licence(spark):
    rng = random.Random(2)

    def labelled(i):
        """A made-up labelled paragraph: a licence text that lost words, or other text."""
        family, text = licenses.TEXTS[i % len(licenses.TEXTS)]
        if rng.random() < 0.3:
            return " ".join(phrase(rng, 8) + ["licence", "warranty"][: rng.randrange(3)]), licenses.UNKNOWN
        return " ".join(w for w in text.split() if rng.random() > 0.08), family

    model = licenses.train(spark.createDataFrame([labelled(i) for i in range(1500)], "text string, family string"))
    texts = ["x = 1\n\n" + textwrap.fill(t, 76, initial_indent=" * ", subsequent_indent=" * ") + "\n\nmore" for _, t in licenses.PARAGRAPHS]
    texts.append("\n".join(licenses.NOTICES.values()))
    rows = licenses.licence_notices(documents(spark, texts), model).collect()
    last = len(licenses.PARAGRAPHS)
    assert [(r.doc_id, r.line, r.family, r.confirmed) for r in sorted(rows, key=lambda r: r.doc_id) if r.doc_id < last] == [
        (i, 2, family, True) for i, (family, _) in enumerate(licenses.PARAGRAPHS)]
    assert [r.family for r in sorted(rows, key=lambda r: r.line) if r.doc_id == last] == list(licenses.NOTICES)


def test_other_versions_are_not_confirmed_and_short_names_are_found(spark):
    model = licenses.train(spark.createDataFrame([], "text string, family string"))
    texts = {
        "Licensed under the GNU General Public License, version 2": "gpl-2.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
        "The contents of this file are subject to the Mozilla Public License Version 1.1": "mpl-1.1", "Licensed under CC BY-NC-SA 4.0": None, "Licensed under the Apache License, Version 1.1": None,
        "This work is licensed under a Creative Commons Attribution 3.0 International License": None, licenses.PARAGRAPHS[-5][1]: "isc",
        "Released under GPLv3": "gpl-3.0", "Apache 2.0": "apache-2.0", "CC BY-SA 4.0": "cc-by-sa-4.0"}
    rows = {r.doc_id: r for r in licenses.licence_notices(documents(spark, list(texts)), model).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, (text, family) in enumerate(texts.items()):
        assert not rows[i].confirmed or rows[i].family == family, text
    assert licenses.licence_notices(documents(spark, [None, " "]), model).collect() == []
