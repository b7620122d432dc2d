"""Conversation repair against a search over all edits.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from bidscope.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        cut = not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        found.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if cut else "")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """Least (cost, edits) by trying edits in order of cost; a state is the number of rows used and the last role's initial."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, out
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = []
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((4, "D", 1, last, ()))
            if found[at] not in ("blank", "duplicate"):
                more = 3 if found[at] == "truncated" else 0
                steps += [(more, "K", 1, role[:1], ((role, text),))] if role[:1] and role[:1] in following[last] else []
                steps += [(3 + more, "R", 1, r[0], ((r, text),)) for r in ("user", "assistant") if r[0] in following[last]]
        steps += [(3, "I", 0, r[0], ((r, ""),)) for r in ("user", "assistant") if r[0] in following[last]]
        for price, name, used, role, new in steps:
            heapq.heappush(queue, (cost + price, edits + name, at + used, role, out + new))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    found = faults(rows)
    cost, edits, out = cheapest(rows, found)
    turns = {r[0] for r in rows if r[0] is not None}
    initials = [r[1][:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(f) for f in cv.FAULTS),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def made(rng, n):
    """Rows of one conversation, with turns left out, repeated texts and odd roles."""
    turns = sorted(rng.sample(range(2 * n + 1), n))
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", None, "User"]
    texts = ["Hello there.", "Why?", "cut sho", "", " \n", None] + [f"Text {i}. " for i in range(20)]
    return [(t, rng.choice(roles), rng.choice(texts)) for t in turns]


def test_against_search(spark, monkeypatch):
    rng = random.Random(4)
    talks = {i: made(rng, rng.randrange(1, 9)) for i in range(150)} | {200: made(rng, 60), 201: made(rng, 300)}
    talks[202] = [(None, "system", "Rules."), (None, "system", "Rules."), (3, "user", "Hi!"), (3, "user", "Hi!")]
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    monkeypatch.setattr(cv, "SEGMENT", 7)  # so that conversations lie across segments
    table = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([(i,) for i in [*talks, *talks, 999]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in cv.repair(table.selectExpr("*", "1 as kind", "'x' as digest"), known).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {i: expected(talk) for i, talk in talks.items()}


def test_no_rows_and_null_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cv.repair(empty, empty).collect() == []
    odd = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Yes.")], SCHEMA)
    (row,) = cv.repair(odd, odd).collect()
    assert tuple(row)[:8] == (None, 0, 1, 0, 0, 1, 7, "DKI")
