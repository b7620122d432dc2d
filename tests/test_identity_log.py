"""Stored identity groups against groups found anew after each day.  All events are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

from bidscope.operators import identity_log
from bidscope.operators.devices import identity_groups

EVENTS = "imei string, mac string, idfa string, openudid string, androidid string"


def events(rng, n, ids):
    return [tuple(f"{c}{rng.randrange(ids)}" if rng.random() < 0.3 else "" for c in "abcde") for _ in range(n)]


def test_daily_loads_equal_one_search(spark, scratch):
    rng = random.Random(5)
    days = [events(rng, 25, 60) for _ in range(4)]
    days[2] = [("", "", "", "", ""), ("0", "02:00:00:00:00:00", None, "", "")]  # no usable id
    seen, before, expected = [], {}, []
    for i, rows in enumerate(days):
        day = date(2026, 6, i + 1)
        seen += rows
        identity_log.add_day(spark, scratch, spark.createDataFrame(rows, EVENTS), day)
        now = {r.node: r.component for r in identity_groups(spark.createDataFrame(seen, EVENTS)).collect()}
        assert {r.node: r.component for r in identity_log.stored_groups(spark, scratch).collect()} == now
        moved = Counter((old, now[node]) for node, old in before.items() if now[node] != old)
        expected += [(day, old, new, n) for (old, new), n in moved.items()]
        before = now
    assert expected
    identity_log.add_day(spark, scratch, spark.createDataFrame(days[0], EVENTS), date(2026, 6, 1))
    assert sorted(tuple(r) for r in identity_log.renamed_groups(spark, scratch).collect()) == sorted(expected)
    assert {r.node: r.component for r in identity_log.stored_groups(spark, scratch).collect()} == before
