"""Overlapping audiences against all pairs of apps, compared in plain Python.  All events are made up for the test."""

from __future__ import annotations

import random

import pytest

from bidscope.operators import audience, devices
from bidscope.schema import DEVICE_ID_COLUMNS
from bidscope.sources.tables import read_log

EVENTS = "appid string, imei string, mac string, idfa string, openudid string, androidid string"


def expected(log, top):
    groups = {r.node: r.component for r in devices.identity_groups(log).collect()}
    users: dict[str, set[str]] = {}
    for r in log.select("appid", *DEVICE_ID_COLUMNS).distinct().collect():
        ids = [f"{c}:{r[c]}" for c in DEVICE_ID_COLUMNS if f"{c}:{r[c]}" in groups]
        if r.appid and ids:
            users.setdefault(r.appid, set()).add(groups[ids[0]])
    found = []
    for app, mine in users.items():
        shared = [(-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in users.items() if other != app and mine & theirs]
        found += [(app, i + 1, other, n, -score) for i, (score, other, n) in enumerate(sorted(shared)[:top])]
    return sorted(found)


@pytest.mark.parametrize(("small", "top"), [(1, 3), (4, 3), (4, 10), (100, 2)])
def test_against_all_pairs(spark, small, top):
    rng = random.Random(small)
    rows = [(f"A{min(rng.randrange(60), rng.randrange(60))}", f"i{min(rng.randrange(40), rng.randrange(40))}", "", None, "0000", "") for _ in range(600)]
    rows += [("", "i1", "", "", "", ""), (None, "i1", "", "", "", ""), ("A1", "", "", "", "", ""), ("alone", "i999", "m", "", "", "")]
    log = spark.createDataFrame(rows, EVENTS)
    assert sorted(tuple(r) for r in audience.similar_apps(log, top, small).collect()) == expected(log, top)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_log(spark, data_root, folder):
    log = read_log(spark, f"{data_root}/{folder}")
    assert sorted(tuple(r) for r in audience.similar_apps(log).collect()) == expected(log, 10)


def test_a_large_set_is_compared_in_blocks(spark):
    rows = [(1, 2, f"A{i:02d}", 1 + i % 7, 0.0) for i in range(40)] + [(2, 1, "A00", 1, 0.5), (2, 1, "A01", 2, 0.5), (2, 1, "A02", 3, 0.5)]
    members = spark.createDataFrame(rows, "set long, devices long, appid string, size long, least double")
    found = sorted(tuple(r) for r in audience.pairs_in_blocks(members, 3).collect())
    every = [(f"A{i:02d}", f"A{j:02d}", 2) for i in range(40) for j in range(i + 1, 40)]
    assert found == sorted([*every, ("A00", "A01", 1), ("A01", "A02", 1)])


def test_blocks_do_not_change_the_result(spark, sf0001):
    log = read_log(spark, sf0001)
    assert sorted(tuple(r) for r in audience.similar_apps(log, 10, 2, 4).collect()) == expected(log, 10)
