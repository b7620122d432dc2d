"""Click attribution and click rings against plain Python over all pairs.  All events are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from bidscope.operators import attribution, devices, rings
from bidscope.schema import DEVICE_ID_COLUMNS
from bidscope.sources.tables import read_log

EVENTS = (
    "sessionid string, requestmode int, iseffective int, adorderid int, appid string, requestdate string, "
    "imei string, mac string, idfa string, openudid string, androidid string"
)


def with_groups(log):
    """Distinct events as ``(row, identity group)``, those without a usable id left out."""
    groups = {r.node: r.component for r in devices.identity_groups(log).collect()}
    columns = [c for c in EVENTS.replace(",", "").split() if c not in ("string", "int")]
    for r in log.select(columns).distinct().collect():
        ids = [f"{c}:{r[c]}" for c in DEVICE_ID_COLUMNS if f"{c}:{r[c]}" in groups]
        if ids and r.iseffective == 1:
            yield r, groups[ids[0]]


def expected_attribution(log, within):
    shown, clicks = {}, set()
    for r, device in with_groups(log):
        if not r.adorderid or not r.requestdate or r.requestdate == "never":
            continue
        event = (datetime.strptime(r.requestdate, "%Y-%m-%d %H:%M:%S"), r.sessionid)
        if r.requestmode == 2:
            shown.setdefault((device, r.adorderid), []).append(event)
        elif r.requestmode == 3:
            clicks.add((device, r.adorderid, *event))
    rows = []
    for device, order, at, session in clicks:
        earlier = [s for s in shown.get((device, order), []) if s[0] <= at]
        last = max(earlier, default=None)
        if last and at - last[0] > timedelta(seconds=within):
            last = None
        rows.append((device, order, session, at, *(reversed(last) if last else (None, None))))
    return sorted(rows, key=repr)


def made_up_log(spark, seed):
    rng = random.Random(seed)

    def event():
        at = f"2026-06-0{rng.randint(1, 3)} {rng.choice((0, 7, 23)):02d}:{rng.randrange(0, 60, 7):02d}:0{rng.randrange(3)}"
        ids = [f"i{min(rng.randrange(9), rng.randrange(9))}", rng.choice(("", "m1", "m2", "0000")), None, "", ""]
        return (f"s{rng.randrange(200)}", rng.choice((1, 2, 2, 3, 3, None)), rng.choice((1, 1, 1, 0, None)), rng.choice((0, 1, 1, 2, None)),
                rng.choice(("A1", "A2", "A3", "", None)), rng.choice((at, at, at, at, "never", None)), *ids)

    rows = [event() for _ in range(500)]
    return spark.createDataFrame(rows + rows[:40], EVENTS)


@pytest.mark.parametrize(("within", "stretch"), [(7 * 86_400, 600), (3_600, 60), (3_600, 100_000)])
def test_attribution(spark, within, stretch):
    log = made_up_log(spark, within + stretch)
    got = attribution.click_attribution(log, within, stretch)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_attribution(log, within)


def expected_rings(log, partners, clicks, times):
    sessions: dict[tuple, tuple[set, set]] = {}
    for r, device in with_groups(log):
        if r.appid and r.requestmode in (2, 3):
            sessions.setdefault((device, f"app:{r.appid}"), (set(), set()))[r.requestmode == 2].add(r.sessionid)
    pairs = {pair: (len(clicked), len(shown)) for pair, (clicked, shown) in sessions.items()}
    usual = sum(c for c, _ in pairs.values()) / (sum(s for _, s in pairs.values()) or 1)
    pairs = {pair: n for pair, n in pairs.items() if n[0] >= clicks and n[0] > times * usual * n[1]}
    while True:
        near: dict[str, set] = {}
        for device, app in pairs:
            near.setdefault(device, set()).add(app)
            near.setdefault(app, set()).add(device)
        kept = {p: n for p, n in pairs.items() if min(len(near[p[0]]), len(near[p[1]])) >= partners}
        if len(kept) == len(pairs):
            break
        pairs = kept
    rows = []
    for member, others in near.items():
        ring, todo = {member}, [member]
        while todo:
            new = near[todo.pop()] - ring
            ring |= new
            todo += new
        inside = [n for p, n in pairs.items() if member in p]
        rows.append((min(ring), member, len(others), sum(c for c, _ in inside), sum(s for _, s in inside)))
    return sorted(rows)


def test_rings(spark):
    """Two rings, one of them with a tail that has to be peeled off link by link, amid devices that rarely click."""
    def events(device, app, clicks, shown):
        return [(f"{device}{app}{mode}{n}", mode, 1, 1, app, "", device, "", "", "", "") for mode, count in ((3, clicks), (2, shown)) for n in range(count)]

    rows = [e for d in ("a", "b", "c") for app in ("A1", "A2", "A3") for e in events(d, app, 3, 3)]
    rows += [e for d in ("x", "y") for app in ("B1", "B2") for e in events(d, app, 2, 1)]
    rows += events("tail1", "A1", 2, 1) + events("tail1", "T1", 2, 1) + events("tail2", "T1", 2, 1)
    rows += [e for d in range(20) for app in ("A1", "B1") for e in events(f"usual{d}", app, d % 5 == 0, 12)]
    log = spark.createDataFrame(rows + rows[:30], EVENTS)
    got = sorted(tuple(r) for r in rings.click_rings(log).collect())
    assert got == expected_rings(log, 2, 2, 3.0)
    assert {r[1] for r in got} == {"imei:a", "imei:b", "imei:c", "app:A1", "app:A2", "app:A3", "imei:x", "imei:y", "app:B1", "app:B2"}
    assert len({r[0] for r in got}) == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_log(spark, data_root, folder):
    log = read_log(spark, f"{data_root}/{folder}")
    assert sorted((tuple(r) for r in attribution.click_attribution(log).collect()), key=repr) == expected_attribution(log, 7 * 86_400)
    assert sorted(tuple(r) for r in rings.click_rings(log, clicks=1).collect()) == expected_rings(log, 2, 1, 3.0)


def test_empty_log(spark):
    log = spark.createDataFrame([], EVENTS)
    assert attribution.click_attribution(log).collect() == []
    assert rings.click_rings(log).collect() == []
