"""Device ids, slot tags, tag counts and identity groups on small rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bidscope.operators import devices
from bidscope.operators.joins import estimated_bytes

IDS = "imei string, mac string, idfa string, openudid string, androidid string"
LOG = f"sessionid string, {IDS}, adspacetype int, adspacetypename string"


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_device_id_is_first_nonempty_verbatim(spark):
    # Device ids, junk ones included, made up for the test.
    rows = [
        ("s1", "", "M", "I", "", "", 1, "banner"),
        ("s2", None, None, None, None, " a ", 1, "banner"),
        ("s3", "", "", "", "", "", 1, "banner"),
        ("s4", "000000000000000", "M", "", "", "", 1, "banner"),
    ]
    got = {r.sessionid: (r.device_id, r.id_source) for r in devices.device_id_resolve(_log(spark, rows)).collect()}
    assert got == {"s1": ("M", "mac"), "s2": (" a ", "androidid"), "s4": ("000000000000000", "imei")}


def test_tags_and_counts(spark):
    # Devices and slots made up for the test.
    rows = [("s", "D", "", "", "", "", 1, "banner")] * 3 + [
        ("t", "E", "", "", "", "", 1, "banner"), ("t", "E", "", "", "", "", 12, "splash"),
        ("u", "F", "", "", "", "", 100, "x"), ("u", "F", "", "", "", "", 100, "x"),
        ("v", "G", "", "", "", "", -1, "x"), ("w", "", "", "", "", "", 1, "banner"),
    ]
    prof = {r.device_id: ([(e.tag, e.n) for e in r.type_tags], [(e.tag, e.n) for e in r.name_tags])
            for r in devices.device_tag_profile(_log(spark, rows)).collect()}
    assert prof == {
        "D": ([("LC01", 3)], [("LN01banner", 3)]),
        "E": ([("LC01", 1), ("LC12", 1)], [("LN01banner", 1), ("LN12splash", 1)]),
        "F": ([("LC100", 2)], [("LN100x", 2)]),
        "G": ([("LC0-1", 1)], [("LN0-1x", 1)]),
    }
    nulls = _log(spark, [("n", "H", "", "", "", "", None, "x"), ("n", "H", "", "", "", "", 2, None)])
    type_counts = sorted((r.tag or "", r.n) for r in devices.device_slot_type_counts(nulls).collect())
    name_counts = sorted((r.tag or "", r.n) for r in devices.device_slot_name_counts(nulls).collect())
    assert type_counts == [("", 1), ("LC02", 1)]
    assert name_counts == [("", 2)]


def _brute_force_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kinds = ("imei", "mac", "idfa", "openudid", "androidid")
    for r in rows:
        ids = []
        for kind, v in zip(kinds, r[1:6]):
            if v in (None, "", "02:00:00:00:00:00") or set(v) <= set("0:-"):
                continue
            node = f"{kind}:{v}"
            parent.setdefault(node, node)
            ids.append(node)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        for node in members:
            kind, value = node.split(":", 1)
            out[(kind, value)] = (min(members), len(members))
    return out


def test_identity_components_match_union_find(spark):
    # Random id co-occurrences with junk values, made up for the test.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        vals = [rng.choice(["", f"x{rng.randrange(60)}", "00:00", "02:00:00:00:00:00"]) for _ in range(5)]
        rows.append((f"s{i}", *vals, 1, "banner"))
    # A long chain, which takes label propagation many rounds.
    rows += [(f"c{i}", f"chain{i}", f"chain{i + 1}", "", "", "", 1, "banner") for i in range(40)]
    got = {(r.id_kind, r.id_value): (r.component_id, r.component_size)
           for r in devices.device_identity_components(_log(spark, rows)).collect()}
    assert got == _brute_force_components(rows)


def test_unified_profile_counts_each_event_once_per_family(spark):
    # Ids made up for the test; the last row carries only a placeholder MAC address.
    rows = [("a", "I1", "M1", "", "", "", 1, "banner"), ("b", "", "M1", "", "", "", 2, "feed"),
            ("c", "", "", "", "", "02:00:00:00:00:00", 1, "banner")]
    got = sorted((r.component_id, r.tag, r.n) for r in devices.device_tag_profile_unified(_log(spark, rows)).collect())
    assert got == [("imei:I1", "LC01", 1), ("imei:I1", "LC02", 1), ("imei:I1", "LN01banner", 1),
                   ("imei:I1", "LN02feed", 1)]


def test_identity_components_on_the_odd_tables(spark, odd):
    from bidscope.sources.tables import read_log

    log = read_log(spark, odd)
    rows = [tuple(r) for r in log.select("sessionid", "imei", "mac", "idfa", "openudid", "androidid").collect()]
    got = {(r.id_kind, r.id_value): (r.component_id, r.component_size)
           for r in devices.device_identity_components(log).collect()}
    assert got == _brute_force_components(rows)


def test_size_estimates_stay_small_over_many_rounds(spark):
    edges = spark.range(200).select(F.xxhash64("id").alias("src"), F.xxhash64(F.col("id") + 1).alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    found = devices.connected_components(edges, nodes)
    assert estimated_bytes(found) < 10**15
    assert found.select("component").distinct().count() == 1
