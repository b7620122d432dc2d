"""Geography counts, mode counts, rankings and ordered exports on small rows built here."""

from __future__ import annotations

import os

from bidscope.operators import geo
from bidscope.plans import geo as geo_plans
from bidscope.schema import LOG_WIDTH


def _raw(province: str, city: str, mode: str) -> str:
    """A raw log line made up for the test: only province, city and mode are set."""
    fields = [""] * LOG_WIDTH
    fields[24], fields[25], fields[8] = province, city, mode
    return ",".join(fields)


def _lines(spark):
    rows = [_raw("P", "A", "1"), _raw("P", "A", "1"), _raw("P", "A", "01"), _raw("P", "A", "2"), _raw("P", "B", "1")]
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id long, line string")


def test_counts_from_text(spark):
    got = sorted(tuple(r) for r in geo.geo_count_from_text(_lines(spark)).collect())
    assert got == [("P", "A", 4), ("P", "B", 1)]


def test_mode_counts_keep_raw_mode_text_and_order(spark):
    got = [tuple(r) for r in geo.geo_mode_count(_lines(spark)).collect()]
    assert got[0] == ("P", "A", 2)
    assert sorted(got) == [("P", "A", 1), ("P", "A", 1), ("P", "A", 2), ("P", "B", 1)]
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True)


def test_city_rank_is_by_name_not_traffic(spark):
    log = spark.createDataFrame([("P", "A"), ("P", "A"), ("P", "B"), ("P", None)], "provincename string, cityname string")
    got = sorted((r.cityname or "", r.city_rank) for r in geo.city_rank_in_province(log).collect())
    assert got == [("", 3), ("A", 2), ("B", 1)]


def test_global_positions_are_consecutive(spark):
    rows = [(f"p{i % 7}", f"c{i}") for i in range(500) for _ in range(i % 5 + 1)]
    log = spark.createDataFrame(rows, "provincename string, cityname string").repartition(13)
    got = geo.geo_count_sorted(log).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    keys = [(-r.n, r.provincename, r.cityname) for r in got]
    assert keys == sorted(keys)


def test_province_export_writes_ordered_folders(spark, sf0001, scratch):
    out = f"{scratch}/by_province"
    report = geo_plans.province_sorted_export(spark, sf0001, out)
    folders = [d for d in os.listdir(out) if d.startswith("province=")]
    assert folders
    for d in folders:
        lines = []
        for f in sorted(os.listdir(f"{out}/{d}")):
            if f.startswith("part-"):
                lines += open(f"{out}/{d}/{f}", encoding="utf-8").read().splitlines()
        counts = [int(line.rsplit(",", 1)[1].rstrip(")")) for line in lines]
        assert counts == sorted(counts, reverse=True)
        assert all(line.startswith("(") and line.endswith("))") for line in lines)
    assert report.count() > 0
