"""Reports over a few hand-written events, with the expected rows worked out by hand.

All events, devices and names are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bidscope.functions.parsing import event_time
from bidscope.operators import devices, funnel, joins, media, quality
from bidscope.plans import geo, media as media_plans
from bidscope.plans import quality as quality_plans
from bidscope.schema import LOG_COLUMNS
from bidscope.sources.tables import read_log

TEXT = {"requestdate": "2026-06-01 10:00:00", "provincename": "P", "cityname": "C", "appid": "A1", "appname": "App"}


@pytest.fixture(scope="module")
def events(spark):
    """Build a typed log from dictionaries that name only the columns that matter."""
    kinds = {name: str(kind) for name, kind in LOG_COLUMNS}
    schema = ", ".join(f"`{name}` {spark_type(kind)}" for name, kind in kinds.items())

    def build(*rows):
        full = []
        for row in rows:
            row = {**TEXT, **row}
            full.append(tuple(row.get(c, "" if spark_type(k) == "string" else (0.0 if spark_type(k) == "double" else 0)) for c, k in kinds.items()))
        return spark.createDataFrame(full, schema)

    return build


def spark_type(kind: str) -> str:
    kind = kind.lower()
    return "int" if "int" in kind else "double" if "double" in kind else "string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_duplicates_tell_null_from_empty_and_where_it_is(events):
    log = events({"sessionid": "s", "imei": None, "mac": ""}, {"sessionid": "s", "imei": "", "mac": None}, {"sessionid": "s", "imei": "", "mac": ""},
                 {"sessionid": "t", "imei": None, "adprice": -0.0}, {"sessionid": "t", "imei": None, "adprice": 0.0}, {"sessionid": "t", "imei": None})
    assert rows(quality.log_duplicates(log)) == [("t", "2026-06-01 10:00:00", 0, 3)]


def test_top_apps_and_session_conversion(events):
    shown = {"requestmode": 2, "iseffective": 1}
    log = events({"sessionid": "1", "requestmode": 1}, {"sessionid": "1", **shown}, {"sessionid": "1", "requestmode": 3, "iseffective": 1},
                 {"sessionid": "2", "requestmode": 1}, {"sessionid": "3", **shown, "appid": "A2"}, {"sessionid": "4", **shown, "appid": "A2"},
                 {"sessionid": "5", **shown, "appid": ""})
    assert rows(quality.top_apps_per_province(log, 1).select("provincename", "appid", "impressions")) == [("P", "A2", 2)]


def test_devices_by_province_and_reach(events):
    one, two = {"imei": "861111111111111"}, {"imei": "862222222222222"}
    log = events({"sessionid": "1", **one}, {"sessionid": "2", **one, "appid": "A2"}, {"sessionid": "3", **two}, {"sessionid": "4"})
    assert rows(devices.devices_by_province(log)) == [("P", 2, 3)]
    assert {(r[0], r[1], r[2]) for r in devices.device_app_reach(log).collect()} == {("A1", 2, 2), ("A2", 1, 1)}
    assert {tuple(r)[2:] for r in devices.device_daily_activity(log).collect()} == {(2, 0, 0), (1, 0, 0)}


def test_drift_follows_the_newest_dictionary_line(spark, events, scratch):
    events({"sessionid": "1", "appname": "Old"}, {"sessionid": "2", "appname": "New"}).write.parquet(f"{scratch}/bid_log.parquet")
    lines = [(1, 0, "A1:Old"), (2, 1, "A1:New"), (3, 1, "broken")]
    spark.createDataFrame(lines, "seq long, batch int, line string").write.parquet(f"{scratch}/app_dict_lines.parquet")
    assert rows(media_plans.app_name_drift(spark, scratch)) == [("A1", "New", "Old", 1)]
    sql = "SELECT count(*) AS n, max(a.appname) AS name FROM log l JOIN apn a ON l.appid = a.appid"
    assert rows(quality_plans.caller_sql_report(spark, scratch, sql)) == [(4, "Old")]


def test_text_reports_return_odd_names_whole(spark, scratch):
    names = [("a\tb", "c\u2028d"), ("(x,(y,1))", "")]
    fields = [["f"] * 24 + list(pair) + ["f"] * 59 for pair in names]
    fields = [[p if p != "(x,(y,1))" else "(x;(y;1))" for p in f] for f in fields]
    lines = [(i, "f", None, ",".join(f)) for i, f in enumerate(fields)]
    spark.createDataFrame(lines, "line_id long, src_file string, arrived_at timestamp, line string").write.parquet(f"{scratch}/bid_log_text.parquet")
    expected = {("a\tb", "c\u2028d", 1), ("(x;(y;1))", "", 1)}
    for report in (geo.geo_count_text_report, geo.geo_mode_count_text_report, geo.province_sorted_export):
        assert {(r.provincename, r.cityname, r.n) for r in report(spark, scratch).collect()} == expected


def test_seconds_end_at_59(spark):
    times = spark.createDataFrame([("2026-06-01 23:59:59",), ("2026-06-01 23:59:60",)], "t string")
    assert [r[0] is None for r in times.select(event_time(F.col("t"))).collect()] == [False, True]


def test_wins_that_were_never_shown(events):
    won = {"iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": 1000.0, "advertisersid": 7}
    log = events({"sessionid": "1", **won}, {"sessionid": "1", **won}, {"sessionid": "1", "requestmode": 2, "iseffective": 1}, {"sessionid": "2", **won, "winprice": None},
                 {"sessionid": "3", **won, "winprice": 500.0}, {"sessionid": "3", **won, "winprice": 250.0}, {"sessionid": "4", "advertisersid": 8})
    assert rows(funnel.unshown_wins_by_advertiser(log)) == [(7, 4, 3, 1.75, 0.75)]


def test_frequency_per_order(events):
    seen = {"requestmode": 2, "iseffective": 1, "adorderid": 5}
    log = events({"sessionid": "1", **seen, "imei": "861"}, {"sessionid": "1", **seen, "imei": "861"}, {"sessionid": "2", **seen, "mac": "aa:1"},
                 {"sessionid": "3", "imei": "861", "mac": "aa:1"}, {"sessionid": "4", **seen, "imei": "862"}, {"sessionid": "5", **seen, "imei": "000"},
                 {"sessionid": "6", **seen, "imei": "862", "adorderid": 0})
    assert rows(devices.ad_order_reach_frequency(log)) == [(5, 1, 1), (5, 2, 1)]


def test_hot_keys_are_split(spark, events, monkeypatch):
    """One app with most events, a dictionary too large to broadcast: the join runs in several tasks."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    log = spark.range(0, 400_000, 1, 8).select(
        F.when(F.col("id") % 10 < 9, "A1").otherwise(F.col("id").cast("string")).alias("appid"), F.lit("").alias("appname"), F.sha1(F.col("id").cast("string")).alias("x"))
    names = spark.createDataFrame([("A1", "One", 1), ("A1", "Two", 2)], "appid string, appname string, seq int").groupBy("appid").agg(F.max_by("appname", "seq").alias("appname"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        named = joins.dimension_join(log, names.withColumnRenamed("appname", "name"), "appid", max_rows=0)
        tasks = named.where("name = 'Two' and x > ''").groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("x")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r[1] for r in tasks) == 360_000 and len(tasks) > 3


def test_requests_merge_ids_of_one_name(spark, events):
    asked = {"requestmode": 1, "processnode": 3, "appname": ""}
    log = events({"sessionid": "1", **asked}, {"sessionid": "2", **asked, "appid": "A2"}, {"sessionid": "3", "requestmode": 1, "processnode": 1, "appname": "Same"})
    latest = spark.createDataFrame([("A1", "Same"), ("A2", "Same")], "appid string, appname string")
    assert rows(media.media_requests(log, latest)) == [("Same", 3, 2, 2)]


def test_rollup_adds_up_cities(events):
    log = events({"sessionid": "1", "requestmode": 1, "processnode": 1}, {"sessionid": "2", "requestmode": 1, "processnode": 1, "cityname": None},
                 {"sessionid": "3", "requestmode": 1, "processnode": 1, "provincename": None})
    got = {(r.level, r.provincename, r.cityname): r.raw_requests for r in funnel.geo_funnel_rollup(log).collect()}
    assert got == {("city", "P", "C"): 1, ("city", "P", None): 1, ("city", None, "C"): 1, ("province", "P", None): 2, ("province", None, None): 1, ("all", None, None): 3}


def test_busiest_ten_minutes(events):
    start = datetime(2026, 6, 1, 10)
    generator = random.Random(5)
    after = {"861": [0, 599, 600, 1199, 1200], "862": [generator.randrange(12_000) for _ in range(150)]}
    log = [{"sessionid": f"{i}-{n}", "requestmode": 1, "imei": i, "requestdate": str(start + timedelta(seconds=at))} for i, all_at in after.items() for n, at in enumerate(all_at)]
    # A repeated request, one under another id of the device, and rows that do not count.
    log += [{**log[0], "requestdate": "2026-06-01 10:00:05"}, {**log[1], "imei": "", "mac": "aa:1"}, {"sessionid": "link", "requestmode": 2, "imei": "861", "mac": "aa:1"},
            {"sessionid": "x", "requestmode": 1, "imei": "000"}, {"sessionid": "y", "requestmode": 1, "imei": "861", "requestdate": "2026-06-01"}]
    expected = []
    for i, all_at in after.items():
        peak, first = max((sum(at <= other < at + 600 for other in all_at), -at) for at in all_at)
        expected.append((f"imei:{i}", len(all_at), peak, int((start - datetime(1970, 1, 1)).total_seconds()) - first))
    peaks = devices.device_request_peaks(events(*log)).withColumn("peak_start", F.unix_seconds("peak_start"))
    assert rows(peaks) == expected


def test_rollup_of_an_empty_log_has_its_total(spark, sf0001):
    rows = funnel.geo_funnel_rollup(read_log(spark, sf0001).limit(0)).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, *[0] * 11)]
