"""The clean log table: repeated, late and missed deliveries.  All log lines are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from itertools import permutations

from bidscope.operators import daily_log
from bidscope.schema import LOG_COLUMNS

LINES = "line_id long, arrived_at timestamp, line string"


def line(**fields):
    return ",".join(str(fields.get(name, "0" if kind != "string" else "")) for name, kind in LOG_COLUMNS)


def made(spark):
    one = line(sessionid="s1", requestdate="2026-06-01 10:00:00", appid="A1", imei="i")
    two = line(sessionid="s2", requestdate="2026-06-02 10:00:00", appid="A2", appname="其他", mac="m")
    bad = line(sessionid="s3", requestdate="2026-02-30 10:00:00", appname="Own")
    rows = [(1, 1, one), (2, 1, one), (3, 1, "short,line"), (4, 2, one), (5, 2, two), (6, 2, bad), (7, 3, two), (8, 3, bad), (9, 3, two)]
    table = spark.createDataFrame([(i, datetime(2026, 6, day, 12), text) for i, day, text in rows], LINES)
    return table, spark.createDataFrame([("A1", ""), ("A2", "Two")], "appid string, appname string")


def loaded(spark, root):
    return sorted((r.line_id, r.event_day, r.app_name, r.device_id) for r in daily_log.read_daily_log(spark, root).collect())


def test_any_order_of_loads_gives_the_same_table(spark, scratch):
    lines, names = made(spark)
    expected = [(1, date(2026, 6, 1), "", "i"), (5, date(2026, 6, 2), "Two", "m"), (6, None, "Own", None)]
    for n, order in enumerate([*permutations((1, 2, 3)), (1, 2, 3, 2), (3, 3, 2, 1, 2)]):
        for day in order:
            daily_log.load_arrivals(spark, f"{scratch}/log{n}", lines, date(2026, 6, day), names)
        assert loaded(spark, f"{scratch}/log{n}") == expected, order


def test_rows_lie_by_event_day_with_all_fields(spark, scratch):
    lines, names = made(spark)
    assert daily_log.arrival_dates(lines) == [date(2026, 6, d) for d in (1, 2, 3)]
    daily_log.load_arrivals(spark, scratch, lines, date(2026, 6, 2), names)
    table = daily_log.read_daily_log(spark, scratch)
    assert {name for name, _ in LOG_COLUMNS} <= set(table.columns)
    plan = table.where("event_day = date'2026-06-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan
    daily_log.load_arrivals(spark, scratch, lines.limit(0), date(2026, 6, 2), names)
    assert daily_log.read_daily_log(spark, scratch).isEmpty()
