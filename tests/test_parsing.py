"""Lenient number parsing, event times and the raw-line width rule, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bidscope.functions.parsing import event_day, event_hour, lenient_double, lenient_int
from bidscope.schema import LOG_COLUMNS
from bidscope.sources.log_text import parse_log_lines, rejected_lines

# (text, int result, double result); unparsable text becomes 0.
NUMBER_CASES = [
    ("+7", 7, 7.0),
    ("007", 7, 7.0),
    ("", 0, 0.0),
    ("abc", 0, 0.0),
    (" 12", 0, 12.0),
    ("12 ", 0, 12.0),
    ("1.5", 0, 1.5),
    ("1e3", 0, 1000.0),
    ("2147483648", 0, 2147483648.0),
    ("-2147483648", -2147483648, -2147483648.0),
    ("0x10", 0, 0.0),
    ("1_000", 0, 0.0),
    ("1.5f", 0, 1.5),
    ("2d", 0, 2.0),
    ("NaN", 0, float("nan")),
    ("Infinity", 0, float("inf")),
    ("-Infinity", 0, float("-inf")),
    ("nan", 0, 0.0),
    ("inf", 0, 0.0),
    ("１２", 0, 0.0),
    (None, 0, 0.0),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    got = df.select("t", lenient_int(F.col("t")).alias("i"), lenient_double(F.col("t")).alias("d")).collect()
    for (text, want_i, want_d), row in zip(NUMBER_CASES, got):
        assert row.i == want_i, text
        if math.isnan(want_d):
            assert math.isnan(row.d), text
        else:
            assert row.d == want_d, text


def test_event_times_need_the_exact_layout(spark):
    rows = [("2026-06-01 08:24:20",), ("2026-02-30 00:00:00",), ("2026-6-1 08:24:20",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(event_day(F.col("t")).alias("d"), event_hour(F.col("t")).alias("h")).collect()
    assert str(got[0].d) == "2026-06-01"
    assert got[0].h.strftime("%Y-%m-%d %H:%M") == "2026-06-01 08:00"
    assert all(r.d is None and r.h is None for r in got[1:])


def _line(n_fields: int, fill: dict[int, str] | None = None) -> str:
    fields = [""] * n_fields
    for i, v in (fill or {}).items():
        fields[i] = v
    return ",".join(fields)


def test_width_rule_and_typing(spark):
    # Deliberately malformed log lines, made up for the test.
    header = ",".join(n for n, _ in LOG_COLUMNS)
    lines = [
        (1, ""),                                   # blank: rejected
        (2, _line(84)),                            # 84 fields: rejected
        (3, "," * 84),                             # 85 empty fields: kept, numbers 0
        (4, _line(86, {0: "s4", 85: "extra"})),    # 86 fields: kept, last ignored
        (5, _line(85, {0: "s5", 8: "2", 79: '"a', 80: 'b"'})),  # a quoted comma shifts later fields
        (6, header),                               # a header line is data
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    typed = {r.line_id: r for r in parse_log_lines(df, keep=("line_id",)).collect()}
    assert sorted(typed) == [3, 4, 5, 6]
    assert typed[3].sessionid == "" and typed[3].requestmode == 0 and typed[3].winprice == 0.0
    assert typed[4].sessionid == "s4" and typed[4].mediatype == 0
    assert typed[5].requestmode == 2 and typed[5].title == '"a' and typed[5].keywords == 'b"'
    assert typed[6].sessionid == "sessionid" and typed[6].requestmode == 0
    rejected = {r.line_id: (r.n_fields, r.reason) for r in rejected_lines(df, keep=("line_id",)).collect()}
    assert rejected == {1: (1, "blank"), 2: (84, "short")}


@pytest.mark.parametrize("name", ["long", "longitude"])
def test_legacy_longitude_name_is_read_as_longitude(spark, scratch, name):
    from bidscope.sources.tables import log_parquet_scan

    spark.createDataFrame([("x", "1.5")], f"sessionid string, {name} string").write.parquet(f"{scratch}/log")
    assert "longitude" in log_parquet_scan(spark, f"{scratch}/log").columns


def test_event_times_do_not_depend_on_the_session_zone(spark):
    import datetime as dt

    from bidscope.functions.parsing import event_time, utc_date

    df = spark.createDataFrame([("2026-06-01 23:30:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(
                event_day(F.col("t")).alias("d"),
                F.unix_seconds(event_hour(F.col("t"))).alias("h"),
                utc_date(event_time(F.col("t"))).alias("u"),
            ).first()
            assert str(r.d) == "2026-06-01" and str(r.u) == "2026-06-01", zone
            assert r.h == int(dt.datetime(2026, 6, 1, 23, tzinfo=dt.timezone.utc).timestamp()), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
