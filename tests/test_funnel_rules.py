"""The two funnel rule sets on a truth table of single events."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidscope.functions.funnel import FLAG_NAMES
from bidscope.operators.funnel import funnel, funnel_flags, funnel_totals

# Events made up for the test, one per combination of the rule inputs.
COLS = "requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int"
# (event, sql-rule flags, vector-rule flags); flags in report order, grouped as
# requests, bids, delivery, billed.
TRUTH = [
    ((1, 0, 0, 0, 0, 0, 0), "000 00 00 00", "000 00 00 00"),
    ((1, 1, 0, 0, 0, 0, 0), "100 00 00 00", "100 00 00 00"),
    ((1, 2, 0, 0, 0, 0, 0), "110 00 00 00", "110 00 00 00"),
    ((1, 3, 0, 0, 0, 0, 0), "111 00 00 00", "111 00 00 00"),
    ((1, 4, 0, 0, 0, 0, 0), "110 00 00 00", "000 00 00 00"),
    ((0, 0, 1, 1, 1, 1, 5), "000 11 00 00", "000 10 00 00"),
    ((0, 0, 1, 1, 1, 0, 0), "000 00 00 00", "000 11 00 00"),
    ((0, 0, 1, 1, 0, 1, 5), "000 01 00 00", "000 00 00 00"),
    ((2, 0, 1, 0, 0, 0, 0), "000 00 10 00", "000 00 10 00"),
    ((2, 0, 1, 1, 0, 0, 0), "000 00 10 10", "000 00 10 10"),
    ((3, 0, 1, 1, 0, 0, 0), "000 00 01 01", "000 00 10 11"),
    ((3, 0, 0, 1, 1, 1, 5), "000 00 00 00", "000 00 00 00"),
]


def _events(spark):
    rows = [(i, *e, 2500.0, 1500.0) for i, (e, _, _) in enumerate(TRUTH)]
    return spark.createDataFrame(rows, f"sessionid int, {COLS}, winprice double, adpayment double")


def test_truth_table_both_rule_sets(spark):
    events = _events(spark)
    for rules, column in (("sql", 1), ("vector", 2)):
        got = {r.sessionid: r for r in funnel_flags(events, rules).collect()}
        for i, case in enumerate(TRUTH):
            want = case[column].replace(" ", "")
            assert "".join(str(getattr(got[i], f)) for f in FLAG_NAMES) == want, (rules, case[0])


def test_money_only_on_effective_billed_wins(spark):
    got = {r.sessionid: (r.spend, r.cost) for r in funnel_flags(_events(spark), "sql").collect()}
    assert got[5] == (2.5, 1.5) and got[7] == (2.5, 1.5)
    assert all(v == (0.0, 0.0) for k, v in got.items() if k not in (5, 7))


def test_null_operands_are_false_and_null_amounts_add_nothing(spark):
    rows = [("a", None, None, 1, 1, 1, 1, 3, None, None), ("a", 1, 3, None, 1, 1, 1, 3, 1000.0, 2000.0)]
    df = spark.createDataFrame(rows, f"k string, {COLS}, winprice double, adpayment double")
    r = funnel(df, ["k"]).collect()[0]
    assert (r.raw_requests, r.ad_requests, r.bids, r.wins) == (1, 1, 1, 1)
    assert (r.spend, r.cost) == (0.0, 0.0)
    v = funnel(df, ["k"], "vector").collect()[0]
    assert v.clicks == 0 and v.raw_requests == 1


def test_totals_on_an_empty_log_are_zero(spark):
    empty = _events(spark).where(F.lit(False))
    r = funnel_totals(empty).collect()[0]
    assert r.events == 0 and r.raw_requests == 0 and r.spend == 0.0 and r.cost == 0.0
