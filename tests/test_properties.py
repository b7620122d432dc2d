"""Laws that hold whatever the data: partitioning does not change results, counts add up,
fills keep the row count, and number parsing follows its rules on arbitrary text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidscope.functions.parsing import lenient_double, lenient_int
from bidscope.operators import devices, funnel, geo, media
from bidscope.sources.app_dict import app_dict_latest, dictionary_batch
from bidscope.sources.tables import read_dict_lines, read_log, read_log_text, read_name_store
from tests.helpers import bag


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = read_log(spark, sf001)
    for build in (funnel.geo_funnel, geo.geo_count_sorted, devices.device_tag_profile, funnel.geo_funnel_rollup):
        one = bag(build(log.coalesce(1)).collect())
        many = bag(build(log.repartition(17)).collect())
        assert one == many, build.__name__


def test_counts_add_up(spark, sf001):
    lines = read_log_text(spark, sf001)
    accepted = lines.where(F.size(F.split("line", ",", -1)) >= 85).count()
    assert geo.geo_count_from_text(lines).agg(F.sum("n")).first()[0] == accepted
    assert geo.geo_mode_count(lines).agg(F.sum("n")).first()[0] == accepted
    log = read_log(spark, sf001)
    assert geo.geo_count(log).agg(F.sum("n")).first()[0] == log.count()
    totals = funnel.funnel_totals(log).first()
    assert totals.raw_requests >= totals.valid_requests >= totals.ad_requests
    by_city = funnel.geo_funnel(log).agg(F.sum("clicks"), F.sum("bids")).first()
    assert (by_city[0], by_city[1]) == (totals.clicks, totals.bids)


def test_fills_keep_the_row_count(spark, sf001):
    log = media.filter_identified_app(read_log(spark, sf001))
    latest = app_dict_latest(dictionary_batch(read_dict_lines(spark, sf001), 0))
    assert media.app_name_broadcast_fill(log, latest).count() == log.count()
    assert media.app_name_store_lookup(log, read_name_store(spark, sf001)).count() == log.count()


_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*")


def _expected_int(text: str) -> int:
    if _INT.fullmatch(text):
        value = int(text)
        if -(2**31) <= value < 2**31:
            return value
    return 0


def _expected_double(text: str) -> float:
    if not _DOUBLE.fullmatch(text):
        return 0.0
    bare = text.strip("".join(chr(c) for c in range(33))).rstrip("fFdD")
    return float(bare.replace("Infinity", "inf"))


_ALPHABET = st.sampled_from(list("0123456789+-.eEfdDxN aInfity") + ["NaN", "Infinity", "\t", "1e400", "１"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_ALPHABET, max_size=8).map("".join), min_size=1, max_size=25))
def test_lenient_parsing_follows_its_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", lenient_int(F.col("t")).alias("i"), lenient_double(F.col("t")).alias("d")).collect()
    for r in rows:
        assert r.i == _expected_int(r.t), r.t
        want = _expected_double(r.t)
        if math.isnan(want):
            assert math.isnan(r.d), r.t
        else:
            assert r.d == want, r.t
