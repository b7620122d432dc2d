"""Approximate reports within their stated bounds, and held-out quality of the two models."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bidscope.functions.devices import device_id
from bidscope.operators import devices, models, quality
from bidscope.sources.tables import read_log


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_log(spark, sf001)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_log(spark, data_root, request):
    return read_log(spark, f"{data_root}/{request.param}")


def test_device_estimates_within_five_percent(any_log):
    exact = {r.provincename: r.n for r in any_log.where(device_id().isNotNull())
             .groupBy("provincename").agg(F.count_distinct(device_id()).alias("n")).collect()}
    est = {r.provincename: r.est_devices for r in devices.approx_devices_by_province(any_log).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_fall_within_rank_tolerance(any_log):
    bids = any_log.where("requestmode = 1 AND isbid = 1 AND bidprice IS NOT NULL AND NOT isnan(bidprice)")
    prices = {}
    for r in bids.select("provincename", "bidprice").collect():
        prices.setdefault(r.provincename, []).append(r.bidprice)
    for r in quality.approx_bid_price_quantiles(any_log).collect():
        values = sorted(prices[r.provincename])
        n = len(values)
        assert r.n_bids == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (r.provincename, q)


def test_heavy_hitters_hold_every_app_above_one_percent(any_log):
    imps = any_log.where("requestmode = 2 AND iseffective = 1")
    total = imps.count()
    exact = {r.appid: r.n for r in imps.groupBy("appid").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.appid: r.est_impressions for r in quality.heavy_hitter_apps(any_log, 0.01).collect()}
    must = {a for a, n in exact.items() if a not in (None, "") and n >= 0.01 * total}
    may = {a for a, n in exact.items() if a not in (None, "") and n >= 0.005 * total}
    assert must <= set(got) <= may
    assert all(abs(got[a] - exact[a]) <= 0.001 * total for a in got)


def _auc(scored, column):
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(column).alias("p"), F.col("label").cast("double").alias("label")))


def test_win_model_ranks_held_out_bids(log):
    scored = models.win_probability_labelled(log).cache()
    assert scored.where("p_win < 0 OR p_win > 1").count() == 0
    held = log.where("requestmode = 1 AND isbid = 1 AND iswin IN (0, 1) AND sessionid RLIKE '[01]$'").count()
    assert scored.count() == held
    assert _auc(scored, "p_win") >= 0.75


def test_click_model_ranks_held_out_impressions(spark, data_root):
    # Clicks are rare; the larger table folder gives the held-out set enough of them.
    log = read_log(spark, f"{data_root}/sf0.1")
    scored = models.click_probability_labelled(log).cache()
    assert scored.where("p_click < 0 OR p_click > 1").count() == 0
    assert scored.count() == log.where("requestmode = 2 AND sessionid RLIKE '[01]$'").count()
    clicked = scored.where("label = 1").count()
    auc = _auc(scored, "p_click")
    if clicked >= 100:
        assert auc >= 0.64
    else:
        assert auc > 0.5
