"""Physical plans: no Python in the hot path, one shuffle per report, checked broadcasts, pruned scans."""

from __future__ import annotations

from bidscope.plans import devices, funnels, geo, media


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_report_plans(spark, sf0001):
    for build in (funnels.geo_funnel, media.media_funnel, devices.device_tag_profile, geo.geo_count_text_report):
        plan = _plan(build(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_geo_funnel_is_one_exchange_with_partial_aggregation(spark, sf0001):
    import re

    plan = _formatted(funnels.geo_funnel(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2


def test_geo_funnel_scan_reads_only_needed_columns(spark, sf0001):
    scan = funnels.geo_funnel(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    schema = scan[scan.index("ReadSchema"):]
    assert "title" not in schema and "imei" not in schema and "provincename" in schema


def test_dictionary_join_is_broadcast(spark, sf0001):
    plan = _plan(media.app_name_fill_per_event(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_broadcast_needs_both_bounds(spark, sf0001):
    from bidscope.operators.joins import estimated_bytes, sized_for_broadcast
    from bidscope.sources.tables import read_name_store

    store = read_name_store(spark, sf0001)
    assert 0 < estimated_bytes(store) < 10_000_000
    hinted = sized_for_broadcast(store)
    plain_rows = sized_for_broadcast(store, max_rows=1)
    plain_bytes = sized_for_broadcast(store, max_bytes=1)
    log = spark.range(10).selectExpr("CAST(id AS STRING) AS appid")
    for dim, broadcast in ((hinted, True), (plain_rows, False), (plain_bytes, False)):
        plan = log.join(dim, "appid", "left")._jdf.queryExecution().optimizedPlan().toString()
        assert ("broadcast" in plan.lower()) == broadcast


def test_filters_reach_the_parquet_scan(spark, sf0001):
    from bidscope.plans import quality

    scan = funnels.ad_order_funnel(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [Not(EqualTo(adorderid,0))" in scan or "Not(EqualTo(adorderid,0))" in scan
    top = quality.top_apps_per_province(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(requestmode,2)" in top and "EqualTo(iseffective,1)" in top


def test_raw_lines_are_read_without_a_shuffle(spark, sf0001):
    from bidscope.plans import ingest

    for build in (ingest.raw_fields, ingest.accepted_lines, ingest.typed_log_from_text):
        assert "Exchange" not in _formatted(build(spark, sf0001))


def test_duplicates_take_one_scan_and_one_exchange(spark, sf0001):
    import re

    from bidscope.plans import quality

    plan = _formatted(quality.log_duplicate_report(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == len(re.findall(r"^\(\d+\) Scan", plan, re.M)) == 1
    assert "Join" not in plan


def test_events_are_counted_before_rows_multiply(spark, sf0001):
    for build, node in ((devices.device_tag_profile, "Generate"), (funnels.geo_funnel_rollup, "Expand")):
        steps = [line for line in _formatted(build(spark, sf0001)).splitlines() if line.startswith("(")]
        names = [line.split()[1] for line in steps]
        assert names.index("HashAggregate") < names.index(node)


def test_events_are_counted_before_they_meet_the_dictionary(spark, sf0001):
    names = [line.split()[1] for line in _formatted(media.media_funnel(spark, sf0001)).splitlines() if line.startswith("(")]
    assert names.index("HashAggregate") < names.index("BroadcastHashJoin")
