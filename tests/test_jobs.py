"""Command-line jobs from raw files to sinks, checked against the table-folder reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidscope.__main__ import main
from bidscope.plans import dictionary, funnels, geo, media
from bidscope.sinks.files import read_csv
from bidscope.sources.log_text import parse_log_lines
from bidscope.sources.tables import read_dict_lines, read_log_text
from tests.conftest import duck
from tests.helpers import bag


@pytest.fixture()
def raw(spark, sf0001, scratch):
    """The small table folder's raw lines as bzip2 text and its initial dictionary as two text files."""
    src = f"{scratch}/log"
    read_log_text(spark, sf0001).select("line").write.option("compression", "bzip2").text(src)
    lines = [r.line for r in read_dict_lines(spark, sf0001).where("batch = 0").orderBy("seq").collect()]
    os.makedirs(f"{scratch}/dict")
    half = len(lines) // 2
    for name, chunk in (("a.txt", lines[:half]), ("b.txt", lines[half:])):
        with open(f"{scratch}/dict/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    return src, f"{scratch}/dict", scratch


def test_ingest_job(spark, sf0001, raw):
    src, _, scratch = raw
    assert main(["ingest", src, f"{scratch}/typed"], spark) == 0
    want = parse_log_lines(read_log_text(spark, sf0001))
    assert bag(spark.read.parquet(f"{scratch}/typed").collect()) == bag(want.collect())


def test_text_and_export_jobs(spark, sf0001, raw):
    src, dict_dir, scratch = raw
    main(["geo-count-text", src, f"{scratch}/geo_text"], spark)
    got = [tuple(line.split("\t")) for line in
           (r.value for r in spark.read.text(f"{scratch}/geo_text").collect())]
    want = geo.geo_count_text_report(spark, sf0001)
    assert sorted((p, c, int(n)) for p, c, n in got) == sorted(tuple(r) for r in want.collect())
    main(["province-export", src, f"{scratch}/prov"], spark)
    assert any(d.startswith("province=") for d in os.listdir(f"{scratch}/prov"))
    main(["geo-count-json", f"{sf0001}/bid_log.parquet", f"{scratch}/json"], spark)
    assert any(d.startswith("provincename=") for d in os.listdir(f"{scratch}/json"))


def test_media_funnel_csv_job_with_dictionary_files(spark, sf0001, raw):
    src, dict_dir, scratch = raw
    with pytest.raises(Exception, match="malformed"):
        main(["media-funnel-csv", src, dict_dir, f"{scratch}/mf_fail"], spark)
    main(["media-funnel-csv", src, dict_dir, f"{scratch}/mf", "--on-malformed", "drop"], spark)
    schema = media._MEDIA_FUNNEL_SCHEMA
    got = read_csv(spark, f"{scratch}/mf", schema)
    assert bag(got.collect()) == bag(duck(sf0001).sql(media.MEDIA_FUNNEL_CSV_EXPORT_SQL).fetchall())


def test_dictionary_load_job_then_store_report(spark, sf0001, raw):
    src, dict_dir, scratch = raw
    root = f"{scratch}/store"
    main(["dictionary-load", dict_dir, root, "--base", f"{sf0001}/app_name_store.parquet", "--on-malformed", "drop"], spark)
    from bidscope.operators.store import current_store

    _, current = current_store(spark, root, spark.createDataFrame([], "appid string, appname string"))
    want = duck(sf0001).sql(dictionary.APP_DICT_STORE_LOAD_SQL).fetchall()
    assert bag(current.collect()) == bag(want)
    main(["media-requests-store-text", src, root, f"{scratch}/req"], spark)
    assert spark.read.text(f"{scratch}/req").count() > 0


def test_database_jobs_need_a_configured_connection(spark, sf0001):
    with pytest.raises(RuntimeError, match="jdbc"):
        main(["geo-count-jdbc", f"{sf0001}/bid_log.parquet", "geo_count"], spark)


def test_media_requests_text_job(spark, sf0001, raw):
    src, dict_dir, scratch = raw
    main(["media-requests-text", src, dict_dir, f"{scratch}/mr", "--on-malformed", "drop"], spark)
    lines = spark.read.text(f"{scratch}/mr")
    assert lines.where(~F.col("value").rlike(r"^\(.*,List\([0-9.E]+, [0-9.E]+, [0-9.E]+\)\)$")).count() == 0
    want = duck(sf0001).sql(media.MEDIA_REQUESTS_TEXT_REPORT_SQL).fetchall()
    assert lines.count() == len(want)


def test_command_line_lists_jobs():
    import subprocess
    import sys

    out = subprocess.run([sys.executable, "-m", "bidscope", "--help"], capture_output=True, text=True, check=True)
    assert "ingest" in out.stdout and "media-funnel-csv" in out.stdout


def test_generic_funnel_and_report_jobs(spark, sf0001, scratch):
    main(["funnel", f"{sf0001}/bid_log.parquet", f"{scratch}/f", "--by", "provincename,cityname"], spark)
    want = duck(sf0001).sql(funnels.GEO_FUNNEL_SQL).fetchall()
    assert bag(spark.read.parquet(f"{scratch}/f").collect()) == bag(want)
    main(["report", "funnels.isp_funnel", sf0001, f"{scratch}/isp"], spark)
    assert bag(spark.read.parquet(f"{scratch}/isp").collect()) == bag(duck(sf0001).sql(funnels.ISP_FUNNEL_SQL).fetchall())
    with pytest.raises(ValueError):
        main(["report", "isp_funnel", sf0001, f"{scratch}/bad"], spark)
    with pytest.raises(ValueError):
        main(["report", "funnels.GEO_FUNNEL_SQL", sf0001, f"{scratch}/bad2"], spark)


def test_late_events_from_file_times(spark, sf0001, raw):
    from bidscope.plans.jobs import late_events_from_files

    src, _, _ = raw
    rows = late_events_from_files(spark, src).collect()
    accepted = parse_log_lines(read_log_text(spark, sf0001)).count()
    assert sum(r.lines for r in rows) == accepted
    # The files were written now, after every event day of the tables.
    assert sum(r.late_lines for r in rows) + sum(r.undated_lines for r in rows) == accepted


def test_remaining_jobs_write_their_layouts(spark, sf0001, raw, capsys):
    src, dict_dir, scratch = raw
    main(["geo-mode-count-text", src, f"{scratch}/modes"], spark)
    lines = [r.value for r in spark.read.text(f"{scratch}/modes").collect()]
    assert lines and all(line.startswith("((") and line.endswith(")") for line in lines)
    for args in (["app-name-log-first-csv", src, dict_dir, f"{scratch}/lf"],
                 ["app-name-dict-first-csv", src, dict_dir, f"{scratch}/df"]):
        main(args + ["--on-malformed", "drop"], spark)
        out = args[-1]
        assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    want = duck(sf0001).sql(media.APP_NAME_LOG_FIRST_EXPORT_SQL).fetchall()
    got = read_csv(spark, f"{scratch}/lf", media._NAME_ID_SCHEMA)
    assert bag(got.collect()) == bag(want)
    log = f"{sf0001}/bid_log.parquet"
    main(["city-rank-preview", log], spark)
    main(["geo-funnel-vector", log], spark)
    main(["device-tags", src], spark)
    printed = capsys.readouterr().out
    assert "city_rank" in printed and "raw_requests" in printed and "type_tags" in printed
