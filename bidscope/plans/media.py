"""App-name repair and per-app reports over a table folder.

The dictionary used for repairs is the well-formed batch 0 (initial full load)
of the dictionary lines.  Reports built from raw text type the lines first
(short lines dropped, unparsable numbers 0), as the ingest does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions.funnel import METRIC_NAMES
from bidscope.operators import media as ops
from bidscope.plans.oracle_sql import funnel_by, text_log_sql
from bidscope.session import fresh_dir
from bidscope.sinks import files
from bidscope.sources.app_dict import app_dict_latest, app_dict_parse, dictionary_batch
from bidscope.sources.log_text import parse_log_lines
from bidscope.sources.tables import read_dict_lines, read_log, read_log_text, read_name_store


def _text_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_log_lines(read_log_text(spark, tables_dir))


def _initial_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary_batch(read_dict_lines(spark, tables_dir), 0)


def _initial_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dict_latest(_initial_dictionary(spark, tables_dir))


def identified_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose app id or app name is neither '' nor NULL."""
    return ops.filter_identified_app(read_log(spark, tables_dir).select("sessionid", "appid", "appname"))


def app_name_log_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log event's app name, logged name first (one row per matching dictionary line)."""
    return ops.app_name_log_first(_text_log(spark, tables_dir), _initial_dictionary(spark, tables_dir))


def app_name_dict_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log event's app name, dictionary name first (one row per matching dictionary line)."""
    return ops.app_name_dict_first(_text_log(spark, tables_dir), _initial_dictionary(spark, tables_dir))


def app_name_fill_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified events with names filled from the dictionary (last line wins)."""
    log = ops.filter_identified_app(read_log(spark, tables_dir).select("sessionid", "appid", "appname"))
    return ops.app_name_broadcast_fill(log, _initial_latest(spark, tables_dir)).select(
        "sessionid", "appid", "appname", "app_name"
    )


def app_name_store_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified events with names filled from the app-name store."""
    log = ops.filter_identified_app(read_log(spark, tables_dir).select("sessionid", "appid", "appname"))
    return ops.app_name_store_lookup(log, read_name_store(spark, tables_dir)).select(
        "sessionid", "appid", "appname", "app_name"
    )


def app_name_replace_placeholder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with empty, missing or placeholder names replaced from the dictionary."""
    log = read_log(spark, tables_dir).select("sessionid", "appid", "appname")
    return ops.app_name_replace_placeholder(log, _initial_dictionary(spark, tables_dir)).select(
        "sessionid", "appid", "appname", "app_name"
    )


def media_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven metrics per app id and repaired name, from the typed log."""
    return ops.media_funnel(read_log(spark, tables_dir), _initial_dictionary(spark, tables_dir))


_NAME_ID_SCHEMA = T.StructType([T.StructField("app_name", T.StringType()), T.StructField("appid", T.StringType())])


def _export_csv(spark: SparkSession, df: DataFrame, out_dir: str, schema: T.StructType, n_files: int) -> DataFrame:
    files.sink_single_csv(df, out_dir, files=n_files)
    return files.read_csv(spark, out_dir, schema)


def app_name_log_first_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_files: int = 1
) -> DataFrame:
    """Every raw log event's app name, logged name first, as headerless CSV, one file unless more are asked for."""
    out_dir = out_dir or fresh_dir(spark, "app_name_log_first")
    named = ops.app_name_log_first(_text_log(spark, tables_dir), _initial_dictionary(spark, tables_dir))
    return _export_csv(spark, named, out_dir, _NAME_ID_SCHEMA, n_files)


def app_name_dict_first_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_files: int = 1
) -> DataFrame:
    """Every raw log event's app name, dictionary name first, as headerless CSV, one file unless more are asked for."""
    out_dir = out_dir or fresh_dir(spark, "app_name_dict_first")
    named = ops.app_name_dict_first(_text_log(spark, tables_dir), _initial_dictionary(spark, tables_dir))
    return _export_csv(spark, named, out_dir, _NAME_ID_SCHEMA, n_files)


_MEDIA_FUNNEL_SCHEMA = T.StructType(
    [T.StructField("appid", T.StringType()), T.StructField("app_name", T.StringType())]
    + [T.StructField(m, T.DoubleType() if m in ("spend", "cost") else T.LongType()) for m in METRIC_NAMES]
)


def media_funnel_csv_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_files: int = 1
) -> DataFrame:
    """The per-app funnel from raw text with repaired names, as headerless CSV, one file unless more are asked for."""
    out_dir = out_dir or fresh_dir(spark, "media_funnel_csv")
    report = ops.media_funnel(_text_log(spark, tables_dir), _initial_dictionary(spark, tables_dir))
    return _export_csv(spark, report, out_dir, _MEDIA_FUNNEL_SCHEMA, n_files)


def media_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts per app name (dictionary fill) from the raw lines."""
    return ops.media_requests(_text_log(spark, tables_dir), _initial_latest(spark, tables_dir))


def media_requests_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts per app name (store fill) from the raw lines."""
    return ops.media_requests_store(_text_log(spark, tables_dir), read_name_store(spark, tables_dir))


_COUNTS = ("raw_requests", "valid_requests", "ad_requests")


def media_requests_text_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request counts per app name (dictionary fill), written as ``(app,List(r, v, a))`` lines."""
    out_dir = out_dir or fresh_dir(spark, "media_requests_text")
    report = media_requests(spark, tables_dir).checkpoint()
    files.sink_text(report.select(files.app_list_line(F.col("app_name"), *[F.col(c) for c in _COUNTS])), out_dir)
    return report


def media_requests_store_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request counts per app name (store fill), written as ``app<TAB>r,v,a`` lines, NULL as null."""
    out_dir = out_dir or fresh_dir(spark, "media_requests_store_text")
    # Checkpointed once so that writing and returning do not count twice.  The layout
    # prints a missing name as "null", which a real name "null" would also print, so
    # the report is returned as computed rather than parsed back from the text.
    report = media_requests_store(spark, tables_dir).checkpoint(eager=True)
    files.sink_text(report.select(files.app_tab_line(F.col("app_name"), *[F.col(c) for c in _COUNTS])), out_dir)
    return report


def app_dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per app id and whether the dictionary and the store know it."""
    dict_ids = app_dict_parse(read_dict_lines(spark, tables_dir), on_malformed="drop")
    return ops.app_dictionary_coverage(
        read_log(spark, tables_dir).select("appid"), dict_ids, read_name_store(spark, tables_dir)
    )


# DuckDB restatements over the same tables.
_DICT0_SQL = """(SELECT seq, string_split(line, ':')[1] AS d_appid, string_split(line, ':')[2] AS d_name
                 FROM app_dict_lines WHERE batch = 0 AND contains(line, ':'))"""
_LATEST0_SQL = f"(SELECT d_appid, arg_max(d_name, seq) AS d_name FROM {_DICT0_SQL} GROUP BY d_appid)"
_FUNNEL_COLS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
                "winprice", "adpayment"]

APP_NAME_FILL_PER_EVENT_SQL = f"""
SELECT sessionid, appid, appname,
       coalesce(CASE WHEN coalesce(appname, '') <> '' THEN appname END, d_name, '{ops.UNKNOWN_NAME}') AS app_name
FROM bid_log LEFT JOIN {_LATEST0_SQL} ON appid = d_appid
WHERE coalesce(appid, '') <> '' OR coalesce(appname, '') <> ''
"""
APP_NAME_STORE_LOOKUP_SQL = """
SELECT sessionid, l.appid, l.appname,
       coalesce(CASE WHEN coalesce(l.appname, '') <> '' THEN l.appname END, s.appname) AS app_name
FROM bid_log l LEFT JOIN app_name_store s ON l.appid = s.appid
WHERE coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> ''
"""
APP_NAME_REPLACE_PLACEHOLDER_SQL = f"""
SELECT sessionid, appid, appname,
       CASE WHEN coalesce(appname, '') IN ('', '{ops.PLACEHOLDER_NAME}') THEN d_name ELSE appname END AS app_name
FROM bid_log LEFT JOIN {_DICT0_SQL} ON appid = d_appid
"""
MEDIA_FUNNEL_SQL = funnel_by("appid, app_name", source=f"""(
SELECT *, CASE WHEN coalesce(appname, '') IN ('', '{ops.PLACEHOLDER_NAME}') THEN d_name ELSE appname END AS app_name
FROM bid_log LEFT JOIN {_DICT0_SQL} ON appid = d_appid)""")
MEDIA_FUNNEL_CSV_EXPORT_SQL = funnel_by("appid, app_name", source=f"""(
SELECT *, CASE WHEN appname IN ('', '{ops.PLACEHOLDER_NAME}') THEN d_name ELSE appname END AS app_name
FROM {text_log_sql(["appid", "appname", *_FUNNEL_COLS])} LEFT JOIN {_DICT0_SQL} ON appid = d_appid)""")
APP_NAME_LOG_FIRST_EXPORT_SQL = f"""
SELECT CASE WHEN appname <> '' THEN appname ELSE d_name END AS app_name, appid
FROM {text_log_sql(["appid", "appname"])} LEFT JOIN {_DICT0_SQL} ON appid = d_appid
"""
APP_NAME_DICT_FIRST_EXPORT_SQL = f"""
SELECT CASE WHEN d_appid IS NOT NULL THEN d_name ELSE appname END AS app_name, appid
FROM {text_log_sql(["appid", "appname"])} LEFT JOIN {_DICT0_SQL} ON appid = d_appid
"""
_REQ_SQL = """
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests
"""
MEDIA_REQUESTS_TEXT_REPORT_SQL = f"""
SELECT coalesce(CASE WHEN appname <> '' THEN appname END, d_name, '{ops.UNKNOWN_NAME}') AS app_name,{_REQ_SQL}
FROM {text_log_sql(["appid", "appname", "requestmode", "processnode"])} LEFT JOIN {_LATEST0_SQL} ON appid = d_appid
WHERE appid <> '' OR appname <> ''
GROUP BY 1
"""
MEDIA_REQUESTS_STORE_REPORT_SQL = f"""
SELECT coalesce(CASE WHEN l.appname <> '' THEN l.appname END, s.appname) AS app_name,{_REQ_SQL}
FROM {text_log_sql(["appid", "appname", "requestmode", "processnode"])} l
LEFT JOIN app_name_store s ON l.appid = s.appid
WHERE l.appid <> '' OR l.appname <> ''
GROUP BY 1
"""
APP_DICTIONARY_COVERAGE_SQL = """
SELECT l.appid, count(*) AS n,
       coalesce(bool_or(d.appid IS NOT NULL), false) AS in_dictionary,
       coalesce(bool_or(s.appid IS NOT NULL), false) AS in_store
FROM bid_log l
LEFT JOIN (SELECT DISTINCT string_split(line, ':')[1] AS appid FROM app_dict_lines WHERE contains(line, ':')) d
  ON l.appid = d.appid
LEFT JOIN (SELECT DISTINCT appid FROM app_name_store) s ON l.appid = s.appid
GROUP BY l.appid
"""
IDENTIFIED_APP_EVENTS_SQL = """
SELECT sessionid, appid, appname FROM bid_log WHERE coalesce(appid, '') <> '' OR coalesce(appname, '') <> ''
"""


def app_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged names per app id that differ from the name that the newest dictionary line gives."""
    current = app_dict_latest(app_dict_parse(read_dict_lines(spark, tables_dir), on_malformed="drop"))
    return ops.app_name_drift(read_log(spark, tables_dir), current)


APP_NAME_DRIFT_SQL = f"""
SELECT appid, d_name AS current_name, appname AS logged_name, count(*) AS events
FROM bid_log JOIN {_LATEST0_SQL.replace('batch = 0 AND ', '')} ON appid = d_appid
WHERE coalesce(appid, '') <> '' AND coalesce(appname, '') <> '' AND appname <> '{ops.PLACEHOLDER_NAME}'
  AND appname <> d_name
GROUP BY 1, 2, 3
"""
