"""Quality, approximate, ranking and model reports over a table folder, and SQL over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import models
from bidscope.operators import quality as ops
from bidscope.schema import LOG_COLUMNS
from bidscope.sources.app_dict import app_dict_parse
from bidscope.sources.tables import read_dict_lines, read_log


def log_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, with their copy counts."""
    return ops.log_duplicates(read_log(spark, tables_dir))


def top_apps_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten app ids with the most effective impressions per province."""
    return ops.top_apps_per_province(read_log(spark, tables_dir), 10)


def approx_top_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids holding at least one percent of effective impressions."""
    return ops.heavy_hitter_apps(read_log(spark, tables_dir), 0.01)


def approx_bid_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile bid price per province."""
    return ops.approx_bid_price_quantiles(read_log(spark, tables_dir))


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probabilities for held-out bids from a model trained on the others."""
    return models.win_probability(read_log(spark, tables_dir))


def click_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click probabilities for held-out impressions from a model trained on the others."""
    return models.click_probability(read_log(spark, tables_dir))


def sql_over_views(log: DataFrame, apps: DataFrame, sql: str) -> DataFrame:
    """Expose the typed log as view ``log`` and the dictionary as view ``apn``, then run ``sql``."""
    log.createOrReplaceTempView("log")
    apps.createOrReplaceTempView("apn")
    return log.sparkSession.sql(sql)


APPS_PER_CHANNEL = """
SELECT l.channelid, count(DISTINCT l.appid) AS apps, count(DISTINCT a.appid) AS known_apps
FROM log l LEFT JOIN apn a ON l.appid = a.appid
GROUP BY l.channelid
"""


def caller_sql_report(spark: SparkSession, tables_dir: str, sql: str = APPS_PER_CHANNEL) -> DataFrame:
    """Answer the caller's SQL over ``log`` (the typed log) and ``apn`` (every well-formed dictionary line).

    Without a statement: how many apps each channel has, and how many of them the dictionary names.
    """
    apps = app_dict_parse(read_dict_lines(spark, tables_dir), on_malformed="drop").select("appid", "appname")
    return sql_over_views(read_log(spark, tables_dir), apps, sql)


# DuckDB restatements over the same tables.
LOG_DUPLICATE_REPORT_SQL = f"""
SELECT sessionid, requestdate, requestmode, count(*) AS copies FROM bid_log
GROUP BY {", ".join(name for name, _ in LOG_COLUMNS)} HAVING count(*) >= 2
"""
TOP_APPS_PER_PROVINCE_SQL = """
SELECT provincename, rank, appid, impressions FROM (
  SELECT provincename, appid, impressions,
         row_number() OVER (PARTITION BY provincename ORDER BY impressions DESC, appid)::INTEGER AS rank
  FROM (SELECT provincename, appid, count(*) AS impressions FROM bid_log
        WHERE requestmode = 2 AND iseffective = 1 AND coalesce(appid, '') <> '' GROUP BY 1, 2))
WHERE rank <= 10
"""
APPS_PER_CHANNEL_SQL = """
SELECT channelid, count(DISTINCT appid) AS apps,
       count(DISTINCT appid) FILTER (WHERE appid IN (SELECT string_split(line, ':')[1] FROM app_dict_lines WHERE contains(line, ':'))) AS known_apps
FROM bid_log GROUP BY channelid
"""
