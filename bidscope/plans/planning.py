"""Reach, price and demand reports over a table folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import planning, reach
from bidscope.session import fresh_dir
from bidscope.sources.tables import read_log


def advertiser_reach_by_date_range(
    spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None, root: str | None = None
) -> DataFrame:
    """Estimated devices per advertiser in ranges of days, from daily summaries stored under ``root``.

    Without ``ranges`` (``first_day``, ``last_day``), all ranges between days with impressions are answered.
    """
    root = root or fresh_dir(spark, "audiences")
    reach.store_audiences(spark, root, read_log(spark, tables_dir))
    audiences = reach.stored_audiences(spark, root)
    if ranges is None:
        days = audiences.select("day").distinct()
        ranges = days.select(F.col("day").alias("first_day")).join(days.select(F.col("day").alias("last_day")), F.col("first_day") <= F.col("last_day"))
    return reach.advertiser_reach(audiences, ranges)


def winning_price_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot type, the chance that a bid of a given price wins."""
    return planning.winning_price_curves(read_log(spark, tables_dir))


def request_forecast(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """Expected ad requests per province and hour of ``day``, by default the log's last day with a request."""
    log = read_log(spark, tables_dir)
    return planning.request_forecast(log, day or planning.last_request_day(log) or date(1970, 1, 1))


# DuckDB restatement over the same tables.
WINNING_PRICE_CURVES_SQL = """
WITH bids AS (
  SELECT adspacetype, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price, iswin = 1 AS won
  FROM bid_log WHERE requestmode = 1 AND isbid = 1 AND iswin IN (0, 1)),
counted AS (
  SELECT adspacetype, price, count(*) FILTER (WHERE won) AS wins, count(*) AS n
  FROM bids WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY 1, 2),
risk AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY adspacetype ORDER BY price DESC) AS BIGINT) AS at_risk FROM counted)
SELECT adspacetype, price, wins, at_risk,
       1 - product(1 - wins / at_risk) OVER (PARTITION BY adspacetype ORDER BY price) AS win_chance
FROM risk WHERE wins > 0
"""
