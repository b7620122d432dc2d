"""Funnel reports over the typed log of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import funnel as ops
from bidscope.plans.oracle_sql import FUNNEL_METRICS_SQL, FUNNEL_METRICS_VECTOR_SQL, funnel_by
from bidscope.sources.tables import read_log


def geo_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven funnel metrics per province and city (the flagship report)."""
    return ops.geo_funnel(read_log(spark, tables_dir))


def geo_funnel_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city funnel under the older per-event helper rules."""
    return ops.geo_funnel_vector(read_log(spark, tables_dir))


def province_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven funnel metrics per province."""
    return ops.province_funnel(read_log(spark, tables_dir))


def geo_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven funnel metrics per event day, province and city."""
    return ops.geo_funnel_daily(read_log(spark, tables_dir))


def hourly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven funnel metrics per UTC event hour."""
    return ops.hourly_funnel(read_log(spark, tables_dir))


def geo_funnel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rows, province subtotals and a grand total of the funnel."""
    return ops.geo_funnel_rollup(read_log(spark, tables_dir))


def unshown_wins_by_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won bids and spend per advertiser, beside those never shown."""
    return ops.unshown_wins_by_advertiser(read_log(spark, tables_dir))


def funnel_rates_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate and win rate per province and city."""
    return ops.funnel_rates(read_log(spark, tables_dir))


def funnel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event count and eleven funnel metrics over the whole log."""
    return ops.funnel_totals(read_log(spark, tables_dir))


def funnel_flags_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its nine flags and amounts under the reporting rules."""
    return ops.funnel_flags(read_log(spark, tables_dir), "sql")


def funnel_flags_per_event_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its nine flags and amounts under the older helper rules."""
    return ops.funnel_flags(read_log(spark, tables_dir), "vector")


def _flag_group(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> DataFrame:
    return ops.funnel_flags(read_log(spark, tables_dir), "sql").select("sessionid", *names)


def request_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event marked as a raw, valid and ad request."""
    return _flag_group(spark, tables_dir, ("raw_request", "valid_request", "ad_request"))


def bid_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event marked as a bid entered and a bid won."""
    return _flag_group(spark, tables_dir, ("bid", "win"))


def delivery_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event marked as an effective impression and click."""
    return _flag_group(spark, tables_dir, ("impression", "click"))


def billed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event marked as a billed impression and click."""
    return _flag_group(spark, tables_dir, ("billed_impression", "billed_click"))


def spend_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's own spend and cost (0 unless an effective, billed win)."""
    return _flag_group(spark, tables_dir, ("spend", "cost"))


def media_funnel_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven funnel metrics per province and app id."""
    return ops.funnel(read_log(spark, tables_dir), ["provincename", "appid"])


def isp_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per carrier (ispid, ispname)."""
    return ops.funnel(read_log(spark, tables_dir), ["ispid", "ispname"])


def network_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per network type (networkmannerid, networkmannername)."""
    return ops.funnel(read_log(spark, tables_dir), ["networkmannerid", "networkmannername"])


def device_type_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per device type (1 phone, 2 tablet, 3 other)."""
    return ops.funnel(read_log(spark, tables_dir), ["devicetype"])


def os_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per operating system code (1 Android, 2 iOS, 3 other)."""
    return ops.funnel(read_log(spark, tables_dir), ["client"])


def slot_type_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per ad-slot type code and slot type name."""
    return ops.funnel(read_log(spark, tables_dir), ["adspacetype", "adspacetypename"])


def channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per sales channel."""
    return ops.funnel(read_log(spark, tables_dir), ["channelid"])


def ad_order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven funnel metrics per ad order (events with an order only)."""
    return ops.ad_order_funnel(read_log(spark, tables_dir))


def advertiser_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won bids, spend and cost per advertiser and event day."""
    return ops.advertiser_daily_spend(read_log(spark, tables_dir))


# DuckDB statements that restate the reports above over the same tables.
GEO_FUNNEL_SQL = funnel_by("provincename, cityname")
PROVINCE_FUNNEL_SQL = funnel_by("provincename")
MEDIA_FUNNEL_BY_PROVINCE_SQL = funnel_by("provincename, appid")
ISP_FUNNEL_SQL = funnel_by("ispid, ispname")
NETWORK_FUNNEL_SQL = funnel_by("networkmannerid, networkmannername")
DEVICE_TYPE_FUNNEL_SQL = funnel_by("devicetype")
OS_FUNNEL_SQL = funnel_by("client")
SLOT_TYPE_FUNNEL_SQL = funnel_by("adspacetype, adspacetypename")
CHANNEL_FUNNEL_SQL = funnel_by("channelid")
AD_ORDER_FUNNEL_SQL = funnel_by("adorderid", where="adorderid <> 0")
GEO_FUNNEL_VECTOR_SQL = (
    f"SELECT provincename, cityname,{FUNNEL_METRICS_VECTOR_SQL}FROM bid_log GROUP BY provincename, cityname"
)
FUNNEL_TOTALS_SQL = f"SELECT count(*) AS events,{FUNNEL_METRICS_SQL}FROM bid_log"

# Event time text -> UTC timestamp, NULL unless it names a valid time.
_EVENT_TS_SQL = (
    "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END"
)
GEO_FUNNEL_DAILY_SQL = funnel_by(
    "day, provincename, cityname", source=f"(SELECT *, CAST({_EVENT_TS_SQL} AS DATE) AS day FROM bid_log)"
)
HOURLY_FUNNEL_SQL = funnel_by(
    "hour", source=f"(SELECT *, date_trunc('hour', {_EVENT_TS_SQL}) AS hour FROM bid_log)"
)
GEO_FUNNEL_ROLLUP_SQL = f"""
SELECT CASE grouping(provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS level,
       provincename, cityname,{FUNNEL_METRICS_SQL}
FROM bid_log GROUP BY ROLLUP (provincename, cityname)
"""
FUNNEL_RATES_BY_CITY_SQL = """
SELECT provincename, cityname, impressions, clicks, bids, wins,
       CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_rate,
       CASE WHEN bids <> 0 THEN wins / bids END AS win_rate
FROM (SELECT provincename, cityname,
        count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
        count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
        count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
        count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins
      FROM bid_log GROUP BY provincename, cityname)
"""
ADVERTISER_DAILY_SPEND_SQL = f"""
SELECT advertisersid, CAST({_EVENT_TS_SQL} AS DATE) AS day, count(*) AS wins,
       sum(coalesce(winprice, 0) / 1000) AS spend, sum(coalesce(adpayment, 0) / 1000) AS cost
FROM bid_log WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
GROUP BY ALL
"""
_FLAGS_SQL = """
SELECT sessionid,
  CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS raw_request,
  CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS valid_request,
  CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_request,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS bid,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN 1 ELSE 0 END AS win,
  CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS impression,
  CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS click,
  CASE WHEN requestmode = 2 AND iseffective = 1 AND isbilling = 1 THEN 1 ELSE 0 END AS billed_impression,
  CASE WHEN requestmode = 3 AND iseffective = 1 AND isbilling = 1 THEN 1 ELSE 0 END AS billed_click,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0) / 1000 ELSE 0 END AS spend,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment, 0) / 1000 ELSE 0 END AS cost
FROM bid_log
"""
FUNNEL_FLAGS_PER_EVENT_SQL = _FLAGS_SQL
FUNNEL_FLAGS_PER_EVENT_VECTOR_SQL = """
SELECT sessionid,
  CASE WHEN m = 1 AND p IN (1, 2, 3) THEN 1 ELSE 0 END AS raw_request,
  CASE WHEN m = 1 AND p IN (2, 3) THEN 1 ELSE 0 END AS valid_request,
  CASE WHEN m = 1 AND p = 3 THEN 1 ELSE 0 END AS ad_request,
  CASE WHEN e = 1 AND b = 1 AND bd = 1 THEN 1 ELSE 0 END AS bid,
  CASE WHEN e = 1 AND b = 1 AND bd = 1 AND o = 0 THEN 1 ELSE 0 END AS win,
  CASE WHEN m IN (2, 3) AND e = 1 THEN 1 ELSE 0 END AS impression,
  0 AS click,
  CASE WHEN m IN (2, 3) AND e = 1 AND b = 1 THEN 1 ELSE 0 END AS billed_impression,
  CASE WHEN m = 3 AND e = 1 AND b = 1 THEN 1 ELSE 0 END AS billed_click,
  CASE WHEN e = 1 AND b = 1 AND w = 1 THEN coalesce(winprice, 0) / 1000 ELSE 0 END AS spend,
  CASE WHEN e = 1 AND b = 1 AND w = 1 THEN coalesce(adpayment, 0) / 1000 ELSE 0 END AS cost
FROM (SELECT *, coalesce(requestmode, 0) AS m, coalesce(processnode, 0) AS p, coalesce(iseffective, 0) AS e,
             coalesce(isbilling, 0) AS b, coalesce(isbid, 0) AS bd, coalesce(iswin, 0) AS w,
             coalesce(adorderid, 0) AS o FROM bid_log)
"""
REQUEST_FLAGS_SQL = f"SELECT sessionid, raw_request, valid_request, ad_request FROM ({_FLAGS_SQL})"
BID_FLAGS_SQL = f"SELECT sessionid, bid, win FROM ({_FLAGS_SQL})"
DELIVERY_FLAGS_SQL = f"SELECT sessionid, impression, click FROM ({_FLAGS_SQL})"
BILLED_FLAGS_SQL = f"SELECT sessionid, billed_impression, billed_click FROM ({_FLAGS_SQL})"
SPEND_COST_SQL = f"SELECT sessionid, spend, cost FROM ({_FLAGS_SQL})"


def session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per province and how many reached an impression and a click."""
    return ops.session_conversion(read_log(spark, tables_dir))


def bid_pricing_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid and win prices per ad-slot type."""
    return ops.bid_pricing_by_slot(read_log(spark, tables_dir))


SESSION_CONVERSION_SQL = """
WITH s AS (SELECT sessionid, coalesce(bool_or(requestmode = 2), false) AS imp,
                  coalesce(bool_or(requestmode = 3), false) AS clk
           FROM bid_log GROUP BY sessionid),
r AS (SELECT DISTINCT provincename, sessionid FROM bid_log WHERE requestmode = 1)
SELECT provincename, count(*) AS sessions,
       count(*) FILTER (WHERE imp) AS sessions_with_impression,
       count(*) FILTER (WHERE clk) AS sessions_with_click
FROM r JOIN s USING (sessionid) GROUP BY provincename
"""
BID_PRICING_BY_SLOT_SQL = """
SELECT adspacetype, count(*) AS bids, count(*) FILTER (WHERE iswin = 1) AS wins,
       avg(CASE WHEN NOT isnan(bidprice) THEN bidprice END) AS avg_bid_price,
       avg(CASE WHEN NOT isnan(bidfloor) THEN bidfloor END) AS avg_bid_floor,
       count(*) FILTER (WHERE bidprice < bidfloor) AS bids_under_floor,
       avg(CASE WHEN iswin = 1 AND NOT isnan(winprice) THEN winprice END) AS avg_win_price
FROM bid_log WHERE requestmode = 1 AND isbid = 1 GROUP BY adspacetype
"""
