"""Device reports over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import attribution, audience, identity_log, rings
from bidscope.operators import devices as ops
from bidscope.operators.daily_log import arrival_dates, arrived_on
from bidscope.plans.oracle_sql import text_log_sql
from bidscope.session import fresh_dir
from bidscope.sources.log_text import parse_log_lines
from bidscope.sources.tables import read_log, read_log_text


def device_id_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its device id and the column the id came from."""
    return ops.device_id_resolve(read_log(spark, tables_dir))


def slot_tags_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its slot type tag and slot name tag."""
    return ops.slot_tags(read_log(spark, tables_dir))


def device_slot_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per device and slot type tag."""
    return ops.device_slot_type_counts(read_log(spark, tables_dir))


def device_slot_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per device and slot name tag."""
    return ops.device_slot_name_counts(read_log(spark, tables_dir))


def device_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device tag profile from the raw log lines."""
    return ops.device_tag_profile(parse_log_lines(read_log_text(spark, tables_dir)))


def device_request_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's busiest ten minutes of ad requests, to expose invalid traffic."""
    return ops.device_request_peaks(read_log(spark, tables_dir))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the last impression of the same ad order on the same device in the week before it."""
    return attribution.click_attribution(read_log(spark, tables_dir))


def click_fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices and apps that click far more among themselves than others do."""
    return rings.click_rings(read_log(spark, tables_dir))


def similar_apps_by_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each app the ten apps whose audience overlaps most with its own."""
    return audience.similar_apps(read_log(spark, tables_dir))


def device_identity_daily_update(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add the raw lines to stored identity groups, one arrival date after another, and report renamed and merged groups."""
    root = root or fresh_dir(spark, "identity_groups")
    lines = read_log_text(spark, tables_dir)
    for day in arrival_dates(lines):
        identity_log.add_day(spark, root, parse_log_lines(arrived_on(lines, day)), day)
    return identity_log.renamed_groups(spark, root)


def ad_order_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per ad order by how many sessions showed them its ad."""
    return ops.ad_order_reach_frequency(read_log(spark, tables_dir))


def devices_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices and events per province."""
    return ops.devices_by_province(read_log(spark, tables_dir))


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, impressions and clicks per device and event day."""
    return ops.device_daily_activity(read_log(spark, tables_dir))


def device_app_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices and events per app id."""
    return ops.device_app_reach(read_log(spark, tables_dir))


def approx_devices_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per province."""
    return ops.approx_devices_by_province(read_log(spark, tables_dir))


def device_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids linked by co-occurrence into identity groups."""
    return ops.device_identity_components(read_log(spark, tables_dir))


def device_tag_profile_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot tag counts per identity group."""
    return ops.device_tag_profile_unified(read_log(spark, tables_dir))


# DuckDB restatements over the same tables.
_DEVICE_SQL = """CASE WHEN coalesce(imei, '') <> '' THEN imei WHEN coalesce(mac, '') <> '' THEN mac
  WHEN coalesce(idfa, '') <> '' THEN idfa WHEN coalesce(openudid, '') <> '' THEN openudid
  WHEN coalesce(androidid, '') <> '' THEN androidid END"""
_SOURCE_SQL = """CASE WHEN coalesce(imei, '') <> '' THEN 'imei' WHEN coalesce(mac, '') <> '' THEN 'mac'
  WHEN coalesce(idfa, '') <> '' THEN 'idfa' WHEN coalesce(openudid, '') <> '' THEN 'openudid'
  WHEN coalesce(androidid, '') <> '' THEN 'androidid' END"""
_PAD_SQL = "CASE WHEN adspacetype < 10 THEN '0' ELSE '' END"
_TYPE_TAG_SQL = f"'LC' || {_PAD_SQL} || CAST(adspacetype AS VARCHAR)"
_NAME_TAG_SQL = f"'LN' || {_PAD_SQL} || CAST(adspacetype AS VARCHAR) || adspacetypename"
_WITH_DEVICE = f"(SELECT *, {_DEVICE_SQL} AS device_id FROM bid_log WHERE {_DEVICE_SQL} IS NOT NULL)"

DEVICE_ID_RESOLVE_SQL = f"""
SELECT sessionid, {_DEVICE_SQL} AS device_id, {_SOURCE_SQL} AS id_source FROM bid_log
WHERE {_DEVICE_SQL} IS NOT NULL
"""
SLOT_TAGS_PER_EVENT_SQL = f"SELECT sessionid, {_TYPE_TAG_SQL} AS type_tag, {_NAME_TAG_SQL} AS name_tag FROM bid_log"
DEVICE_SLOT_TYPE_COUNTS_SQL = f"""
SELECT device_id, {_TYPE_TAG_SQL} AS tag, count(*) AS n FROM {_WITH_DEVICE} GROUP BY 1, 2
"""
DEVICE_SLOT_NAME_COUNTS_SQL = f"""
SELECT device_id, {_NAME_TAG_SQL} AS tag, count(*) AS n FROM {_WITH_DEVICE} GROUP BY 1, 2
"""
DEVICES_BY_PROVINCE_SQL = f"""
SELECT provincename, count(DISTINCT device_id) AS devices, count(*) AS events FROM {_WITH_DEVICE} GROUP BY 1
"""
DEVICE_APP_REACH_SQL = f"""
SELECT appid, count(DISTINCT device_id) AS devices, count(*) AS events FROM {_WITH_DEVICE} GROUP BY 1
"""
DEVICE_DAILY_ACTIVITY_SQL = f"""
SELECT device_id,
  CAST(CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
  count(*) AS events,
  count(*) FILTER (WHERE requestmode = 2) AS impressions,
  count(*) FILTER (WHERE requestmode = 3) AS clicks
FROM {_WITH_DEVICE} GROUP BY 1, 2
"""
DEVICE_TAG_PROFILE_SQL = f"""
WITH t AS (SELECT {_DEVICE_SQL} AS device_id, {_TYPE_TAG_SQL} AS type_tag, {_NAME_TAG_SQL} AS name_tag
           FROM {text_log_sql(["imei", "mac", "idfa", "openudid", "androidid", "adspacetype", "adspacetypename"])}),
d AS (SELECT * FROM t WHERE device_id IS NOT NULL),
ty AS (SELECT device_id, list({{'tag': tag, 'n': n}} ORDER BY tag) AS type_tags
       FROM (SELECT device_id, type_tag AS tag, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1),
na AS (SELECT device_id, list({{'tag': tag, 'n': n}} ORDER BY tag) AS name_tags
       FROM (SELECT device_id, name_tag AS tag, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1)
SELECT ty.device_id, type_tags, name_tags FROM ty JOIN na USING (device_id)
"""
