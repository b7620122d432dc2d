"""Every report that plain SQL can state is compared with a DuckDB run of that SQL.

Both engines read the same Parquet tables; results are compared as multisets
with doubles rounded to six places.  The odd-table folder adds NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from bidscope.plans import devices, dictionary, funnels, geo, ingest, media, planning, quality
from tests.conftest import duck
from tests.helpers import bag

CASES = {
    "geo_funnel": (funnels.geo_funnel, funnels.GEO_FUNNEL_SQL),
    "geo_funnel_vector": (funnels.geo_funnel_vector, funnels.GEO_FUNNEL_VECTOR_SQL),
    "province_funnel": (funnels.province_funnel, funnels.PROVINCE_FUNNEL_SQL),
    "geo_funnel_daily": (funnels.geo_funnel_daily, funnels.GEO_FUNNEL_DAILY_SQL),
    "hourly_funnel": (funnels.hourly_funnel, funnels.HOURLY_FUNNEL_SQL),
    "geo_funnel_rollup": (funnels.geo_funnel_rollup, funnels.GEO_FUNNEL_ROLLUP_SQL),
    "funnel_rates_by_city": (funnels.funnel_rates_by_city, funnels.FUNNEL_RATES_BY_CITY_SQL),
    "funnel_totals": (funnels.funnel_totals, funnels.FUNNEL_TOTALS_SQL),
    "funnel_flags_per_event": (funnels.funnel_flags_per_event, funnels.FUNNEL_FLAGS_PER_EVENT_SQL),
    "funnel_flags_per_event_vector": (
        funnels.funnel_flags_per_event_vector, funnels.FUNNEL_FLAGS_PER_EVENT_VECTOR_SQL),
    "media_funnel_by_province": (funnels.media_funnel_by_province, funnels.MEDIA_FUNNEL_BY_PROVINCE_SQL),
    "isp_funnel": (funnels.isp_funnel, funnels.ISP_FUNNEL_SQL),
    "network_funnel": (funnels.network_funnel, funnels.NETWORK_FUNNEL_SQL),
    "device_type_funnel": (funnels.device_type_funnel, funnels.DEVICE_TYPE_FUNNEL_SQL),
    "os_funnel": (funnels.os_funnel, funnels.OS_FUNNEL_SQL),
    "slot_type_funnel": (funnels.slot_type_funnel, funnels.SLOT_TYPE_FUNNEL_SQL),
    "channel_funnel": (funnels.channel_funnel, funnels.CHANNEL_FUNNEL_SQL),
    "ad_order_funnel": (funnels.ad_order_funnel, funnels.AD_ORDER_FUNNEL_SQL),
    "advertiser_daily_spend": (funnels.advertiser_daily_spend, funnels.ADVERTISER_DAILY_SPEND_SQL),
    "geo_count": (geo.geo_count, geo.GEO_COUNT_SQL),
    "geo_count_json_export": (geo.geo_count_json_export, geo.GEO_COUNT_JSON_EXPORT_SQL),
    "geo_count_jdbc_export": (geo.geo_count_jdbc_export, geo.GEO_COUNT_JDBC_EXPORT_SQL),
    "geo_funnel_jdbc_export": (geo.geo_funnel_jdbc_export, funnels.GEO_FUNNEL_SQL),
    "geo_count_text_report": (geo.geo_count_text_report, geo.GEO_COUNT_TEXT_REPORT_SQL),
    "geo_mode_count_text_report": (geo.geo_mode_count_text_report, geo.GEO_MODE_COUNT_TEXT_REPORT_SQL),
    "distinct_provinces": (geo.distinct_provinces, geo.DISTINCT_PROVINCES_SQL),
    "city_rank_in_province": (geo.city_rank_in_province, geo.CITY_RANK_IN_PROVINCE_SQL),
    "city_rank_preview": (geo.city_rank_preview, geo.CITY_RANK_PREVIEW_SQL),
    "geo_count_sorted": (geo.geo_count_sorted, geo.GEO_COUNT_SORTED_SQL),
    "top_cities_per_province": (geo.top_cities_per_province, geo.TOP_CITIES_PER_PROVINCE_SQL),
    "province_sorted_export": (geo.province_sorted_export, geo.PROVINCE_SORTED_EXPORT_SQL),
    "log_ingest_quarantine": (ingest.log_ingest_quarantine, ingest.LOG_INGEST_QUARANTINE_SQL),
    "log_parse_audit": (ingest.log_parse_audit, ingest.LOG_PARSE_AUDIT_SQL),
    "late_event_report": (ingest.late_event_report, ingest.LATE_EVENT_REPORT_SQL),
    "app_dict_parse": (dictionary.well_formed_names, dictionary.APP_DICT_PARSE_SQL),
    "app_dict_validate": (dictionary.app_dict_validate, dictionary.APP_DICT_VALIDATE_SQL),
    "app_dict_latest": (dictionary.app_dict_latest, dictionary.APP_DICT_LATEST_SQL),
    "app_dict_conflicts": (dictionary.app_dict_conflicts, dictionary.APP_DICT_CONFLICTS_SQL),
    "app_dict_store_load": (dictionary.app_dict_store_load, dictionary.APP_DICT_STORE_LOAD_SQL),
    "app_dict_store_replay": (dictionary.app_dict_store_replay, dictionary.APP_DICT_STORE_REPLAY_SQL),
    "app_dict_load_changes": (dictionary.app_dict_load_changes, dictionary.APP_DICT_LOAD_CHANGES_SQL),
    "app_name_fill_per_event": (media.app_name_fill_per_event, media.APP_NAME_FILL_PER_EVENT_SQL),
    "app_name_store_lookup": (media.app_name_store_lookup, media.APP_NAME_STORE_LOOKUP_SQL),
    "app_name_replace_placeholder": (media.app_name_replace_placeholder, media.APP_NAME_REPLACE_PLACEHOLDER_SQL),
    "app_name_log_first_export": (media.app_name_log_first_export, media.APP_NAME_LOG_FIRST_EXPORT_SQL),
    "app_name_dict_first_export": (media.app_name_dict_first_export, media.APP_NAME_DICT_FIRST_EXPORT_SQL),
    "media_funnel": (media.media_funnel, media.MEDIA_FUNNEL_SQL),
    "media_funnel_csv_export": (media.media_funnel_csv_export, media.MEDIA_FUNNEL_CSV_EXPORT_SQL),
    "media_requests_text_report": (media.media_requests_text_report, media.MEDIA_REQUESTS_TEXT_REPORT_SQL),
    "media_requests_store_report": (media.media_requests_store_report, media.MEDIA_REQUESTS_STORE_REPORT_SQL),
    "app_dictionary_coverage": (media.app_dictionary_coverage, media.APP_DICTIONARY_COVERAGE_SQL),
    "device_id_resolve": (devices.device_id_resolve, devices.DEVICE_ID_RESOLVE_SQL),
    "slot_tags_per_event": (devices.slot_tags_per_event, devices.SLOT_TAGS_PER_EVENT_SQL),
    "device_slot_type_counts": (devices.device_slot_type_counts, devices.DEVICE_SLOT_TYPE_COUNTS_SQL),
    "device_slot_name_counts": (devices.device_slot_name_counts, devices.DEVICE_SLOT_NAME_COUNTS_SQL),
    "device_tag_profile": (devices.device_tag_profile, devices.DEVICE_TAG_PROFILE_SQL),
    "devices_by_province": (devices.devices_by_province, devices.DEVICES_BY_PROVINCE_SQL),
    "device_daily_activity": (devices.device_daily_activity, devices.DEVICE_DAILY_ACTIVITY_SQL),
    "device_app_reach": (devices.device_app_reach, devices.DEVICE_APP_REACH_SQL),
    "log_duplicate_report": (quality.log_duplicate_report, quality.LOG_DUPLICATE_REPORT_SQL),
    "top_apps_per_province": (quality.top_apps_per_province, quality.TOP_APPS_PER_PROVINCE_SQL),
    "caller_sql_report": (quality.caller_sql_report, quality.APPS_PER_CHANNEL_SQL),
    "raw_fields": (ingest.raw_fields, ingest.RAW_FIELDS_SQL),
    "accepted_lines": (ingest.accepted_lines, ingest.ACCEPTED_LINES_SQL),
    "typed_log_from_text": (ingest.typed_log_from_text, ingest.TYPED_LOG_FROM_TEXT_SQL),
    "daily_log_load": (ingest.daily_log_load, ingest.DAILY_LOG_LOAD_SQL),
    "log_to_parquet": (ingest.log_to_parquet, ingest.TYPED_LOG_FROM_TEXT_NO_ID_SQL),
    "geo_count_overwrite": (geo.geo_count_overwrite, geo.GEO_COUNT_SQL),
    "identified_app_events": (media.identified_app_events, media.IDENTIFIED_APP_EVENTS_SQL),
    "request_flags": (funnels.request_flags, funnels.REQUEST_FLAGS_SQL),
    "bid_flags": (funnels.bid_flags, funnels.BID_FLAGS_SQL),
    "delivery_flags": (funnels.delivery_flags, funnels.DELIVERY_FLAGS_SQL),
    "billed_flags": (funnels.billed_flags, funnels.BILLED_FLAGS_SQL),
    "spend_cost": (funnels.spend_cost, funnels.SPEND_COST_SQL),
    "app_name_log_first": (media.app_name_log_first, media.APP_NAME_LOG_FIRST_EXPORT_SQL),
    "app_name_dict_first": (media.app_name_dict_first, media.APP_NAME_DICT_FIRST_EXPORT_SQL),
    "session_conversion": (funnels.session_conversion, funnels.SESSION_CONVERSION_SQL),
    "bid_pricing_by_slot": (funnels.bid_pricing_by_slot, funnels.BID_PRICING_BY_SLOT_SQL),
    "winning_price_curves": (planning.winning_price_curves, planning.WINNING_PRICE_CURVES_SQL),
    "app_name_drift": (media.app_name_drift, media.APP_NAME_DRIFT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    run, sql = CASES[name]
    df = run(spark, tables_dir)
    rel = duck(tables_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(df.collect()) == bag(rel.fetchall())
