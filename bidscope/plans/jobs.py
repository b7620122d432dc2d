"""Path-to-path batch jobs: read raw log files, a dictionary or the typed log, write a sink.

Each job is one function of explicit paths, so it runs the same from the
command line (``python -m bidscope``), a scheduler or a notebook.  Raw log
inputs may be plain or compressed text (the codec follows the file suffix).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import devices, funnel, geo, media, store
from bidscope.plans.quality import sql_over_views
from bidscope.sinks import files
from bidscope.sinks.jdbc import jdbc_settings, sink_jdbc
from bidscope.sources.app_dict import app_dict_latest, app_dict_scan
from bidscope.sources.log_text import log_text_scan, log_width_filter, parse_log_text
from bidscope.sources.log_text import log_to_parquet as _log_to_parquet
from bidscope.sources.tables import log_parquet_scan

_COUNTS = ("raw_requests", "valid_requests", "ad_requests")


def dictionary_text(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Dictionary text files as ``(seq, batch, appid, appname)`` (see :func:`app_dict_scan`)."""
    return app_dict_scan(spark, path, on_malformed)


def ingest(
    spark: SparkSession, src: str, dst: str, longitude_name: str = "longitude", partition_by_day: bool = False
) -> None:
    """Raw log files to typed Parquet, optionally in event-day folders; fails if ``dst`` exists."""
    _log_to_parquet(spark, src, dst, longitude_name, partition_by_day)


def geo_count_json(spark: SparkSession, log_path: str, out: str) -> None:
    """Events per province and city as JSON partitioned by province and city (rerun replaces)."""
    files.sink_partitioned_json(geo.geo_count(log_parquet_scan(spark, log_path)), out, ["provincename", "cityname"])


def geo_count_jdbc(spark: SparkSession, log_path: str, table: str = "geo_count") -> None:
    """Events per province and city, replacing a database table (connection from configuration)."""
    settings = jdbc_settings(spark)
    if settings is None:
        raise RuntimeError("set spark.bidscope.jdbc.url (and user, password, driver) to export to a database")
    sink_jdbc(geo.geo_count(log_parquet_scan(spark, log_path)), settings.url, table, settings.properties)


def geo_funnel_jdbc(spark: SparkSession, log_path: str, table: str = "geo_funnel") -> None:
    """The eleven-metric funnel per province and city, replacing a database table."""
    settings = jdbc_settings(spark)
    if settings is None:
        raise RuntimeError("set spark.bidscope.jdbc.url (and user, password, driver) to export to a database")
    sink_jdbc(funnel.geo_funnel(log_parquet_scan(spark, log_path)), settings.url, table, settings.properties)


def _raw_lines(spark: SparkSession, src: str) -> DataFrame:
    return spark.read.text(src).withColumnRenamed("value", "line")


def geo_count_text(spark: SparkSession, src: str, out: str) -> None:
    """Raw lines per province and city as ``province<TAB>city<TAB>n`` text."""
    counts = geo.geo_count_from_text(_raw_lines(spark, src))
    files.sink_text(counts.select(files.tab_line(F.col("provincename"), F.col("cityname"), F.col("n"))), out)


def geo_mode_count_text(spark: SparkSession, src: str, out: str) -> None:
    """Raw lines per province, city and raw mode text as ``((province,city),n)``, largest first."""
    counts = geo.geo_mode_count(_raw_lines(spark, src))
    files.sink_text(counts.select(files.nested_pair_line(F.col("provincename"), F.col("cityname"), F.col("n"))),
                    out)


def province_export(spark: SparkSession, src: str, out: str) -> None:
    """One folder per province with ``(province,(city,n))`` lines, largest count first."""
    ranked = geo.province_city_positions(geo.geo_count_from_text(_raw_lines(spark, src)))
    files.sink_province_files(ranked, out)


def city_rank_preview(spark: SparkSession, log_path: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the per-province city numbering."""
    return geo.city_rank_preview(log_parquet_scan(spark, log_path), n)


def geo_funnel_vector(spark: SparkSession, log_path: str) -> DataFrame:
    """The province and city funnel under the older per-event helper rules."""
    return funnel.geo_funnel_vector(log_parquet_scan(spark, log_path))


def media_requests_text(
    spark: SparkSession, src: str, dictionary: str, out: str, on_malformed: str = "fail"
) -> None:
    """Request counts per app name (dictionary fill) as ``(app,List(r, v, a))`` text."""
    latest = app_dict_latest(dictionary_text(spark, dictionary, on_malformed))
    report = media.media_requests(parse_log_text(spark, src), latest)
    files.sink_text(report.select(files.app_list_line(F.col("app_name"), *[F.col(c) for c in _COUNTS])), out)


def media_requests_store_text(spark: SparkSession, src: str, store_root: str, out: str) -> None:
    """Request counts per app name (store fill) as ``app<TAB>r,v,a`` text, from the newest store version."""
    _, current = store.current_store(spark, store_root, spark.createDataFrame([], "appid string, appname string"))
    report = media.media_requests_store(parse_log_text(spark, src), current)
    files.sink_text(report.select(files.app_tab_line(F.col("app_name"), *[F.col(c) for c in _COUNTS])), out)


def app_name_log_first_csv(
    spark: SparkSession, src: str, dictionary: str, out: str, on_malformed: str = "fail", n_files: int = 1
) -> None:
    """Every event's app name, logged name first, as headerless CSV, one file unless more are asked for."""
    named = media.app_name_log_first(parse_log_text(spark, src), dictionary_text(spark, dictionary, on_malformed))
    files.sink_single_csv(named, out, files=n_files)


def media_funnel_csv(
    spark: SparkSession, src: str, dictionary: str, out: str, on_malformed: str = "fail", n_files: int = 1
) -> None:
    """The per-app funnel with repaired names as headerless CSV, one file unless more are asked for."""
    report = media.media_funnel(parse_log_text(spark, src), dictionary_text(spark, dictionary, on_malformed))
    files.sink_single_csv(report, out, files=n_files)


def app_name_dict_first_csv(
    spark: SparkSession, src: str, dictionary: str, out: str, on_malformed: str = "fail", n_files: int = 1
) -> None:
    """Every event's app name, dictionary name first, as headerless CSV, one file unless more are asked for."""
    named = media.app_name_dict_first(parse_log_text(spark, src), dictionary_text(spark, dictionary, on_malformed))
    files.sink_single_csv(named, out, files=n_files)


def dictionary_load(
    spark: SparkSession, dictionary: str, store_root: str, batch: int | None = None, base: str | None = None,
    on_malformed: str = "fail"
) -> DataFrame:
    """Load dictionary text files as one batch into the versioned app-name store.

    Without ``batch`` the load takes the next free number.

    ``base`` is the store to start from when the root holds no version yet
    (an empty store when not given).
    """
    start = spark.read.parquet(base) if base else spark.createDataFrame([], "appid string, appname string")
    return store.load_batch(spark, store_root, start, batch, dictionary_text(spark, dictionary, on_malformed))


def sql_report(spark: SparkSession, log_path: str, dictionary: str, sql: str, out: str, on_malformed: str = "fail") -> None:
    """The caller's SQL over ``log`` and ``apn``, written as Parquet."""
    apps = dictionary_text(spark, dictionary, on_malformed).select("appid", "appname")
    sql_over_views(log_parquet_scan(spark, log_path), apps, sql).write.mode("errorifexists").parquet(out)


def device_tags(spark: SparkSession, src: str) -> DataFrame:
    """Per-device slot type and slot name tag counts from raw log files."""
    return devices.device_tag_profile(parse_log_text(spark, src))




def funnel_report(spark: SparkSession, log_path: str, keys: list[str], out: str, rules: str = "sql") -> None:
    """The eleven funnel metrics of a typed log grouped by any columns, written as Parquet."""
    funnel.funnel(log_parquet_scan(spark, log_path), keys, rules).write.mode("overwrite").parquet(out)


def table_report(spark: SparkSession, report: str, tables_dir: str, out: str) -> None:
    """Run a report of :mod:`bidscope.plans` (``module.function``) over a table folder into Parquet."""
    import importlib

    module_name, _, function_name = report.rpartition(".")
    if not module_name or module_name.startswith(".") or function_name.startswith("_"):
        raise ValueError(f"report must be given as module.function, got {report!r}")
    module = importlib.import_module(f"bidscope.plans.{module_name}")
    build = getattr(module, function_name, None)
    if not callable(build):
        raise ValueError(f"no report {report!r} in bidscope.plans")
    build(spark, tables_dir).write.mode("overwrite").parquet(out)


def late_events_from_files(spark: SparkSession, src: str) -> DataFrame:
    """Per arrival date (the file's modification time): accepted lines, late and undated ones."""
    from bidscope.plans.ingest import late_events

    lines = spark.read.text(src).select(
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at")
    )
    return late_events(lines)


# Streaming reports by name: (builder of the report from a line stream, result keys, output mode).
STREAM_KEYS = {
    "geo-funnel": (["provincename", "cityname"], "update"),
    "media-funnel": (["appid", "app_name"], "update"),
    "device-tags": (["device_id", "tag"], "update"),
    "hourly-funnel": (None, "append"),
}


def stream_report(
    spark: SparkSession, report: str, landing: str, result: str, checkpoint: str,
    dictionary: str | None = None, every: str | None = None, lateness: str = "2 hours",
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
):
    """Run a streaming report over log files arriving under ``landing``.

    ``report`` is one of ``geo-funnel``, ``media-funnel`` (needs ``dictionary``
    text files), ``device-tags`` or ``hourly-funnel`` (closes each hour after
    ``lateness``).  Runs once over what has arrived unless ``every`` is given.
    """
    from bidscope.streaming import log_stream

    if report not in STREAM_KEYS:
        raise ValueError(f"unknown streaming report {report!r}; choose from {sorted(STREAM_KEYS)}")
    lines = log_stream.line_stream(spark, landing, max_files_per_trigger)
    if report == "geo-funnel":
        built = log_stream.geo_funnel_stream(lines)
    elif report == "media-funnel":
        if not dictionary:
            raise ValueError("the media funnel needs the dictionary text files")
        built = log_stream.media_funnel_stream(lines, app_dict_latest(dictionary_text(spark, dictionary, "drop")))
    elif report == "device-tags":
        built = log_stream.device_tag_stream(lines)
    else:
        built = log_stream.hourly_funnel_watermark_stream(lines, lateness)
    _, mode = STREAM_KEYS[report]
    return log_stream.run_stream(built, result, checkpoint, mode, every, state_partitions)


def compact_stream_result(spark: SparkSession, report: str, result: str) -> str:
    """Snapshot a streaming report's result folder so reads start from the snapshot."""
    from bidscope.streaming import log_stream

    keys, _ = STREAM_KEYS[report]
    return log_stream.compact_result(spark, result, keys)


def ingest_stream(spark: SparkSession, landing: str, dst: str, checkpoint: str, every: str | None = None) -> None:
    """Keep ingesting arriving raw log files into day folders, each file exactly once."""
    from bidscope.streaming import log_stream

    query = log_stream.ingest_stream(spark, landing, dst, checkpoint, every)
    if every:
        query.awaitTermination()
