"""Command-line jobs: ``python -m bidscope <job> [arguments]``.

Each job reads its inputs from the given paths and writes its sink; jobs that
produce a small report print it instead.  Spark settings (master, memory,
``spark.checkpoint.dir``, ``spark.bidscope.jdbc.*``) come from the usual Spark
configuration, e.g. ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bidscope.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="bidscope", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *args: str) -> argparse.ArgumentParser:
        sp = sub.add_parser(name, help=help_text)
        for a in args:
            sp.add_argument(a)
        return sp

    ingest = job("ingest", "raw log files to typed Parquet", "src", "dst")
    ingest.add_argument("--longitude-name", default="longitude", help="name of field 22 (older files use 'long')")
    ingest.add_argument("--by-day", action="store_true", help="write the log in day=yyyy-MM-dd folders")
    job("geo-count-json", "events per province and city as partitioned JSON", "log", "out")
    job("geo-count-jdbc", "events per province and city into a database table", "log", "table")
    job("geo-count-text", "raw lines per province and city as tab-separated text", "src", "out")
    job("city-rank-preview", "print the first 50 rows of the city numbering", "log")
    job("province-export", "one folder per province, cities by count", "src", "out")
    job("geo-funnel-jdbc", "the funnel per province and city into a database table", "log", "table")
    job("geo-mode-count-text", "raw lines per province, city and mode text, largest first", "src", "out")
    job("geo-funnel-vector", "print the funnel under the older per-event rules", "log")
    with_dict = [job("media-requests-text", "requests per app name, dictionary fill, as text", "src", "dictionary", "out")]
    job("media-requests-store-text", "requests per app name, store fill, as text", "src", "store_root", "out")
    with_dict += [
        job("app-name-log-first-csv", "event app names, logged name first, one CSV", "src", "dictionary", "out"),
        job("media-funnel-csv", "the per-app funnel with repaired names, one CSV", "src", "dictionary", "out"),
        job("app-name-dict-first-csv", "event app names, dictionary name first, one CSV", "src", "dictionary", "out"),
    ]
    load = job("dictionary-load", "load a dictionary batch into the app-name store", "dictionary", "store_root")
    load.add_argument("--batch", type=int, default=None, help="number of this load; the next free one if not given")
    ask = job("sql", "answer SQL over the views log and apn (app dictionary), as Parquet", "log", "dictionary", "sql", "out")
    with_dict += [load, ask]
    load.add_argument("--base", default=None, help="store to start from when the root is empty")
    for sp in with_dict:
        if sp.prog.endswith("-csv"):
            sp.add_argument("--files", type=int, default=1, help="number of files to write in parallel")
        sp.add_argument("--on-malformed", choices=("fail", "drop"), default="fail",
                        help="a dictionary line without a colon fails the job, or is dropped")
    job("device-tags", "print per-device slot tag profiles", "src")
    job("late-events", "print lines arriving after their event day, per arrival date", "src")
    fr = job("funnel", "the eleven funnel metrics grouped by any log columns, as Parquet", "log", "out")
    fr.add_argument("--by", required=True, help="comma-separated grouping columns, e.g. provincename,cityname")
    fr.add_argument("--rules", choices=("sql", "vector"), default="sql")
    job("report", "run a table-folder report (e.g. funnels.isp_funnel) into Parquet", "report", "tables_dir", "out")
    st = job("stream", "keep a report up to date from arriving log files", "report", "landing", "result", "checkpoint")
    st.add_argument("--dictionary", default=None, help="dictionary text files (media-funnel)")
    st.add_argument("--every", default=None, help="keep running with this trigger interval, e.g. '1 minute'")
    st.add_argument("--lateness", default="2 hours", help="how long an hour stays open (hourly-funnel)")
    st.add_argument("--max-files-per-trigger", type=int, default=None)
    st.add_argument("--state-partitions", type=int, default=None, help="partitions of the aggregation state")
    job("compact", "snapshot a streaming report's result folder", "report", "result")
    ing = job("ingest-stream", "keep typing arriving raw files into day folders", "landing", "dst", "checkpoint")
    ing.add_argument("--every", default=None, help="keep running with this trigger interval")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"bidscope-{args.job}").getOrCreate()
    a = vars(args)
    run = {
        "ingest": lambda: jobs.ingest(spark, a["src"], a["dst"], a["longitude_name"], a["by_day"]),
        "geo-count-json": lambda: jobs.geo_count_json(spark, a["log"], a["out"]),
        "geo-count-jdbc": lambda: jobs.geo_count_jdbc(spark, a["log"], a["table"]),
        "geo-count-text": lambda: jobs.geo_count_text(spark, a["src"], a["out"]),
        "city-rank-preview": lambda: jobs.city_rank_preview(spark, a["log"]).show(50, truncate=False),
        "province-export": lambda: jobs.province_export(spark, a["src"], a["out"]),
        "geo-funnel-jdbc": lambda: jobs.geo_funnel_jdbc(spark, a["log"], a["table"]),
        "geo-mode-count-text": lambda: jobs.geo_mode_count_text(spark, a["src"], a["out"]),
        "geo-funnel-vector": lambda: jobs.geo_funnel_vector(spark, a["log"]).show(truncate=False),
        "media-requests-text": lambda: jobs.media_requests_text(
            spark, a["src"], a["dictionary"], a["out"], a["on_malformed"]),
        "media-requests-store-text": lambda: jobs.media_requests_store_text(spark, a["src"], a["store_root"], a["out"]),
        "app-name-log-first-csv": lambda: jobs.app_name_log_first_csv(
            spark, a["src"], a["dictionary"], a["out"], a["on_malformed"], a["files"]),
        "media-funnel-csv": lambda: jobs.media_funnel_csv(
            spark, a["src"], a["dictionary"], a["out"], a["on_malformed"], a["files"]),
        "app-name-dict-first-csv": lambda: jobs.app_name_dict_first_csv(
            spark, a["src"], a["dictionary"], a["out"], a["on_malformed"], a["files"]),
        "dictionary-load": lambda: jobs.dictionary_load(spark, a["dictionary"], a["store_root"], a["batch"], a["base"], a["on_malformed"]),
        "sql": lambda: jobs.sql_report(spark, a["log"], a["dictionary"], a["sql"], a["out"], a["on_malformed"]),
        "device-tags": lambda: jobs.device_tags(spark, a["src"]).show(truncate=False),
        "late-events": lambda: jobs.late_events_from_files(spark, a["src"]).show(truncate=False),
        "funnel": lambda: jobs.funnel_report(spark, a["log"], a["by"].split(","), a["out"], a["rules"]),
        "report": lambda: jobs.table_report(spark, a["report"], a["tables_dir"], a["out"]),
        "stream": lambda: jobs.stream_report(
            spark, a["report"], a["landing"], a["result"], a["checkpoint"], a["dictionary"], a["every"],
            a["lateness"], a["max_files_per_trigger"], a["state_partitions"]),
        "compact": lambda: print(jobs.compact_stream_result(spark, a["report"], a["result"])),
        "ingest-stream": lambda: jobs.ingest_stream(spark, a["landing"], a["dst"], a["checkpoint"], a["every"]),
    }
    outcome = run[args.job]()
    if args.job == "stream" and a["every"]:
        outcome.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
