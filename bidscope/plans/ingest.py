"""Ingest jobs over raw log lines: typed Parquet, quarantine, parse audit, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.parsing import double_or_null, event_day, int_or_null, utc_date
from bidscope.operators import daily_log
from bidscope.operators.media import PLACEHOLDER_NAME
from bidscope.plans.oracle_sql import text_log_sql
from bidscope.schema import LOG_COLUMNS, LOG_WIDTH, numeric_columns
from bidscope.session import fresh_dir
from bidscope.sinks.files import sink_single_csv
from bidscope.sources.app_dict import app_dict_latest, app_dict_parse
from bidscope.sources.log_text import FIELDS, log_width_filter, parse_log_lines, rejected_lines, with_fields
from bidscope.sources.tables import read_dict_lines, read_log, read_log_text

QUARANTINE_KEEP = ("line_id", "src_file")


def ingest_lines(
    lines: DataFrame, log_dst: str, quarantine_dst: str, longitude_name: str = "longitude"
) -> dict[str, int]:
    """Write accepted lines as the typed log and rejected lines to a quarantine table.

    Both outputs must not exist yet.  Returns the counts of lines read,
    accepted and rejected, taken from the written tables.
    """
    parse_log_lines(lines, longitude_name=longitude_name).write.mode("errorifexists").parquet(log_dst)
    keep = [c for c in QUARANTINE_KEEP if c in lines.columns]
    rejected_lines(lines, keep=keep).write.mode("errorifexists").parquet(quarantine_dst)
    spark = lines.sparkSession
    accepted = spark.read.parquet(log_dst).count()
    rejected = spark.read.parquet(quarantine_dst).count()
    return {"read": accepted + rejected, "accepted": accepted, "rejected": rejected}


def log_to_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the raw log lines into Parquet and return the written log."""
    out_dir = out_dir or fresh_dir(spark, "typed_log")
    parse_log_lines(read_log_text(spark, tables_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def log_ingest_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw lines and return the quarantined (rejected) lines with their reasons.

    ``counts`` beside the two tables reports the lines read, accepted and rejected.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest")
    counts = ingest_lines(read_log_text(spark, tables_dir), f"{out_dir}/log", f"{out_dir}/quarantine")
    spark.createDataFrame([counts], "read long, accepted long, rejected long").write.json(f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/quarantine")


def raw_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split at each comma, trailing empty fields kept: ``(line_id, fields)``."""
    return with_fields(read_log_text(spark, tables_dir)).select("line_id", FIELDS)


def accepted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with at least 85 fields, with their field count: ``(line_id, n_fields)``."""
    records = log_width_filter(with_fields(read_log_text(spark, tables_dir)))
    return records.select("line_id", F.size(FIELDS).cast("int").alias("n_fields"))


def typed_log_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log parsed from the raw lines, each row with its ``line_id``."""
    return parse_log_lines(read_log_text(spark, tables_dir), keep=("line_id",))


def typed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested typed log as stored."""
    return read_log(spark, tables_dir)


def parse_audit(lines: DataFrame) -> DataFrame:
    """Per numeric log column, accepted lines whose field is empty or does not parse.

    One pass: a single aggregate computes both counts for all 37 columns, and
    ``stack`` turns the one wide row into one row per column.
    """
    records = log_width_filter(with_fields(lines))
    aggs = []
    stack_args = []
    for i, (pos, name, kind) in enumerate(numeric_columns()):
        text = F.get(F.col(FIELDS), pos)
        parsed = int_or_null(text) if kind == "int" else double_or_null(text)
        aggs.append(F.count_if(text == "").alias(f"e{i}"))
        aggs.append(F.count_if((text != "") & parsed.isNull()).alias(f"u{i}"))
        stack_args.append(f"'{name}', {pos}, e{i}, u{i}")
    wide = records.agg(*aggs)
    n = len(stack_args)
    return wide.selectExpr(
        f"stack({n}, {', '.join(stack_args)}) AS (column_name, position, n_empty, n_unparsed)"
    ).select(
        "column_name",
        F.col("position").cast("int"),
        F.col("n_empty").cast("bigint"),
        F.col("n_unparsed").cast("bigint"),
    )


def log_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and unparsable fields per numeric column among accepted raw lines."""
    return parse_audit(read_log_text(spark, tables_dir))


def late_events(lines: DataFrame) -> DataFrame:
    """Per arrival date: accepted lines, those whose event day is earlier, and undated ones."""
    records = log_width_filter(with_fields(lines))
    day = event_day(F.get(F.col(FIELDS), 11))
    arrival = utc_date(F.col("arrived_at"))
    return (
        records.select(arrival.alias("arrival_date"), day.alias("event_day"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("event_day") < F.col("arrival_date")).alias("late_lines"),
            F.count_if(F.col("event_day").isNull()).alias("undated_lines"),
        )
    )


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines arriving after their event day, per arrival date."""
    return late_events(read_log_text(spark, tables_dir))


DAILY_LOG_COLUMNS = ("line_id", "event_day", "sessionid", "requestmode", "provincename", "cityname", "appid", "app_name", "device_id")


def daily_log_load(
    spark: SparkSession, tables_dir: str, root: str | None = None, out_dir: str | None = None, n_files: int = 1
) -> DataFrame:
    """Load the raw lines into a clean log table by event day, one arrival date after another.

    The table has all log fields.  A report of its main columns is also exported as headerless CSV in
    ``n_files`` files, and returned.
    """
    root, out_dir = root or fresh_dir(spark, "daily_log"), out_dir or fresh_dir(spark, "daily_log_csv")
    lines = read_log_text(spark, tables_dir)
    names = app_dict_latest(app_dict_parse(read_dict_lines(spark, tables_dir), "drop")).checkpoint()
    for day in daily_log.arrival_dates(lines):
        daily_log.load_arrivals(spark, root, lines, day, names)
    report = daily_log.read_daily_log(spark, root).select(*DAILY_LOG_COLUMNS)
    sink_single_csv(report, out_dir, n_files)
    return report


# DuckDB restatements over the raw line table.
LOG_INGEST_QUARANTINE_SQL = f"""
SELECT line_id, src_file, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank' ELSE 'short' END AS reason
FROM bid_log_text WHERE len(string_split(line, ',')) < {LOG_WIDTH}
"""
LATE_EVENT_REPORT_SQL = f"""
WITH acc AS (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
         string_split(line, ',')[12] AS rd
  FROM bid_log_text WHERE len(string_split(line, ',')) >= {LOG_WIDTH}),
d AS (
  SELECT arrival_date,
         CAST(CASE WHEN regexp_full_match(rd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN try_strptime(rd, '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_day
  FROM acc)
SELECT arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE event_day < arrival_date) AS late_lines,
       count(*) FILTER (WHERE event_day IS NULL) AS undated_lines
FROM d GROUP BY arrival_date
"""


def _audit_sql() -> str:
    int_re = "[+-]?[0-9]+"
    dbl_re = (
        "[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\\x00-\\x20]*"
    )
    parts = []
    for pos, name, kind in numeric_columns():
        f = f"f[{pos + 1}]"
        if kind == "int":
            ok = f"(regexp_full_match({f}, '{int_re}') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
        else:
            ok = f"regexp_full_match({f}, '{dbl_re}')"
        parts.append(
            f"SELECT '{name}' AS column_name, {pos} AS position, "
            f"count(*) FILTER (WHERE {f} = '') AS n_empty, "
            f"count(*) FILTER (WHERE {f} <> '' AND NOT {ok}) AS n_unparsed FROM acc"
        )
    body = "\nUNION ALL\n".join(parts)
    return (
        f"WITH acc AS (SELECT string_split(line, ',') AS f FROM bid_log_text "
        f"WHERE len(string_split(line, ',')) >= {LOG_WIDTH})\n"
        f"SELECT column_name, CAST(position AS INTEGER) AS position, n_empty, n_unparsed FROM ({body})"
    )


LOG_PARSE_AUDIT_SQL = _audit_sql()

RAW_FIELDS_SQL = "SELECT line_id, string_split(line, ',') AS fields FROM bid_log_text"
ACCEPTED_LINES_SQL = f"""
SELECT line_id, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields FROM bid_log_text
WHERE len(string_split(line, ',')) >= {LOG_WIDTH}
"""
TYPED_LOG_FROM_TEXT_SQL = "SELECT * FROM " + text_log_sql([n for n, _ in LOG_COLUMNS], lead="line_id")
TYPED_LOG_SQL = "SELECT * FROM bid_log"
TYPED_LOG_FROM_TEXT_NO_ID_SQL = "SELECT * FROM " + text_log_sql([n for n, _ in LOG_COLUMNS])

DAILY_LOG_LOAD_SQL = f"""
WITH first AS (SELECT arg_min(line_id, (arrived_at, line_id)) AS line_id FROM bid_log_text GROUP BY line),
names AS (
  SELECT string_split(line, ':')[1] AS d_appid, arg_max(string_split(line, ':')[2], seq) AS d_name
  FROM app_dict_lines WHERE contains(line, ':') GROUP BY 1)
SELECT line_id,
       CAST(CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_day,
       sessionid, requestmode, provincename, cityname, appid,
       CASE WHEN appname IN ('', '{PLACEHOLDER_NAME}') THEN d_name ELSE appname END AS app_name,
       coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(openudid, ''), nullif(androidid, '')) AS device_id
FROM {text_log_sql(["requestdate", "sessionid", "requestmode", "provincename", "cityname", "appid", "appname",
                    "imei", "mac", "idfa", "openudid", "androidid"], lead="line_id")}
JOIN first USING (line_id) LEFT JOIN names ON appid = d_appid
"""
