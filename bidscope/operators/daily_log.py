"""A clean log table that grows by one arrival date at a time.

Each load adds the lines that arrived on one date, typed, with device id and app
name filled in, in folders by event day, so late lines land in their own day.
Lines that an earlier date delivered already are left out: a load compares digests
with the stored rows of the same event days only.  Loads are versions of the
table (see :mod:`bidscope.sinks.versions`), and readers take the newest one of each date.  Loading a
date again therefore changes nothing, and a missed date can follow later: the
dates after it then lose the lines that it delivered first.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.functions.devices import device_id
from bidscope.functions.parsing import event_day, utc_date
from bidscope.operators.media import app_name_replace_placeholder
from bidscope.schema import LOG_COLUMNS
from bidscope.sinks.versions import Version, add_version, versions
from bidscope.sources.log_text import FIELDS, log_width_filter, parse_log_lines, with_fields

REQUEST_DATE = [name for name, _ in LOG_COLUMNS].index("requestdate")
TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}
TABLE = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()), T.StructField("line_digest", T.BinaryType())]
    + [T.StructField(name, TYPES[kind]) for name, kind in LOG_COLUMNS]
    + [T.StructField("app_name", T.StringType()), T.StructField("device_id", T.StringType()), T.StructField("event_day", T.DateType())]
)


def arrival_dates(lines: DataFrame) -> list[date]:
    """The UTC dates on which lines arrived, ascending."""
    return sorted(r[0] for r in lines.select(utc_date(F.col("arrived_at"))).distinct().collect())


def arrived_on(lines: DataFrame, day: date) -> DataFrame:
    """The lines of one arrival date; the range reaches the scan, so other dates' files are skipped."""
    start, end = (F.timestamp_seconds(F.lit((d - date(1970, 1, 1)).days * 86400)) for d in (day, day + timedelta(days=1)))
    return lines.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def clean_rows(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Typed rows of the lines with at least 85 fields, the earliest of identical lines only.

    ``names`` has one current name per app id.  It replaces an empty or placeholder name; an id without an entry then has none.
    """
    first = lines.groupBy("line").agg(F.min(F.struct("arrived_at", "line_id")).alias("first"))
    once = first.select("line", "first.*", F.unhex(F.md5("line")).alias("line_digest"))
    log = parse_log_lines(once, keep=("line_id", "arrived_at", "line_digest"))
    return (
        app_name_replace_placeholder(log, names)
        .withColumns({"device_id": device_id(), "event_day": event_day(F.col("requestdate"))})
        .select(*TABLE.names)
    )


def _newest(loads: list[Version]) -> dict[date, Version]:
    """The newest load of each arrival date."""
    return {date.fromisoformat(v.note): v for v in loads}


def _read(spark: SparkSession, root: str, loads: list[Version]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], TABLE)
    return spark.read.schema(TABLE).option("basePath", root).parquet(*(v.path for v in loads)).select(*TABLE.names)


def read_daily_log(spark: SparkSession, root: str) -> DataFrame:
    """The clean log table under ``root``, all loaded dates."""
    return _read(spark, root, list(_newest(versions(spark, root)).values()))


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows dealt out by event day; Spark splits a busy day over many tasks and files, and joins days with few late lines."""
    return rows.hint("rebalance", "event_day")


def load_arrivals(spark: SparkSession, root: str, lines: DataFrame, day: date, names: DataFrame) -> None:
    """Add the lines of one arrival date to the table under ``root``, replacing an earlier load of that date.

    ``lines`` has ``line_id``, ``arrived_at`` and ``line``; lines of other dates are ignored.
    """
    arrived = arrived_on(lines, day).select("line_id", "arrived_at", "line")
    days = [r[0] for r in log_width_filter(with_fields(arrived)).select(event_day(F.get(FIELDS, REQUEST_DATE))).distinct().collect()]
    same_days = F.col("event_day").isin([d for d in days if d]) | (F.col("event_day").isNull() if None in days else F.lit(False))

    def build(loads: list[Version]) -> tuple[DataFrame, str]:
        earlier = [v for d, v in _newest(loads).items() if d < day]
        rows = clean_rows(arrived, names)
        if earlier:
            known = _read(spark, root, earlier).where(same_days).select("line_digest")
            rows = rows.join(known, "line_digest", "left_anti").select(*TABLE.names)
        return _by_day(rows), day.isoformat()

    added = add_version(spark, root, build, ["event_day"])
    first = _read(spark, root, [added]).select("line_digest")
    for later in sorted(d for d in _newest(versions(spark, root)) if d > day):
        _drop_redelivered(spark, root, later, first, same_days)


def _drop_redelivered(spark: SparkSession, root: str, day: date, first: DataFrame, same_days) -> None:
    """Take the lines in ``first`` out of a date's load, if it has any."""

    def build(loads: list[Version]) -> tuple[DataFrame, str] | None:
        rows = _read(spark, root, [_newest(loads)[day]])
        if rows.where(same_days).join(first, "line_digest", "left_semi").isEmpty():
            return None
        return _by_day(rows.join(first, "line_digest", "left_anti").select(*TABLE.names)), day.isoformat()

    add_version(spark, root, build, ["event_day"])
