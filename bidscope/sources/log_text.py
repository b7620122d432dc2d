"""Raw log text: split, drop short records, type the 85 positional fields.

Lines are split at every comma with trailing empty fields kept; quotes carry
no meaning, so a quoted title holding a comma shifts the later fields.  A
record needs at least 85 fields; longer ones keep their first 85.  A number
that does not parse becomes 0 and the row stays, so the typed log never holds
NULL.

Everything is one narrow, code-generated stage (scan, filter, project): the
ingest never shuffles, and its parallelism is the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.parsing import event_day, lenient_double, lenient_int
from bidscope.schema import LOG_COLUMNS, LOG_WIDTH

FIELDS = "fields"


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, trailing empty fields included."""
    return F.split(line, ",", -1)


def log_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed (by file suffix, e.g. ``.bz2``) log text as field arrays."""
    return spark.read.text(path).select(split_fields(F.col("value")).alias(FIELDS))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the split ``fields`` array to a DataFrame of raw lines."""
    return lines.withColumn(FIELDS, split_fields(F.col(line_col)))


def log_width_filter(records: DataFrame) -> DataFrame:
    """Keep records with at least 85 fields; drop shorter ones silently."""
    return records.where(F.size(F.col(FIELDS)) >= LOG_WIDTH)


def typed_field(position: int, kind: str) -> Column:
    """Field ``position`` of the split record, parsed as ``kind``."""
    text = F.get(F.col(FIELDS), position)
    if kind == "int":
        return lenient_int(text)
    if kind == "double":
        return lenient_double(text)
    return text


def log_typed_columns(longitude_name: str = "longitude") -> list[Column]:
    """One typed column per log position, named as in the log schema."""
    cols = []
    for i, (name, kind) in enumerate(LOG_COLUMNS):
        out = longitude_name if name == "longitude" else name
        cols.append(typed_field(i, kind).alias(out))
    return cols


def log_typed_projection(
    records: DataFrame, longitude_name: str = "longitude", keep: Sequence[str] = ()
) -> DataFrame:
    """Name and type positions 0-84 and ignore the rest; ``keep`` passes columns through."""
    return records.select(*[F.col(c) for c in keep], *log_typed_columns(longitude_name))


def parse_log_lines(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = (), longitude_name: str = "longitude"
) -> DataFrame:
    """Raw lines to the typed log: split, width filter, typed projection."""
    return log_typed_projection(log_width_filter(with_fields(lines, line_col)), longitude_name, keep)


def parse_log_text(spark: SparkSession, path: str, longitude_name: str = "longitude") -> DataFrame:
    """Raw log files to the typed log."""
    return log_typed_projection(log_width_filter(log_text_scan(spark, path)), longitude_name)


def log_to_parquet(
    spark: SparkSession, src: str, dst: str, longitude_name: str = "longitude", partition_by_day: bool = False
) -> None:
    """The ingest job: raw log files at ``src`` to typed Parquet at ``dst``.

    Fails if ``dst`` exists, so an ingest never silently replaces data.  With
    ``partition_by_day`` the log is written under ``day=yyyy-MM-dd`` folders
    (the UTC date of the request time; unreadable times go to Spark's default
    partition), so reports over a few days read only those folders.
    """
    typed = parse_log_text(spark, src, longitude_name)
    if partition_by_day:
        typed = typed.withColumn("day", event_day(F.col("requestdate")))
    writer = typed.write.mode("errorifexists")
    if partition_by_day:
        writer = writer.partitionBy("day")
    writer.parquet(dst)


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lines the ingest rejects (fewer than 85 fields), with field count and reason.

    ``reason`` is ``blank`` for an empty or white-space line, else ``short``.
    """
    n_fields = F.size(split_fields(F.col(line_col)))
    return lines.where(n_fields < LOG_WIDTH).select(
        *[F.col(c) for c in keep],
        n_fields.cast("int").alias("n_fields"),
        F.when(F.col(line_col).rlike(r"(?U)\A\s*\z"), F.lit("blank")).otherwise(F.lit("short")).alias("reason"),
    )
