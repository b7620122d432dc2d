"""File sinks: partitioned JSON, single-file CSV and text report layouts.

Reruns replace earlier output (``mode('overwrite')`` with static partition
overwrite, so stale partitions go too); sinks that must not clobber anything
use ``errorifexists``.  Text layouts are built with ``format_string`` and
``concat`` inside the plan, never with Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How CSV exports spell a missing value.
CSV_NULL = "\\N"


def sink_partitioned_json(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """JSON lines under ``by1=.../by2=.../``; the files hold only the other columns.

    Spark writes both '' and NULL partition values as its default partition.
    """
    (
        df.repartition(*by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .json(path)
    )


def sink_single_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """Headerless CSV in ``files`` part files; fails if ``path`` exists.

    The upstream plan stays parallel: only the final exchange narrows to
    ``files`` writer tasks.  NULL is written as ``\\N`` so that it stays apart
    from an empty string, which is written as "".
    """
    (
        df.repartition(files)
        .write.mode("errorifexists")
        .option("header", "false")
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a headerless CSV written by :func:`sink_single_csv`."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def sink_text(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column DataFrame of report lines as text files."""
    lines.write.mode(mode).text(path)


def sink_province_files(ranked: DataFrame, path: str) -> None:
    """One folder per province whose lines ``(province,(city,n))`` follow ``position``.

    Rows are hash-partitioned by province and sorted within each partition, so
    every province folder is written in order by one writer.  The input holds
    one row per city, so even a province with most of the traffic is small.
    """
    (
        ranked.repartition("provincename")
        .sortWithinPartitions("provincename", "position")
        .select(
            F.col("provincename").alias("province"),
            province_first_line(F.col("provincename"), F.col("cityname"), F.col("n")).alias("value"),
        )
        .write.mode("overwrite")
        .partitionBy("province")
        .text(path)
    )


def sink_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole earlier output at ``path``, stale partitions included."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).save(path)


def as_text(c: Column) -> Column:
    """Text of a value, NULL printed as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def as_double_text(c: Column) -> Column:
    """A count printed as a double (3 -> 3.0, 10000000 -> 1.0E7)."""
    return c.cast("double").cast("string")


def tab_line(*cols: Column) -> Column:
    """``a<TAB>b<TAB>c``."""
    return F.concat_ws("\t", *[as_text(c) for c in cols])


def nested_pair_line(province: Column, city: Column, n: Column) -> Column:
    """``((province,city),n)``."""
    return F.format_string("((%s,%s),%s)", as_text(province), as_text(city), as_text(n))


def province_first_line(province: Column, city: Column, n: Column) -> Column:
    """``(province,(city,n))``."""
    return F.format_string("(%s,(%s,%s))", as_text(province), as_text(city), as_text(n))


def app_list_line(app: Column, *counts: Column) -> Column:
    """``(app,List(r, v, a))`` with the counts as doubles."""
    body = F.concat_ws(", ", *[as_double_text(c) for c in counts])
    return F.format_string("(%s,List(%s))", as_text(app), body)


def app_tab_line(app: Column, *counts: Column) -> Column:
    """``app<TAB>r,v,a`` with the counts as doubles and a NULL app as ``null``."""
    return F.concat(as_text(app), F.lit("\t"), F.concat_ws(",", *[as_double_text(c) for c in counts]))
