"""Geography reports and exports over a table folder.

Export jobs write their files into ``out_dir`` (by default a fresh folder under
the session's shared folder) and return the exported report: read back from
the files where the format keeps every value intact, otherwise the
checkpointed rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import geo as ops
from bidscope.operators.funnel import geo_funnel as geo_funnel_op
from bidscope.session import fresh_dir
from bidscope.sinks import files
from bidscope.sinks.jdbc import jdbc_settings, sink_jdbc
from bidscope.sources.tables import read_log, read_log_text


def geo_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per province and city."""
    return ops.geo_count(read_log(spark, tables_dir))


def distinct_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provinces present in the log."""
    return ops.distinct_provinces(read_log(spark, tables_dir))


def city_rank_in_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities numbered within each province by name, descending."""
    return ops.city_rank_in_province(read_log(spark, tables_dir))


def city_rank_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 rows of the city numbering."""
    return ops.city_rank_preview(read_log(spark, tables_dir), 50)


def geo_count_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city pairs with their position by count."""
    return ops.geo_count_sorted(read_log(spark, tables_dir))


def top_cities_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest cities of each province."""
    return ops.top_cities_per_province(read_log(spark, tables_dir), 5)


def geo_mode_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per province, city and raw mode text, largest first."""
    return ops.geo_mode_count(read_log_text(spark, tables_dir))


def geo_count_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per province and city as JSON under provincename=/cityname= folders.

    A rerun into the same folder replaces all earlier partitions.  The report
    is checkpointed once, so writing and returning it does not count twice;
    it is returned as computed because the folder names cannot tell '' from
    NULL.
    """
    out_dir = out_dir or fresh_dir(spark, "geo_count_json")
    report = ops.geo_count(read_log(spark, tables_dir)).checkpoint(eager=True)
    files.sink_partitioned_json(report, out_dir, ["provincename", "cityname"])
    return report


def geo_count_overwrite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the counts twice to one folder; the rerun replaces the first output entirely."""
    out_dir = out_dir or fresh_dir(spark, "geo_count_parquet")
    report = ops.geo_count(read_log(spark, tables_dir))
    files.sink_overwrite(report.where(F.col("n") > 1), out_dir)
    files.sink_overwrite(report, out_dir)
    return spark.read.parquet(out_dir)


def geo_count_jdbc_export(spark: SparkSession, tables_dir: str, table: str = "geo_count") -> DataFrame:
    """Counts per province and city, replacing a database table when a connection is configured."""
    report = ops.geo_count(read_log(spark, tables_dir))
    settings = jdbc_settings(spark)
    if settings is not None:
        report = report.checkpoint(eager=True)
        sink_jdbc(report, settings.url, table, settings.properties)
    return report


def geo_funnel_jdbc_export(spark: SparkSession, tables_dir: str, table: str = "geo_funnel") -> DataFrame:
    """The eleven-metric funnel per province and city, replacing a database table when configured."""
    report = geo_funnel_op(read_log(spark, tables_dir))
    settings = jdbc_settings(spark)
    if settings is not None:
        report = report.checkpoint(eager=True)
        sink_jdbc(report, settings.url, table, settings.properties)
    return report


def geo_count_text_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines per province and city, written as ``province<TAB>city<TAB>n`` lines."""
    out_dir = out_dir or fresh_dir(spark, "geo_count_text")
    counts = ops.geo_count_from_text(read_log_text(spark, tables_dir)).checkpoint()
    files.sink_text(counts.select(files.tab_line(F.col("provincename"), F.col("cityname"), F.col("n"))), out_dir)
    return counts


def geo_mode_count_text_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines per province, city and raw mode text, written as ``((province,city),n)``
    lines, largest first across the part files in name order."""
    out_dir = out_dir or fresh_dir(spark, "geo_mode_count_text")
    counts = ops.geo_mode_count(read_log_text(spark, tables_dir)).checkpoint()
    files.sink_text(counts.select(files.nested_pair_line(F.col("provincename"), F.col("cityname"), F.col("n"))),
                    out_dir)
    return counts.select("provincename", "cityname", "n")


def province_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province, its cities by raw line count with their positions."""
    counts = ops.geo_count_from_text(read_log_text(spark, tables_dir))
    return ops.province_city_positions(counts)


def province_sorted_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One folder per province whose lines ``(province,(city,n))`` run by count descending;
    returns the positions as written."""
    out_dir = out_dir or fresh_dir(spark, "province_sorted")
    positions = province_sorted(spark, tables_dir).checkpoint()
    files.sink_province_files(positions, out_dir)
    return positions


# DuckDB restatements over the same tables.
GEO_COUNT_SQL = "SELECT provincename, cityname, count(*) AS n FROM bid_log GROUP BY ALL"
GEO_COUNT_JSON_EXPORT_SQL = GEO_COUNT_SQL
GEO_COUNT_JDBC_EXPORT_SQL = GEO_COUNT_SQL
DISTINCT_PROVINCES_SQL = "SELECT DISTINCT provincename FROM bid_log"
CITY_RANK_IN_PROVINCE_SQL = """
SELECT provincename, cityname,
       row_number() OVER (PARTITION BY provincename ORDER BY cityname DESC NULLS LAST)::BIGINT AS city_rank
FROM (SELECT DISTINCT provincename, cityname FROM bid_log)
"""
CITY_RANK_PREVIEW_SQL = f"""
SELECT * FROM ({CITY_RANK_IN_PROVINCE_SQL})
ORDER BY provincename ASC NULLS FIRST, city_rank LIMIT 50
"""
GEO_COUNT_SORTED_SQL = """
SELECT provincename, cityname, n,
       row_number() OVER (ORDER BY n DESC, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST)::BIGINT AS position
FROM (SELECT provincename, cityname, count(*) AS n FROM bid_log GROUP BY ALL)
"""
TOP_CITIES_PER_PROVINCE_SQL = """
SELECT provincename, rank, cityname, n FROM (
  SELECT provincename, cityname, n,
         row_number() OVER (PARTITION BY provincename ORDER BY n DESC, cityname ASC NULLS LAST)::INTEGER AS rank
  FROM (SELECT provincename, cityname, count(*) AS n FROM bid_log GROUP BY ALL))
WHERE rank <= 5
"""
_TEXT_GEO_SQL = """(SELECT f[25] AS provincename, f[26] AS cityname, f[9] AS mode
   FROM (SELECT string_split(line, ',') AS f FROM bid_log_text) WHERE len(f) >= 85)"""
GEO_COUNT_TEXT_REPORT_SQL = f"SELECT provincename, cityname, count(*) AS n FROM {_TEXT_GEO_SQL} GROUP BY ALL"
GEO_MODE_COUNT_TEXT_REPORT_SQL = f"""
SELECT provincename, cityname, count(*) AS n FROM {_TEXT_GEO_SQL} GROUP BY provincename, cityname, mode
"""
PROVINCE_SORTED_EXPORT_SQL = f"""
SELECT provincename, cityname, n,
       row_number() OVER (PARTITION BY provincename ORDER BY n DESC, cityname)::INTEGER AS position
FROM ({GEO_COUNT_TEXT_REPORT_SQL})
"""
