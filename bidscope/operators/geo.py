"""Geography reports: event counts per province and city, rankings and previews.

Counts are hash aggregates with map-side partial counting, so a province that
holds a third of the log still ships one partial row per task.  Rankings run
on the aggregated pairs, whose number is bounded by the places that exist,
never on raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.ordering import global_positions
from bidscope.schema import position_of
from bidscope.sources.log_text import FIELDS, log_width_filter, with_fields

GEO_KEYS = ("provincename", "cityname")


def geo_count(log: DataFrame) -> DataFrame:
    """Events per province and city; NULL and '' are distinct groups."""
    return log.groupBy(*GEO_KEYS).agg(F.count(F.lit(1)).alias("n"))


def _field(name: str) -> Column:
    return F.get(F.col(FIELDS), position_of(name))


def accepted_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split raw lines and keep records of at least 85 fields, untyped."""
    return log_width_filter(with_fields(lines, line_col))


def geo_count_from_text(lines: DataFrame) -> DataFrame:
    """Accepted raw lines per province (field 24) and city (field 25), verbatim text."""
    return (
        accepted_records(lines)
        .select(_field("provincename").alias("provincename"), _field("cityname").alias("cityname"))
        .groupBy(*GEO_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def geo_mode_count(lines: DataFrame) -> DataFrame:
    """Accepted raw lines per province, city and raw request-mode text (so '1' and '01'
    differ), without the mode in the output, largest count first."""
    return (
        accepted_records(lines)
        .select(
            _field("provincename").alias("provincename"),
            _field("cityname").alias("cityname"),
            _field("requestmode").alias("_mode"),
        )
        .groupBy("provincename", "cityname", "_mode")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("provincename", "cityname", "n")
        .orderBy(F.desc("n"), "provincename", "cityname")
    )


def distinct_provinces(log: DataFrame) -> DataFrame:
    """The provinces present, '' and NULL included."""
    return log.select("provincename").distinct()


def city_rank_in_province(log: DataFrame) -> DataFrame:
    """Number the distinct cities of each province by city name descending (NULL city last)."""
    w = Window.partitionBy("provincename").orderBy(F.col("cityname").desc_nulls_last())
    return (
        log.select(*GEO_KEYS)
        .distinct()
        .select(*GEO_KEYS, F.row_number().over(w).cast("bigint").alias("city_rank"))
    )


def report_preview(df: DataFrame, order_by: list[Column], n: int = 50) -> DataFrame:
    """The first ``n`` rows of a report in an explicit order (a top-n per task, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def city_rank_preview(log: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` numbered cities, by province (NULL first) and rank."""
    ranked = city_rank_in_province(log)
    return report_preview(
        ranked, [F.col("provincename").asc_nulls_first(), F.col("city_rank"), F.col("cityname")], n
    )


def geo_count_sorted(log: DataFrame) -> DataFrame:
    """Province and city pairs by count descending, then names ascending (NULL first),
    with their 1-based position in that order."""
    order = [F.desc("n"), F.col("provincename").asc_nulls_first(), F.col("cityname").asc_nulls_first()]
    return global_positions(geo_count(log), order, "position")


def top_cities_per_province(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest cities of each province (ties by city name, NULL last)."""
    w = Window.partitionBy("provincename").orderBy(F.desc("n"), F.col("cityname").asc_nulls_last())
    return (
        geo_count(log)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("provincename", "rank", "cityname", "n")
    )


def province_city_positions(counts: DataFrame) -> DataFrame:
    """Number each province's cities from 1 by count descending, ties by city name."""
    w = Window.partitionBy("provincename").orderBy(F.desc("n"), F.col("cityname").asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))
