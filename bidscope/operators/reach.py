"""Devices reached by each advertiser in any range of days, from small stored summaries.

A summary is a distinct-count sketch of the devices that saw an advertiser's ads on one
day.  Sketches of several days merge into one that counts a device once.  Merging the
same sketch again changes nothing, so days can be stored in any order and more than once, and
late events of a stored day are simply stored as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.parsing import event_day
from bidscope.operators.devices import with_device_id
from bidscope.sinks.versions import add_version, versions

# 2^14 registers: a standard error of 0.8 percent in at most 8 KB.
LOG_REGISTERS = 14


def daily_audiences(log: DataFrame) -> DataFrame:
    """``(advertisersid, day, devices)``: a sketch of the devices with an effective impression, per advertiser and event day."""
    seen = with_device_id(log.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1)))
    return (
        seen.select("advertisersid", event_day(F.col("requestdate")).alias("day"), "device_id")
        .where("day is not null")
        .groupBy("advertisersid", "day")
        .agg(F.hll_sketch_agg("device_id", F.lit(LOG_REGISTERS)).alias("devices"))
    )


def store_audiences(spark: SparkSession, root: str, log: DataFrame) -> None:
    """Add the summaries of a log, of whatever days, to those under ``root``."""
    add_version(spark, root, lambda earlier: (daily_audiences(log), "audiences"))


def stored_audiences(spark: SparkSession, root: str) -> DataFrame:
    """All summaries under ``root``."""
    return spark.read.parquet(*(v.path for v in versions(spark, root)))


def advertiser_reach(audiences: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated devices per advertiser in each range ``(first_day, last_day)``, both days included.

    Advertisers without an impression in a range have no row for it.
    """
    days = ranges.select("first_day", "last_day").distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    daily = audiences.groupBy("advertisersid", "day").agg(F.hll_union_agg("devices").alias("devices"))
    return (
        daily.join(days, "day")
        .groupBy("advertisersid", "first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("est_devices"))
    )
