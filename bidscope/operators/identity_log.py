"""Device identity groups that are kept and grow with each day's log.

A day's events are reduced to links between the groups that exist already and new
ids.  Only these links are searched for connected groups, so earlier days are never read
again.  Each load stores all ids with their group's name, and the name before the load:
both the groups and the renamed ones can be read from it at any time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators.devices import connected_components, identity_links
from bidscope.operators.joins import dimension_join
from bidscope.sinks.versions import Version, add_version, versions

GROUPS = "node string, component string, previous string"


def _groups(spark: SparkSession, loads: list[Version]) -> DataFrame:
    return spark.read.schema(GROUPS).parquet(loads[-1].path) if loads else spark.createDataFrame([], GROUPS)


def stored_groups(spark: SparkSession, root: str) -> DataFrame:
    """``(node, component)``: each known id as ``kind:value`` and its group's name, the smallest id in it."""
    return _groups(spark, versions(spark, root)).select("node", "component")


def add_day(spark: SparkSession, root: str, log: DataFrame, day: date) -> None:
    """Add a day's events to the groups under ``root``.  Events that link nothing new leave them unchanged."""
    links, nodes = identity_links(log)

    def build(loads: list[Version]) -> tuple[DataFrame, str] | None:
        known = _groups(spark, loads).select("node", "component")
        named = nodes.join(known, "node", "left").select("node", "component", F.coalesce("component", "node").alias("name")).checkpoint()
        ends = [named.select(F.col("node").alias(end), F.col("name").alias(f"{end}_name")) for end in ("src", "dst")]
        between = links.join(ends[0], "src").join(ends[1], "dst").where("src_name != dst_name")
        joined = connected_components(between.select(F.col("src_name").alias("src"), F.col("dst_name").alias("dst")), named.select(F.col("name").alias("node")).distinct())
        renamed = joined.select(F.col("node").alias("name"), F.col("component").alias("new")).checkpoint()
        added = named.where("component is null").select("node", "name").join(renamed, "name").select("node", F.col("new").alias("component"), F.lit(None).cast("string").alias("previous"))
        moved = renamed.where("name != new").join(named.where("component is not null").select("name").distinct(), "name", "left_semi").checkpoint()
        if moved.isEmpty() and added.isEmpty():
            return None
        kept = dimension_join(known.withColumnRenamed("component", "name"), moved, "name", "left")
        return kept.select("node", F.coalesce("new", "name").alias("component"), F.col("name").alias("previous")).unionByName(added), day.isoformat()

    add_version(spark, root, build)


def renamed_groups(spark: SparkSession, root: str) -> DataFrame:
    """``(arrival_date, old_component_id, new_component_id, moved_ids)``: the groups that each load renamed or merged."""
    found = spark.createDataFrame([], "arrival_date date, old_component_id string, new_component_id string, moved_ids long")
    for load in versions(spark, root):
        moved = _groups(spark, [load]).where("previous != component").groupBy("previous", "component").agg(F.count("*").alias("moved_ids"))
        found = found.union(moved.select(F.lit(date.fromisoformat(load.note)), "previous", "component", "moved_ids"))
    return found
