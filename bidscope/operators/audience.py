"""How far the audiences of apps overlap.

Pairs of apps meet on the devices that use both.  Devices with the same set of apps
count as one with a weight, which leaves few sets however many devices there are.  Sets of
few apps give all their pairs, and with them each app's tenth-best overlap so far.  A pair
in a larger set is only looked at if the sizes of both audiences allow an overlap as
good as that, so a shared device with thousands of apps does not pair them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.devices import identity_nodes
from bidscope.operators.devices import identity_groups

SMALL_SET = 32
BLOCK_APPS = 1000


def app_sets(log: DataFrame) -> DataFrame:
    """``(apps, devices)``: each distinct set of apps that some identity group uses, and how many groups do.

    A set is held in one row; it is no longer than the list of all apps.
    """
    used = log.where("appid != ''").select(F.array_min(identity_nodes()).alias("node"), "appid").where("node is not null").distinct().checkpoint()
    per_device = used.join(identity_groups(log), "node").groupBy("component").agg(F.array_sort(F.collect_set("appid")).alias("apps"))
    return per_device.groupBy("apps").agg(F.count("*").alias("devices"))


def _ranked(pairs: DataFrame, top: int) -> DataFrame:
    """The ``top`` partners of each app by overlap, ties by the partner's id.  ``pairs`` has each pair once, with both sizes."""
    both = pairs.unionByName(pairs.select(
        F.col("other").alias("appid"), F.col("appid").alias("other"), F.col("other_size").alias("size"), F.col("size").alias("other_size"), "shared"))
    overlap = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    best = Window.partitionBy("appid").orderBy(F.desc("overlap"), "other")
    return both.withColumn("overlap", overlap).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def pairs_in_blocks(members: DataFrame, block: int = BLOCK_APPS) -> DataFrame:
    """``(appid, other, devices)``: the pairs of apps in each set whose sizes allow an overlap as good as ``least`` of either.

    ``members`` has set, devices, appid, size and least, and is stored.  A set's apps are cut into blocks by
    size.  Two blocks meet under a key of their own, so a set of very many apps is spread over many tasks.
    """
    by_size = Window.partitionBy("set").orderBy("size", "appid")
    members = members.withColumn("block", F.floor((F.row_number().over(by_size) - 1) / block)).checkpoint()
    blocks = members.groupBy("set", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.min("least").alias("least")).checkpoint()
    larger = blocks.select("set", F.col("block").alias("other_block"), "low", F.col("least").alias("other_least"))
    meeting = (
        blocks.drop("low").join(larger, "set")
        .where((F.col("block") <= F.col("other_block")) & (F.col("high") / F.col("low") >= F.least("least", "other_least")))
        .select("set", "block", "other_block")
        .checkpoint()
    )
    one = members.join(meeting, ["set", "block"])
    two = members.select(
        "set", F.col("block").alias("other_block"), F.col("appid").alias("other"), F.col("size").alias("other_size"), F.col("least").alias("other_least")
    ).join(meeting, ["set", "other_block"])
    possible = F.least("size", "other_size") / F.greatest("size", "other_size") >= F.least("least", "other_least")
    once = (F.col("block") < F.col("other_block")) | (F.col("appid") < F.col("other"))
    return one.join(two, ["set", "block", "other_block"]).where(once & possible).select(
        F.least("appid", "other").alias("appid"), F.greatest("appid", "other").alias("other"), "devices"
    )


def similar_apps(log: DataFrame, top: int = 10, small: int = SMALL_SET, block: int = BLOCK_APPS) -> DataFrame:
    """For each app the ``top`` other apps whose audience overlaps most with its own.

    An audience is the set of identity groups with an event for the app.  ``overlap`` is the number of
    shared groups divided by the number of groups in either audience.  Apps that share none have no row.
    """
    sets = app_sets(log).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    members = sets.select("set", "devices", F.size("apps").alias("n"), F.explode("apps").alias("appid")).checkpoint()
    sizes = members.groupBy("appid").agg(F.sum("devices").alias("size")).checkpoint()
    other_sizes = sizes.select(F.col("appid").alias("other"), F.col("size").alias("other_size"))

    later = F.explode(F.expr("slice(apps, place + 2, size(apps))"))
    few = (
        sets.where(F.size("apps") <= small)
        .select("apps", "devices", F.posexplode("apps").alias("place", "appid"))
        .select("appid", later.alias("other"), "devices")
        .groupBy("appid", "other").agg(F.sum("devices").alias("shared"))
        .checkpoint()
    )
    # What an app's partners reach already; further ones have to be as good.
    reached = _ranked(few.join(sizes, "appid").join(other_sizes, "other"), top).where(F.col("rank") == top).select("appid", F.col("overlap").alias("least"))
    bounded = (
        members.where(F.col("n") > small).join(sizes, "appid").join(reached, "appid", "left")
        .select("set", "devices", "appid", "size", F.coalesce("least", F.lit(0.0)).alias("least"))
        .checkpoint()
    )
    many = pairs_in_blocks(bounded, block).groupBy("appid", "other").agg(F.sum("devices").alias("shared"))
    shared = (
        few.unionByName(many)
        .groupBy("appid", "other").agg(F.sum("shared").alias("shared"))
    )
    return _ranked(shared.join(sizes, "appid").join(other_sizes, "other"), top).select(
        "appid", "rank", F.col("other").alias("similar_appid"), F.col("shared").alias("shared_devices"), "overlap"
    )
