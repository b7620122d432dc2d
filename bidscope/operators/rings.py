"""Groups of devices and apps that click far more among themselves than others do.

Paid clicking shows as a few devices that keep clicking in the same few apps.  The
pairs of device and app with unusually many clicks form a graph.  Devices and apps with
too few such partners are taken out, again and again, because each removal leaves
others with fewer.  What remains falls apart into the rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.devices import identity_nodes
from bidscope.operators.devices import connected_components, identity_groups


def click_pairs(log: DataFrame) -> DataFrame:
    """``(device, app, clicks, impressions)``: sessions with a click and with an impression per identity group and app, stored."""
    seen = (
        log.where("requestmode in (2, 3) and iseffective = 1 and appid != ''")
        .select(F.array_min(identity_nodes()).alias("node"), F.concat(F.lit("app:"), "appid").alias("app"), "sessionid", "requestmode")
        .where("node is not null")
        .distinct()
        .groupBy("node", "app")
        .agg(F.count_if(F.col("requestmode") == 3).alias("clicks"), F.count_if(F.col("requestmode") == 2).alias("impressions"))
        .checkpoint()
    )
    return (
        seen.join(identity_groups(log), "node")
        .groupBy(F.col("component").alias("device"), "app")
        .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
        .checkpoint()
    )


def core(pairs: DataFrame, partners: int) -> DataFrame:
    """The largest part of ``pairs`` in which every device and every app has at least ``partners`` partners.

    Each round is stored.  The partners of an app are counted before they are joined back, so
    Spark splits an app with very many devices over several tasks.
    """
    left = pairs.count()
    while True:
        for side in ("device", "app"):
            enough = pairs.groupBy(side).count().where(F.col("count") >= partners).select(side).checkpoint()
            pairs = pairs.join(enough, side, "left_semi")
        pairs = pairs.checkpoint()
        before, left = left, pairs.count()
        if left == before:
            return pairs


def click_rings(log: DataFrame, partners: int = 2, clicks: int = 2, times: float = 3.0) -> DataFrame:
    """One row per device and app of each ring, with its partners, clicks and impressions inside the ring.

    A pair counts if it has at least ``clicks`` clicks, and more than ``times`` as many as its impressions give at
    the log's usual click rate; single clicks would link devices by chance.  ``ring_id`` is the smallest member;
    devices are named by the smallest id of their identity group.
    """
    pairs = click_pairs(log)
    total = pairs.agg(F.sum("clicks"), F.sum("impressions")).first()
    usual = (total[0] or 0) / (total[1] or 1)
    ring_pairs = core(pairs.where((F.col("clicks") >= clicks) & (F.col("clicks") > times * usual * F.col("impressions"))), partners)
    sides = F.array(F.struct(F.col("device").alias("member")), F.struct(F.col("app").alias("member")))
    members = (
        ring_pairs.select(F.explode(sides).alias("side"), "clicks", "impressions")
        .groupBy(F.col("side.member").alias("member"))
        .agg(F.count("*").alias("partners"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
        .checkpoint()
    )
    rings = connected_components(ring_pairs.select(F.col("device").alias("src"), F.col("app").alias("dst")), members.select(F.col("member").alias("node")))
    return rings.join(members, F.col("node") == F.col("member")).select(F.col("component").alias("ring_id"), "member", "partners", "clicks", "impressions")
