"""Device reports: id resolution, ad-slot tag counts and profiles, reach, identity linking.

Tag counts are per ``(device, tag)`` and add up whatever the row order or
partitioning; both tag families come from one aggregation pass.  The per-device
profile collects at most one entry per distinct tag of a device, a number
bounded by the slot types and names in use, never by the device's traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.devices import (
    device_id,
    device_id_source,
    identity_nodes,
    slot_name_tag,
    slot_type_tag,
)
from bidscope.functions.parsing import event_day, event_time
from bidscope.session import stored


def device_id_resolve(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Each event with a device id, the id and the column it came from; others dropped."""
    return (
        log.select(*keep, device_id().alias("device_id"), device_id_source().alias("id_source"))
        .where(F.col("device_id").isNotNull())
    )


def with_device_id(log: DataFrame) -> DataFrame:
    """Events with a device id, the id added as ``device_id``."""
    return log.withColumn("device_id", device_id()).where(F.col("device_id").isNotNull())


def slot_tags(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Each event with its slot type tag and slot name tag."""
    return log.select(*keep, slot_type_tag().alias("type_tag"), slot_name_tag().alias("name_tag"))


def device_slot_type_counts(log: DataFrame) -> DataFrame:
    """Events per device and slot type tag (a NULL tag is its own value)."""
    return (
        with_device_id(log)
        .select("device_id", slot_type_tag().alias("tag"))
        .groupBy("device_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def device_slot_name_counts(log: DataFrame) -> DataFrame:
    """Events per device and slot name tag (a NULL tag is its own value)."""
    return (
        with_device_id(log)
        .select("device_id", slot_name_tag().alias("tag"))
        .groupBy("device_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def device_tag_counts(log: DataFrame, key: str = "device_id") -> DataFrame:
    """Events per key, tag family and tag.

    Events are counted once per key and slot; both families come from those counts.
    """
    slots = (
        log.select(key, slot_type_tag().alias("type"), slot_name_tag().alias("name"))
        .groupBy(key, "type", "name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.array(*(F.struct(F.lit(family).alias("family"), F.col(family).alias("tag")) for family in ("type", "name")))
    return (
        slots.select(key, F.explode(pairs).alias("p"), "n")
        .groupBy(key, "p.family", "p.tag")
        .agg(F.sum("n").alias("n"))
    )


def device_tag_profile(log: DataFrame) -> DataFrame:
    """One row per device: its type tags and name tags with counts, each sorted by tag."""
    counts = device_tag_counts(with_device_id(log))

    def family(name: str):
        entry = F.when(F.col("family") == name, F.struct(F.col("tag"), F.col("n")))
        return F.array_sort(F.collect_list(entry)).alias(f"{name}_tags")

    return counts.groupBy("device_id").agg(family("type"), family("name"))


def devices_by_province(log: DataFrame) -> DataFrame:
    """Distinct devices and events per province."""
    return (
        with_device_id(log)
        .groupBy("provincename")
        .agg(F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("events"))
    )


def device_daily_activity(log: DataFrame) -> DataFrame:
    """Per device and event day: events, impressions and clicks."""
    return (
        with_device_id(log)
        .withColumn("day", event_day(F.col("requestdate")))
        .groupBy("device_id", "day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("requestmode") == 2).alias("impressions"),
            F.count_if(F.col("requestmode") == 3).alias("clicks"),
        )
    )


def device_app_reach(log: DataFrame) -> DataFrame:
    """Per app id: distinct devices and events."""
    return (
        with_device_id(log)
        .groupBy("appid")
        .agg(F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("events"))
    )


def approx_devices_by_province(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per province (HyperLogLog++, relative error ``rsd``).

    The sketches merge partially before the shuffle, so the state per province
    is a few kilobytes however many devices it has.
    """
    return (
        with_device_id(log)
        .groupBy("provincename")
        .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("est_devices"))
    )


# ---------------------------------------------------------------- identity linking


def identity_links(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link the ids of each event as a star from its smallest id; list every id.

    The distinct (root, id) pairs are computed and checkpointed once, so the
    log is scanned a single time for both the edges and the id list.
    """
    ids = log.select(identity_nodes().alias("ids")).where(F.size("ids") > 0)
    pairs = (
        ids.select(F.array_min("ids").alias("root"), F.explode("ids").alias("node"))
        .distinct()
        .checkpoint(eager=True)
    )
    nodes = pairs.select("node").distinct()
    # Already distinct and oriented larger -> smaller, as the rounds expect.
    edges = pairs.where(F.col("node") != F.col("root")).select(F.col("node").alias("src"), F.col("root").alias("dst"))
    return edges, nodes


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    return (
        both.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    spokes = oriented.join(mins, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def _normalized(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every leaf points to exactly one centre and no centre is itself a leaf.

    Edges are normalised (``src > dst``), so each star's centre is the smallest
    node of its component: the components are then final.
    """
    if edges.groupBy("src").count().where(F.col("count") > 1).limit(1).count():
        return False
    leaves = edges.select(F.col("src").alias("node"))
    centres = edges.select(F.col("dst").alias("node"))
    return centres.join(leaves, "node", "left_semi").limit(1).count() == 0


def connected_components(
    edges: DataFrame, nodes: DataFrame, normalized: bool = False
) -> DataFrame:
    """``(node, component)``: the smallest node of each connected component.

    Alternates large-star and small-star rounds (Kiveris et al., 2014) until the
    edges form a forest of stars, each centred on its component's smallest
    node.  Each round is a few shuffles and is stored in the shared folder, so
    lineage and size estimates stay short and a lost executor costs one round.  The
    smallest neighbours are stored before they are joined back: Spark then splits
    a node with very many edges over several tasks.  Only
    two existence checks per round reach the driver.  Pass ``normalized=True``
    when the edges are already distinct with ``src > dst`` (and stored).
    """
    current = edges if normalized else stored(_normalized(edges))
    while not _is_star_forest(current):
        current = stored(_normalized(_small_star(_large_star(current))))
    return (
        nodes.join(current, nodes["node"] == current["src"], "left")
        .select("node", F.coalesce(F.col("dst"), F.col("node")).alias("component"))
    )


def identity_groups(log: DataFrame) -> DataFrame:
    """``(node, component)``: each usable id as ``kind:value`` and the smallest id of its group, stored."""
    edges, nodes = identity_links(log)
    return connected_components(edges, nodes, normalized=True).checkpoint()


def device_identity_components(log: DataFrame) -> DataFrame:
    """Each usable device id with its identity group (smallest ``kind:value``) and group size."""
    comp = identity_groups(log)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    kind = F.substring_index(F.col("node"), ":", 1)
    return comp.join(sizes, "component").select(
        kind.alias("id_kind"),
        F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("id_value"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def device_tag_profile_unified(log: DataFrame) -> DataFrame:
    """Tag counts per identity group over both tag families; events without a usable id dropped.

    Events are counted per id and slot before they meet their groups.
    """
    comp = identity_groups(log)
    counts = (
        log.select(F.array_min(identity_nodes()).alias("node"), slot_type_tag().alias("type"), slot_name_tag().alias("name"))
        .where(F.col("node").isNotNull())
        .groupBy("node", "type", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    tagged = counts.join(comp, "node").select(F.col("component").alias("component_id"), F.explode(F.array("type", "name")).alias("tag"), "n")
    return tagged.groupBy("component_id", "tag").agg(F.sum("n").alias("n"))


def ad_order_reach_frequency(log: DataFrame) -> DataFrame:
    """Per ad order and frequency: how many devices saw the order's ad in exactly that many sessions.

    A device is an identity group, so impressions under its several ids add up.
    """
    comp = identity_groups(log)
    seen = (
        log.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1) & (F.col("adorderid") != 0))
        .select(F.array_min(identity_nodes()).alias("node"), "adorderid", "sessionid")
        .where("node is not null")
        .distinct()
        .checkpoint()
    )
    per_device = seen.join(comp, "node").groupBy("adorderid", "component").agg(F.count_distinct("sessionid").alias("frequency"))
    return per_device.groupBy("adorderid", "frequency").agg(F.count("*").alias("devices"))


def device_request_peaks(log: DataFrame, seconds: int = 600) -> DataFrame:
    """Per identity group: its ad requests, and the most that fall within ``seconds`` from one of them.

    A session's requests in one group count once, at the earliest time.  Rows
    without a usable id or a valid time are left out.  Requests are counted per second and
    spans are searched within stretches of six times their length, so a very busy
    group is spread over many tasks.  Ties go to the earliest span.
    """
    comp = identity_groups(log)
    requests = (
        log.where(F.col("requestmode") == 1)
        .select(F.array_min(identity_nodes()).alias("node"), "sessionid", F.unix_seconds(event_time(F.col("requestdate"))).alias("at"))
        .where("node is not null and at is not null")
        .groupBy("node", "sessionid")
        .agg(F.min("at").alias("at"))
        .checkpoint()
    )
    per_second = (
        requests.join(comp, "node")
        .groupBy(F.col("component").alias("component_id"), "sessionid")
        .agg(F.min("at").alias("at"))
        .groupBy("component_id", "at")
        .agg(F.count("*").alias("n"))
    )
    # A span that starts in one stretch may end in the next, so each second also joins the stretch before.
    stretch = F.floor(F.col("at") / (6 * seconds))
    earlier = F.floor((F.col("at") - seconds + 1) / (6 * seconds))
    dealt = per_second.withColumn("own", stretch).withColumn("stretch", F.explode(F.array_distinct(F.array(stretch, earlier))))
    span = Window.partitionBy("component_id", "stretch").orderBy("at").rangeBetween(0, seconds - 1)
    return (
        dealt.withColumn("within", F.sum("n").over(span))
        .where("stretch = own")
        .groupBy("component_id")
        .agg(F.sum("n").alias("requests"), F.max(F.struct("within", (-F.col("at")).alias("before"))).alias("peak"))
        .select("component_id", "requests", F.col("peak.within").alias("peak_requests"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_start"))
    )
