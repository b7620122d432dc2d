"""Which impression led to each click.

A click belongs to the last impression of the same ad order on the same device.
Clicks and impressions are put in order within short stretches of time, and a stretch's
last impression is handed on to the later ones.  So a device or ad order with very many
events is spread over many tasks, and no task orders more than one row per stretch of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.devices import identity_nodes
from bidscope.functions.parsing import event_time
from bidscope.operators.devices import identity_groups

DAY_SECONDS = 86_400
GROUP = ("component_id", "adorderid")


def _shown_and_clicked(log: DataFrame) -> DataFrame:
    """Effective impressions and clicks of an ad order, once per identity group, session and second."""
    events = (
        log.where("requestmode in (2, 3) and iseffective = 1 and adorderid != 0")
        .select(
            F.array_min(identity_nodes()).alias("node"), "adorderid", "sessionid",
            (F.col("requestmode") == 3).alias("click"), F.unix_seconds(event_time(F.col("requestdate"))).alias("at"),
        )
        .where("node is not null and at is not null")
        .distinct()
        .checkpoint()
    )
    return events.join(identity_groups(log), "node").select(F.col("component").alias("component_id"), "adorderid", "sessionid", "click", "at").distinct()


def click_attribution(log: DataFrame, within: int = 7 * DAY_SECONDS, stretch: int = 600) -> DataFrame:
    """Each click with the impression it belongs to, if one came at most ``within`` seconds before it.

    An impression in the same second counts as earlier; of several, the one with the greatest session id is taken.
    Clicks without an impression have NULL there.  Events without an ad order, a usable device id or a valid time are left out.
    """
    impression = F.when(~F.col("click"), F.struct("at", "sessionid"))
    events = _shown_and_clicked(log).withColumn("stretch", F.floor(F.col("at") / stretch)).checkpoint()

    so_far = Window.partitionBy(*GROUP, "stretch").orderBy("at", "click", "sessionid").rowsBetween(Window.unboundedPreceding, 0)
    clicks = events.withColumn("near", F.last(impression, ignorenulls=True).over(so_far)).where("click").checkpoint()

    before = Window.partitionBy(*GROUP).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        events.groupBy(*GROUP, "stretch").agg(F.max(impression).alias("latest"))
        .withColumn("far", F.last("latest", ignorenulls=True).over(before))
        .where("far is not null")
        .select(*GROUP, "stretch", "far")
        .checkpoint()
    )
    shown = F.coalesce("near", "far")
    return (
        clicks.join(handed_on, [*GROUP, "stretch"], "left")
        .withColumn("shown", F.when(F.col("at") - shown["at"] <= within, shown))
        .select(
            *GROUP, F.col("sessionid").alias("click_sessionid"), F.timestamp_seconds("at").alias("clicked_at"),
            F.col("shown.sessionid").alias("shown_sessionid"), F.timestamp_seconds("shown.at").alias("shown_at"),
        )
    )
