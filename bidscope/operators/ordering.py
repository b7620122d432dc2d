"""Ordered numbering without funnelling rows through one task.

A window with no partition key would sort every row in a single task.  Instead
:func:`global_positions` range-partitions and sorts in parallel, counts rows per
partition, turns the counts into offsets (one row per partition, a bounded
table that is broadcast), and numbers each row as offset + its index within
its partition.  The sorted, tagged rows are checkpointed to the shared folder
first, so both uses see the same partitioning and a lost executor does not
force a different re-sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_MID = "__mid"


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based consecutive positions in the given total order."""
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MID))
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = (partition index << 33) + index within the partition.
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .select(*df.columns, (F.col("__offset") + local + 1).alias(name))
    )
