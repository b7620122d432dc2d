"""Joins against dimension tables whose size is checked before broadcasting.

A dimension (the app dictionary, the name store) is broadcast to every task
only after two checks: the optimizer's size estimate of the dimension's plan
(no job; for filtered or aggregated inputs it is an overestimate, so the check
errs on the safe side; columns of fixed width need none) and an exact row count bounded by ``max_rows + 1``.
Within both bounds the join is a broadcast hash join, so a hot key on the fact
side (one app with a tenth of all events) never meets a single reducer.
Beyond them the dimension is stored first and then joined by a shuffle: adaptive
execution splits a hot key's partition only if no aggregate on the join key
stands right below the join.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast bounds; dictionary-sized tables stay far below both.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# A broadcast of a row passes through the driver, where it takes some 250 bytes for a moment.
MAX_SELECTION_ROWS = 250_000
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, in bytes (planning only, no job).

    Estimates multiply with every join; one too long to be read as a number counts as the largest size.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return size if isinstance(size, int) else int(size.toString())
    except ValueError:
        return sys.maxsize


def fixed_width(df: DataFrame) -> bool:
    """Whether every column is a number, date or flag, so that the row count alone bounds the size."""
    return all(isinstance(f.dataType, T.NumericType | T.BooleanType | T.DatetimeType) for f in df.schema)


def sized_for_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small enough, else unchanged."""
    if not fixed_width(df) and estimated_bytes(df) > max_bytes:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dimension_join(
    fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only within the bounds."""
    small = sized_for_broadcast(dim, max_rows)
    return fact.join(dim.checkpoint() if small is dim else small, on, how)


def selective_join(fact: DataFrame, dim: DataFrame, on: str, how: str = "inner", max_rows: int = MAX_SELECTION_ROWS) -> DataFrame:
    """Join wide rows to a table of numbers that selects (``inner``) or removes (``left_anti``) a part of them.

    Only a small ``dim`` is broadcast.  Of a larger one, whatever its size, a bitmap of the hashed
    keys is, which never exceeds 8 MB.  Rows outside the bitmap match nothing, so
    only the others are shuffled to meet ``dim`` itself.
    """
    small = sized_for_broadcast(dim, max_rows)
    if small is not dim:
        return fact.join(small, on, how)
    dim = dim.checkpoint()
    place = F.pmod(F.xxhash64(on), F.lit(FILTER_BITS))
    bitmaps = (
        dim.select(place.alias("place"))
        .groupBy(F.expr(f"place div {BITMAP_BITS}").alias("_bitmap"))
        .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("_bits"))
        .checkpoint()
    )
    byte = f"conv(hex(substring(_bits, cast(_place % {BITMAP_BITS} div 8 as int) + 1, 1)), 16, 10)"
    hit = F.expr(f"coalesce(getbit(cast({byte} as int), cast(_place % 8 as int)) = 1, false)")
    marked = (
        fact.withColumn("_place", place)
        .withColumn("_bitmap", F.expr(f"_place div {BITMAP_BITS}"))
        .join(F.broadcast(bitmaps), "_bitmap", "left")
    )
    found = marked.where(hit).select(*fact.columns).join(dim, on, how)
    return found if how == "inner" else found.unionByName(marked.where(~hit).select(*fact.columns))
