"""Column expressions and running totals shared by the text preparation jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The words of a text, unchanged: runs between ASCII white space.  Null for a null text."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def word_count(text: str | Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, also where lambdas use it for every element."""
    return F.element_at(F.transform(F.array(value), then), 1)


def running_total(rows: DataFrame, value: str, group: str, bucket: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same group.

    Rows of a group are ordered by ``bucket``, then by ``order``.  Each bucket
    is summed on its own and starts from the total of the buckets before it, so
    no task has to hold a whole group.  ``rows`` is read twice.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy(group, bucket)
        .agg(F.sum(value).alias("_sum"))
        .select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    )
    return (
        rows.join(bases, [group, bucket])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_base")
    )
