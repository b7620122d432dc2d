"""The typed log from a stream in which files or lines may be delivered again.

State holds a 16-byte digest of each line and is dropped as arrival times move on, so
it is bounded by the lines of the last days, not by the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.sources.log_text import parse_log_lines


def first_deliveries(lines: DataFrame, within: str = "7 days") -> DataFrame:
    """Lines with ``arrived_at`` that no earlier line equals.

    A copy is dropped if it arrives up to ``within`` after the first; one that arrives more
    than twice as late can count as new.  Lines that arrive more than ``within`` out of order are dropped.
    """
    return (
        lines.withColumn("line_digest", F.unhex(F.md5("line")))
        .withWatermark("arrived_at", within)
        .dropDuplicatesWithinWatermark(["line_digest"])
        .drop("line_digest")
    )


def clean_log_stream(lines: DataFrame, within: str = "7 days") -> DataFrame:
    """The typed log of a stream of raw lines, each delivered line once."""
    return parse_log_lines(first_deliveries(lines, within))
