"""Ad sessions followed on the log stream: was the ad won, shown and clicked within two hours of its opening?

Lines need an arrival time.  A session opens with its first line and takes the
lines of the next two hours.  A later line opens it anew.  State holds only the open
sessions, a few numbers each.  A session is dropped from it when it is reported, which
happens once, as soon as any line arrives more than two hours after the opening.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bidscope.functions.funnel import won_predicate
from bidscope.sources.log_text import parse_log_lines

OPEN_SECONDS = 2 * 3600
# Spark drops rows that are not newer than the watermark; this much room keeps files with equal arrival times.
ROOM_SECONDS = 1
OUTCOMES = ["won", "shown", "clicked"]
OPENINGS = "sessionid string, opened long, won boolean, shown boolean, clicked boolean"
STATE = "sessionid array<string>, opened array<long>, won array<boolean>, shown array<boolean>, clicked array<boolean>"
# Sessions are followed by the bucket, as a call per session costs far more than its lines.  A checkpoint relies on the number.
BUCKETS = 1024


def arrival_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines with their arrival time, from Parquet files (``arrived_at``, ``line``) that land in order of arrival."""
    reader = spark.readStream.schema("arrived_at timestamp, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def follow(arrivals: list[tuple], state: tuple | None, open_for: int) -> tuple[list[tuple], tuple | None]:
    """Take a session's arrivals ``(at, won, shown, clicked)`` in order; returns the openings that are over and the open one."""
    over = []
    for at, *flags in sorted(arrivals):
        if state and at > state[0] + open_for:
            over.append(state)
            state = None
        state = (state[0], *(a or b for a, b in zip(state[1:], flags, strict=True))) if state else (at, *flags)
    return over, state


def _update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    sessions = {session: tuple(opening) for session, *opening in zip(*state.get, strict=True)} if state.exists else {}
    over = []
    if not state.hasTimedOut:
        arrivals = set()
        for chunk in chunks:
            arrivals.update(chunk[["sessionid", "at", *OUTCOMES]].itertuples(index=False, name=None))
        for session, rows in groupby(sorted(arrivals), itemgetter(0)):
            done, sessions[session] = follow([(at, *flags) for _, at, *flags in rows], sessions.get(session), OPEN_SECONDS * 1_000_000)
            over += [(session, *opening) for opening in done]
    watermark = state.getCurrentWatermarkMs()
    due = {session: opening[0] // 1000 + (OPEN_SECONDS - ROOM_SECONDS) * 1000 for session, opening in sessions.items()}
    over += [(session, *sessions.pop(session)) for session, at in due.items() if at < watermark]
    if sessions:
        state.update(tuple(map(list, zip(*((session, *opening) for session, opening in sessions.items()), strict=True))))
        state.setTimeoutTimestamp(max(min(due[session] for session in sessions), watermark + 1))
    else:
        state.remove()
    yield pd.DataFrame(over, columns=["sessionid", "opened", *OUTCOMES])


def session_outcomes(lines: DataFrame) -> DataFrame:
    """``(sessionid, opened_at, won, shown, clicked)`` of each session that is over, from a stream of raw lines with ``arrived_at``."""
    shown, clicked = ((F.col("requestmode") == mode) & (F.col("iseffective") == 1) for mode in (2, 3))
    events = (
        parse_log_lines(lines, keep=("arrived_at",))
        .where("sessionid != ''")
        .select(F.pmod(F.xxhash64("sessionid"), F.lit(BUCKETS)).alias("bucket"), "sessionid", "arrived_at", F.unix_micros("arrived_at").alias("at"), won_predicate().alias("won"), shown.alias("shown"), clicked.alias("clicked"))
        .withWatermark("arrived_at", f"{ROOM_SECONDS} seconds")
    )
    over = events.groupBy("bucket").applyInPandasWithState(
        _update, OPENINGS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return over.select("sessionid", F.timestamp_micros("opened").alias("opened_at"), *OUTCOMES)
