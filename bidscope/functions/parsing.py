"""Column expressions that read log text the way the log's producers wrote it.

Every function here returns a Spark ``Column`` built from built-in functions, so
parsing stays inside whole-stage code generation and works with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An int field: optional sign and ASCII digits, nothing else (no spaces).
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A double field: optional surrounding control/space characters, optional sign,
# then NaN, Infinity or a decimal number with optional point, exponent and a
# trailing f/F/d/D type suffix.
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)

# The common case, a plain decimal, which needs no trimming or suffix removal.
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Event times are text "yyyy-MM-dd HH:mm:ss" in UTC wall time.
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def int_or_null(text: Column) -> Column:
    """The 32-bit int a field spells, or NULL when it does not spell one."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def double_or_null(text: Column) -> Column:
    """The double a field spells, or NULL when it does not spell one.

    Plain decimals are cast directly; only other spellings pay for the full
    pattern and the removal of white space and type suffixes.
    """
    bare = F.regexp_replace(text, r"\A[\x00-\x20]+|[fFdD]?[\x00-\x20]*\z", "")
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double")).when(
        text.rlike(DOUBLE_PATTERN), bare.try_cast("double")
    )


def lenient_int(text: Column) -> Column:
    """Parse an int field; anything that does not parse becomes 0."""
    return F.coalesce(int_or_null(text), F.lit(0))


def lenient_double(text: Column) -> Column:
    """Parse a double field; anything that does not parse becomes 0.0."""
    return F.coalesce(double_or_null(text), F.lit(0.0))


def event_time(text: Column) -> Column:
    """The UTC instant named by ``yyyy-MM-dd HH:mm:ss`` text, else NULL.

    Built with an explicit UTC zone, so the result does not depend on the
    session time zone.  Invalid calendar values (month 13, 30 February) give NULL.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
        ),
    )


def event_day(text: Column) -> Column:
    """The calendar date of a valid event time, else NULL."""
    ts = event_time(text)
    return F.when(ts.isNotNull(), F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")))


def event_hour(text: Column) -> Column:
    """A valid event time truncated to the hour, else NULL."""
    ts = event_time(text)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 of a whole row: its columns as JSON, NULLs left out and -0.0 as 0.0."""
    whole = F.struct(*((F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes))
    return F.sha2(F.to_json(whole), 256)
