"""The app dictionary: raw ``appid:appname`` lines, parsed, checked and reduced.

A line splits at ``:`` keeping empty parts; the app id is part 0 and the name
part 1, so text after a second colon is lost and ``id:`` gives an empty name.
Nothing is trimmed or case-folded.  A line with no colon is malformed.

Lines carry ``seq`` (their order; a later line is newer) and ``batch`` (the
load they belong to, 0 being the initial full load).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ON_MALFORMED = ("fail", "drop")


def _parts(line: Column) -> Column:
    return F.split(line, ":", -1)


def well_formed(line: Column) -> Column:
    """A dictionary line is well formed when it holds a colon."""
    return F.instr(line, ":") > 0


def dict_appid(line: Column) -> Column:
    """Part 0 of a dictionary line."""
    return F.get(_parts(line), 0)


def dict_appname(line: Column) -> Column:
    """Part 1 of a dictionary line."""
    return F.get(_parts(line), 1)


def app_dict_scan(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Read dictionary text files as ``(seq, batch, appid, appname)``, all in batch 0.

    ``seq`` is a struct ordering lines by file name, position of the split in
    the file and line within the split, so "the last line wins" holds across
    files and splits without numbering lines on one task.
    """
    lines = spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
        ).alias("seq"),
        F.lit(0).alias("batch"),
        F.col("value").alias("line"),
    )
    return app_dict_parse(lines, on_malformed)


def app_dict_parse(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Parse ``(seq, batch, line)`` rows into ``(seq, batch, appid, appname)``.

    With ``on_malformed='fail'`` a line with no colon fails the job when the
    plan runs, whichever columns it needs (a distributed check); with ``'drop'`` such
    lines are left out.  Repeated app ids all stay.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")
    line = F.col("line")
    fine = well_formed(line)
    if on_malformed == "fail":
        message = F.concat(F.lit("malformed app dictionary line (no colon) at seq "), F.col("seq").cast("string"))
        fine = F.when(fine, True).otherwise(F.raise_error(message).cast("boolean"))
    kept = lines.where(fine)
    return kept.select(
        F.col("seq"),
        F.col("batch").cast("int").alias("batch"),
        dict_appid(line).alias("appid"),
        dict_appname(line).alias("appname"),
    )


def dictionary_batch(lines: DataFrame, batch: int = 0) -> DataFrame:
    """Well-formed lines of one load batch as ``(seq, appid, appname)``."""
    return (
        app_dict_parse(lines.where(F.col("batch") == batch), on_malformed="drop")
        .select("seq", "appid", "appname")
    )


def app_dict_latest(parsed: DataFrame) -> DataFrame:
    """One current name per app id: the line with the highest ``seq`` wins, even an empty name.

    A hash aggregate with a map-side partial step; the dictionary never has to
    fit in one task.
    """
    return parsed.groupBy("appid").agg(
        F.max_by("appname", "seq").alias("appname"), F.max("seq").alias("seq")
    )


def app_dict_conflicts(parsed: DataFrame) -> DataFrame:
    """App ids whose lines carry two or more distinct names, with the names sorted."""
    return (
        parsed.groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("appname").alias("n_names"),
            F.array_sort(F.collect_set("appname")).alias("names"),
        )
        .where(F.col("n_names") >= 2)
    )


def app_dict_validate(lines: DataFrame) -> DataFrame:
    """Suspect lines with the first reason that holds, in this order:

    ``no_colon``, ``empty_id``, ``white_space`` (id differs from its trimmed
    self), ``extra_colon``, ``empty_name``, ``repeated_id`` (a line with a lower
    ``seq`` has the same id).  Clean lines are not listed.
    """
    line = F.col("line")
    with_id = lines.select(
        "seq", "batch", "line",
        F.when(well_formed(line), dict_appid(line)).alias("appid"),
        F.when(well_formed(line), dict_appname(line)).alias("appname"),
    )
    first_seen = (
        with_id.where(F.col("appid").isNotNull())
        .groupBy("appid")
        .agg(F.min("seq").alias("first_seq"))
    )
    reason = (
        F.when(~well_formed(line), F.lit("no_colon"))
        .when(F.col("appid") == "", F.lit("empty_id"))
        .when(F.col("appid").rlike(r"(?U)\A\s|\s\z"), F.lit("white_space"))
        .when(F.size(F.split(line, ":", -1)) > 2, F.lit("extra_colon"))
        .when(F.col("appname") == "", F.lit("empty_name"))
        .when(F.col("first_seq") < F.col("seq"), F.lit("repeated_id"))
    )
    return (
        with_id.join(first_seen, "appid", "left")
        .select("seq", "batch", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
