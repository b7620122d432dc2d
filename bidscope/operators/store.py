"""A persistent app-name store that grows by dictionary loads.

Loading a dictionary batch adds its ids and replaces the names of ids it
already holds (the line with the highest ``seq`` wins within the batch); all
other stored ids stay.  The new store is computed as one anti join plus a
union -- both sides are hash-partitioned by app id, nothing is collected.

Each load adds a version of the store (see :mod:`bidscope.sinks.versions`) and never
overwrites the one being read.  Of two loads at the same time, the later one builds on the
earlier one's version, so both count.  An interrupted load is
ignored and simply repeated.  Because every load reads the
previous version from storage, a replay of many batches keeps a short
lineage and survives lost executors, and after a stop it resumes after the
last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.sinks.versions import Version, add_version, versions
from bidscope.sources.app_dict import app_dict_latest


def app_dict_upsert(store: DataFrame, loaded: DataFrame) -> DataFrame:
    """The store after loading parsed dictionary lines ``(seq, appid, appname)``."""
    latest = app_dict_latest(loaded).select("appid", "appname")
    kept = store.select("appid", "appname").join(latest.select("appid"), "appid", "left_anti")
    return kept.unionByName(latest)


def _batch(version: Version) -> tuple[int, str]:
    """The batch number that a version was loaded under, and the digest of its names."""
    number, _, digest = version.note.partition("-")
    return int(number), digest


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """The batch numbers in the store under ``root``, ascending."""
    return sorted(_batch(v)[0] for v in versions(spark, root))


def current_store(spark: SparkSession, root: str, base: DataFrame) -> tuple[int | None, DataFrame]:
    """The newest batch number and the store after it, or the base store when nothing was loaded."""
    loaded = versions(spark, root)
    if not loaded:
        return None, base.select("appid", "appname")
    return _batch(loaded[-1])[0], spark.read.parquet(loaded[-1].path)


def _digest(latest: DataFrame) -> str:
    """Sixteen hex digits that tell one batch's names from another's, whatever the order of its lines."""
    rows = latest.select(F.xxhash64("appid", F.coalesce("appname", F.lit("\u0000"))).cast("decimal(38,0)").alias("h"))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("h"), F.lit(0))).first()
    return f"{(int(total) * 31 + n) % (1 << 64):016x}"


def load_batch(spark: SparkSession, root: str, base: DataFrame, batch: int | None, loaded: DataFrame) -> DataFrame:
    """Load one batch on top of the newest version and return the current store.

    Without a number the batch takes the next free one.  Loading the same names
    under their own number again leaves the store unchanged.  A number that
    other names were loaded under, or one below the newest, is an error: the
    load would be lost or would undo newer names.
    """
    digest = _digest(app_dict_latest(loaded))

    def build(earlier: list[Version]) -> tuple[DataFrame, str] | None:
        known = dict(map(_batch, earlier))
        newest = max(known, default=-1)
        number = newest + 1 if batch is None else batch
        if number in known:
            if known[number] != digest:
                raise ValueError(f"batch {number} is in the store already with other names; load these under a number above {newest}")
            return None
        if number < newest:
            raise ValueError(f"batch {number} is older than the newest one in the store, {newest}")
        previous = spark.read.parquet(earlier[-1].path) if earlier else base
        return app_dict_upsert(previous, loaded), f"{number}-{digest}"

    add_version(spark, root, build)
    return current_store(spark, root, base)[1]


def store_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(appid, change, old_name, new_name)`` for every id that a load added or renamed."""
    old = before.select("appid", F.col("appname").alias("old_name"), F.lit(True).alias("known"))
    return (
        after.join(old, "appid", "left")
        .where("known is null or not (appname <=> old_name)")
        .select(
            "appid", F.when(F.col("known"), "renamed").otherwise("added").alias("change"), "old_name",
            F.col("appname").alias("new_name"),
        )
    )


def replay_batches(
    spark: SparkSession, root: str, base: DataFrame, parsed: DataFrame, batches: list[int]
) -> DataFrame:
    """Load ``batches`` in ascending order, resuming after the last committed one."""
    for batch in sorted(batches):
        load_batch(spark, root, base, batch, parsed.where(F.col("batch") == batch))
    return current_store(spark, root, base)[1]
