"""Log quality and approximate reports: duplicates, heavy-hitter apps, bid price quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.parsing import row_digest


def log_duplicates(log: DataFrame) -> DataFrame:
    """Rows delivered two or more times (all columns equal, NULL equal to NULL), with copies.

    One scan and one narrow shuffle: rows are counted by the SHA-256 digest of
    all their columns.
    """
    return (
        log.select("sessionid", "requestdate", "requestmode", row_digest(log).alias("_row"))
        .groupBy("sessionid", "requestdate", "requestmode", "_row")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("_row")
    )


def _impressions(log: DataFrame) -> DataFrame:
    return log.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1))


def top_apps_per_province(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` app ids with the most effective impressions in each province.

    Impressions are counted per (province, app) first; the ranking window then
    sees one row per app of a province, not its events.
    """
    counts = (
        _impressions(log)
        .where(F.coalesce(F.col("appid"), F.lit("")) != "")
        .groupBy("provincename", "appid")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    w = Window.partitionBy("provincename").orderBy(F.desc("impressions"), F.col("appid"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("provincename", "rank", "appid", "impressions")
    )


def heavy_hitter_apps(log: DataFrame, share: float = 0.01) -> DataFrame:
    """App ids holding at least ``share`` of all effective impressions, with their counts.

    Counts are exact: a hash aggregate per app id (partial counts before the
    shuffle, so the hot app costs nothing extra).  The per-app table is
    checkpointed; the total is the one number read back to the driver.
    """
    counts = (
        _impressions(log).groupBy("appid").agg(F.count(F.lit(1)).alias("impressions")).checkpoint(eager=True)
    )
    total = counts.agg(F.sum("impressions")).first()[0] or 0
    return (
        counts.where((F.coalesce(F.col("appid"), F.lit("")) != "") & (F.col("impressions") >= share * total))
        .select("appid", F.col("impressions").cast("double").alias("est_impressions"))
    )


def approx_bid_price_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile bid price per province, with the exact bid count.

    ``percentile_approx`` keeps a mergeable quantile sketch per province
    (relative rank error 1/accuracy), so no province's bids are ever sorted in
    one task.
    """
    bids = log.where(
        (F.col("requestmode") == 1) & (F.col("isbid") == 1) & F.col("bidprice").isNotNull() & ~F.isnan("bidprice")
    )
    q = F.percentile_approx("bidprice", [0.5, 0.9, 0.99], accuracy)
    return (
        bids.groupBy("provincename")
        .agg(F.count(F.lit(1)).alias("n_bids"), q.alias("_q"))
        .select(
            "provincename",
            "n_bids",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
