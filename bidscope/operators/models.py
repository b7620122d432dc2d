"""Win and click probability models trained and scored with Spark ML.

Both models are gradient-boosted trees over numeric fields of the event's own
row.  Training and scoring are distributed Spark ML jobs; rows are split by
session id (ids ending in 0 or 1 are held out), so the same session never
lands on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.parsing import event_time

# Numeric fields of a bid or impression row used as features.
ROW_FEATURES = (
    "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "putinmodeltype",
    "client", "pw", "ph", "ispid", "networkmannerid", "iseffective", "isbilling", "adspacetype",
    "devicetype", "processnode", "apptype", "paymode", "bidprice", "isqualityapp", "bidfloor",
    "aw", "ah", "iptype", "initbidprice", "agentrate", "lomarkrate", "adxrate", "mediatype",
)


def held_out(sessionid: Column) -> Column:
    """Rows whose session id ends in 0 or 1 are scored, never trained on."""
    return sessionid.rlike("[01]\\z")


def _features(df: DataFrame) -> DataFrame:
    ts = event_time(F.col("requestdate"))

    def number(name: str) -> Column:
        """The column's value, 0 where it is missing or not a number."""
        return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))

    cols = [number(c).alias(f"f_{c}") for c in ROW_FEATURES]
    extra = [
        F.coalesce(F.hour(ts).cast("double"), F.lit(-1.0)).alias("f_hour"),
        (number("bidprice") - number("bidfloor")).alias("f_margin"),
        F.coalesce(F.length("appid").cast("double"), F.lit(0.0)).alias("f_appid_len"),
        (F.abs(F.xxhash64("appid")) % 1024).cast("double").alias("f_app_bucket"),
        (F.abs(F.xxhash64("provincename")) % 1024).cast("double").alias("f_province_bucket"),
    ]
    return df.select("*", *cols, *extra)


def _fit_and_score(train: DataFrame, test: DataFrame, label: str, out: str, seed: int = 7) -> DataFrame:
    train_f = _features(train)
    feature_cols = [c for c in train_f.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=5,
                          subsamplingRate=0.8, seed=seed),
        ]
    )
    model = pipeline.fit(train_f.select(F.col(label).cast("double").alias(label), *feature_cols))
    scored = model.transform(_features(test))
    return scored.select("sessionid", vector_to_array("probability")[1].alias(out), F.col(label).alias("label"))


def win_probability(log: DataFrame) -> DataFrame:
    """``(sessionid, p_win)`` for every held-out bid row (requestmode 1, isbid 1, iswin 0/1)."""
    return win_probability_labelled(log).drop("label")


def win_probability_labelled(log: DataFrame) -> DataFrame:
    """Held-out bid scores with their true outcome as ``label``, for measuring the model."""
    bids = log.where((F.col("requestmode") == 1) & (F.col("isbid") == 1) & F.col("iswin").isin(0, 1))
    train = bids.where(~held_out(F.col("sessionid")))
    test = bids.where(held_out(F.col("sessionid")))
    return _fit_and_score(train, test, "iswin", "p_win")


def click_probability(log: DataFrame) -> DataFrame:
    """``(sessionid, p_click)`` for every held-out impression row (requestmode 2)."""
    return click_probability_labelled(log).drop("label")


def click_probability_labelled(log: DataFrame) -> DataFrame:
    """Held-out impression scores with their true outcome as ``label``.

    An impression is clicked when its session has a click row (requestmode 3);
    the clicked sessions are found with a semi join, not per-row lookups.
    """
    clicked = log.where(F.col("requestmode") == 3).select("sessionid").distinct().withColumn("clicked", F.lit(1))
    impressions = (
        log.where(F.col("requestmode") == 2)
        .join(clicked, "sessionid", "left")
        .withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0)))
    )
    train = impressions.where(~held_out(F.col("sessionid")))
    test = impressions.where(held_out(F.col("sessionid")))
    return _fit_and_score(train, test, "clicked", "p_click")
