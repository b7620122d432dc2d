"""Figures for planning ahead: the chance to win at a price, and the requests to expect tomorrow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.funnel import flag_predicates
from bidscope.functions.parsing import event_day, event_time

HISTORY_DAYS = 28
SAME_WEEKDAY = 3.0
OWN_HOURS = 200.0


def winning_price_curves(log: DataFrame) -> DataFrame:
    """Per slot type and winning price: the chance that the winning price is at most that high.

    A won bid shows the winning price.  A lost bid only shows that it was higher than the bid, so it
    counts as long as the price is not above the bid (the Kaplan-Meier estimate).  Bids are counted per price
    first, so the running totals pass over distinct prices only.
    """
    won = F.col("iswin") == 1
    price = F.when(won, F.col("winprice")).otherwise(F.col("bidprice"))
    counted = (
        log.where((F.col("requestmode") == 1) & (F.col("isbid") == 1) & F.col("iswin").isin(0, 1))
        .select("adspacetype", price.alias("price"), won.alias("won"))
        .where("price is not null and not isnan(price)")
        .groupBy("adspacetype", "price")
        .agg(F.count_if("won").alias("wins"), F.count("*").alias("bids"))
    )
    from_here = Window.partitionBy("adspacetype").orderBy(F.desc("price"))
    up_to_here = Window.partitionBy("adspacetype").orderBy("price")
    missed = F.log(1 - F.col("wins") / F.col("at_risk"))
    chance = 1 - F.exp(F.sum(F.when(F.col("wins") < F.col("at_risk"), missed).otherwise(F.lit(float("-inf")))).over(up_to_here))
    return (
        counted.withColumn("at_risk", F.sum("bids").over(from_here))
        .where("wins > 0")
        .select("adspacetype", "price", "wins", "at_risk", chance.alias("win_chance"))
    )


def last_request_day(log: DataFrame) -> date | None:
    """The last day with an ad request."""
    return log.where(flag_predicates()["raw_request"]).select(F.max(event_day(F.col("requestdate")))).first()[0]


def request_forecast(log: DataFrame, day: date, history: int = HISTORY_DAYS) -> DataFrame:
    """Expected ad requests per province and hour of ``day``, from the requests of earlier days only.

    A province's level is its mean over the last ``history`` days of the log, where days of the same
    weekday weigh more.  It is spread over the hours like the province's own requests, drawn towards all provinces'
    hours where it has few.  A province without requests in that time has a forecast of 0.
    """
    at = event_time(F.col("requestdate"))
    hourly = (
        log.where(flag_predicates()["raw_request"])
        .select("provincename", F.floor(F.unix_seconds(at) / 3600).alias("hour"))
        .withColumn("age", F.lit((day - date(1970, 1, 1)).days) - F.floor(F.col("hour") / 24))
        .where("age > 0")
        .groupBy("provincename", "age", F.pmod("hour", F.lit(24)).alias("hour"))
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    days = min(history, hourly.agg(F.max("age")).first()[0] or 0)
    weights = {age: SAME_WEEKDAY if age % 7 == 0 else 1.0 for age in range(1, days + 1)}
    recent = F.when(F.col("age") <= days, F.col("n")).otherwise(0)
    weight = F.when(F.col("age") % 7 == 0, SAME_WEEKDAY).otherwise(1.0)
    shares = hourly.groupBy("hour").agg(F.sum(recent).alias("n")).agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("hours"), F.sum("n").alias("all"))
    provinces = hourly.groupBy("provincename", "hour").agg(F.sum(recent).alias("n"), F.sum(recent * weight).alias("level")).groupBy("provincename").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("own"), F.sum("n").alias("total"), (F.sum("level") / (sum(weights.values()) or 1.0)).alias("level"))
    usual = F.coalesce(F.col("hours")[F.col("h")], F.lit(0)) / F.greatest("all", F.lit(1))
    share = (F.coalesce(F.col("own")[F.col("h")], F.lit(0)) + OWN_HOURS * usual) / (F.col("total") + OWN_HOURS)
    start = (day - date(1970, 1, 1)).days * 86400
    return (
        provinces.join(F.broadcast(shares))  # one row
        .withColumn("h", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
        .select("provincename", F.timestamp_seconds(F.lit(start) + F.col("h") * 3600).alias("hour"), (F.col("level") * share).alias("forecast"))
    )
