"""Funnel reports: the eleven metrics grouped by any keys.

Every report is one hash aggregate over the columns it needs: Spark computes
partial counts and sums in each scan task (map-side combine), shuffles only one
row per key and task, and finishes the aggregate after the exchange.  A hot key
(one app with a tenth of the traffic) costs nothing extra, because partial
aggregation collapses it before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.funnel import (
    AMOUNTS,
    FUNNEL_INPUTS,
    METRIC_NAMES,
    event_flag_columns,
    flag_predicates,
    funnel_aggregates,
)
from bidscope.functions.parsing import event_day, event_hour, row_digest

GEO_KEYS = ("provincename", "cityname")


def funnel(log: DataFrame, keys: Sequence[str], rules: str = "sql") -> DataFrame:
    """The eleven funnel metrics per distinct key combination (NULL keys are groups)."""
    cols = list(dict.fromkeys([*keys, *FUNNEL_INPUTS]))
    return log.select(*cols).groupBy(*keys).agg(*funnel_aggregates(rules))


def funnel_flags(log: DataFrame, rules: str = "sql", keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Each event with its nine 0/1 flags and its own spend and cost."""
    return log.select(*keep, *event_flag_columns(rules))


def funnel_totals(log: DataFrame, rules: str = "sql") -> DataFrame:
    """One row: the event count and the eleven metrics over the whole log."""
    aggs = funnel_aggregates(rules)
    out = log.select(*FUNNEL_INPUTS).agg(F.count(F.lit(1)).alias("events"), *aggs)
    # An empty log sums to NULL; the totals of nothing are 0.
    return out.select(
        "events",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) if m in AMOUNTS else F.col(m) for m in METRIC_NAMES],
    )


def geo_funnel(log: DataFrame) -> DataFrame:
    """The flagship report: eleven metrics per province and city under the SQL rules."""
    return funnel(log, GEO_KEYS, "sql")


def geo_funnel_vector(log: DataFrame) -> DataFrame:
    """The province and city report under the older per-event helper rules."""
    return funnel(log, GEO_KEYS, "vector")


def province_funnel(log: DataFrame) -> DataFrame:
    """Eleven funnel metrics per province."""
    return funnel(log, ["provincename"])


def geo_funnel_daily(log: DataFrame) -> DataFrame:
    """Funnel per event day, province and city; an unreadable request time is a NULL day."""
    return funnel(log.withColumn("day", event_day(F.col("requestdate"))), ["day", *GEO_KEYS])


def hourly_funnel(log: DataFrame) -> DataFrame:
    """Funnel per UTC event hour; an unreadable request time is a NULL hour."""
    return funnel(log.withColumn("hour", event_hour(F.col("requestdate"))), ["hour"])


def ad_order_funnel(log: DataFrame) -> DataFrame:
    """Funnel per ad order; events without an order (0 or NULL) are left out."""
    return funnel(log.where(F.col("adorderid") != 0), ["adorderid"])


def geo_funnel_rollup(log: DataFrame) -> DataFrame:
    """City rows, province subtotals and a grand total in one table, tagged by ``level``.

    Events are aggregated per city first; the other levels add up city rows.
    ``grouping_id`` tells a subtotal apart from a group whose key is NULL.
    An empty log still has its grand total, with zeros.
    """
    agg = geo_funnel(log).rollup(*GEO_KEYS).agg(F.grouping_id().alias("_gid"), *(F.sum(m).alias(m) for m in METRIC_NAMES))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").otherwise("all")
    rows = agg.select(level.alias("level"), *GEO_KEYS, *METRIC_NAMES)
    nothing = log.sparkSession.range(1).select(
        F.lit("all").alias("level"), *(F.lit(None).cast("string").alias(k) for k in GEO_KEYS), *(F.lit(0).alias(m) for m in METRIC_NAMES)
    )
    return rows.unionByName(nothing).groupBy("level", *GEO_KEYS).agg(*(F.sum(m).alias(m) for m in METRIC_NAMES))


def unshown_wins_by_advertiser(log: DataFrame) -> DataFrame:
    """Won bids per advertiser beside those whose session never had an effective impression.

    A redelivered row counts once.  Wins are reduced to their own columns and
    counted per session before they meet the sessions with an impression.
    """
    flag = {f: F.coalesce(F.col(f) == 1, F.lit(False)) for f in ("iseffective", "isbilling", "iswin")}
    price = F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000
    wins = (
        log.where(flag["iseffective"] & flag["isbilling"] & flag["iswin"])
        .select("sessionid", "advertisersid", price.alias("spend"), row_digest(log).alias("_row"))
        .dropDuplicates(["sessionid", "_row"])
        .groupBy("sessionid", "advertisersid")
        .agg(F.count("*").alias("wins"), F.sum("spend").alias("spend"))
    )
    shown = log.where((F.col("requestmode") == 2) & flag["iseffective"]).select("sessionid").distinct().withColumn("_shown", F.lit(True))
    unshown = F.col("_shown").isNull()
    return wins.join(shown, "sessionid", "left").groupBy("advertisersid").agg(
        F.sum("wins").alias("wins"), F.sum(F.when(unshown, F.col("wins")).otherwise(0)).alias("unshown_wins"),
        F.sum("spend").alias("spend"), F.sum(F.when(unshown, F.col("spend")).otherwise(0.0)).alias("unshown_spend"))


def funnel_rates(log: DataFrame, keys: Sequence[str] = GEO_KEYS) -> DataFrame:
    """Impressions, clicks, bids and wins with click rate and win rate (NULL over 0)."""
    preds = flag_predicates("sql")
    report = log.groupBy(*keys).agg(
        *[F.count_if(preds[f]).alias(m) for f, m in
          (("impression", "impressions"), ("click", "clicks"), ("bid", "bids"), ("win", "wins"))]
    )
    return report.select(
        *keys,
        "impressions",
        "clicks",
        "bids",
        "wins",
        F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).alias("click_rate"),
        F.when(F.col("bids") != 0, F.col("wins") / F.col("bids")).alias("win_rate"),
    )


def advertiser_daily_spend(log: DataFrame) -> DataFrame:
    """Won bids, spend and cost per advertiser and event day, for days with a win."""
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    return (
        log.where(won)
        .withColumn("day", event_day(F.col("requestdate")))
        .groupBy("advertisersid", "day")
        .agg(
            F.count(F.lit(1)).alias("wins"),
            F.sum(F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000).alias("spend"),
            F.sum(F.coalesce(F.col("adpayment"), F.lit(0.0)) / 1000).alias("cost"),
        )
    )


def session_conversion(log: DataFrame) -> DataFrame:
    """Per province of a session's request rows: sessions, and those that went on to an
    impression and to a click (any row of the session).

    One shuffle by session id (each session's few rows meet in one task), then a
    small aggregate per province; no join between two event-sized sides.
    """
    per_session = log.groupBy("sessionid").agg(
        F.collect_set(F.when(F.col("requestmode") == 1, F.struct("provincename"))).alias("_req"),
        F.bool_or(F.coalesce(F.col("requestmode") == 2, F.lit(False))).alias("_imp"),
        F.bool_or(F.coalesce(F.col("requestmode") == 3, F.lit(False))).alias("_clk"),
    )
    return (
        per_session.select(F.explode("_req").alias("_p"), "_imp", "_clk")
        .groupBy(F.col("_p.provincename").alias("provincename"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_imp").alias("sessions_with_impression"),
            F.count_if("_clk").alias("sessions_with_click"),
        )
    )


def bid_pricing_by_slot(log: DataFrame) -> DataFrame:
    """Per ad-slot type: bids, wins, average bid price and floor, bids under the floor and
    the average winning price (NaN prices left out of the averages)."""
    bids = log.where((F.col("requestmode") == 1) & (F.col("isbid") == 1))

    def clean(c: str):
        return F.when(~F.isnan(c), F.col(c))

    won = F.col("iswin") == 1
    return bids.groupBy("adspacetype").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(won).alias("wins"),
        F.avg(clean("bidprice")).alias("avg_bid_price"),
        F.avg(clean("bidfloor")).alias("avg_bid_floor"),
        F.count_if(F.col("bidprice") < F.col("bidfloor")).alias("bids_under_floor"),
        F.avg(F.when(won, clean("winprice"))).alias("avg_win_price"),
    )
