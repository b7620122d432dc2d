"""App (media) reports: five app-name repair policies and the per-app funnels.

The policies differ in which name wins and in how dictionary duplicates
behave:

* broadcast fill -- fill an empty name from the last dictionary line per id,
  a miss gives the "unclear" label; rows never multiply.
* store lookup -- fill an empty name from the app-name store; a miss is NULL.
* log first -- the logged name unless empty, else the dictionary's; each
  matching dictionary line yields a row.
* replace placeholder -- replace an empty, NULL or placeholder name with the
  dictionary's; each matching line yields a row.
* dictionary first -- the dictionary's name whenever the id matches, even an
  empty one; each matching line yields a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.funnel import METRIC_NAMES, flag_predicates
from bidscope.operators.funnel import funnel
from bidscope.operators.joins import dimension_join

# The placeholder name ("other") that logs carry for an unnamed app.
PLACEHOLDER_NAME = "其他"
# The label ("unclear") given when neither the log nor the dictionary names an app.
UNKNOWN_NAME = "不明确"

_DICT_NAME = "_dict_name"
_HIT = "_dict_hit"


def _nonblank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) != ""


def filter_identified_app(log: DataFrame) -> DataFrame:
    """Events whose app id or app name is neither '' nor NULL."""
    return log.where(_nonblank(F.col("appid")) | _nonblank(F.col("appname")))


def _names(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("appid", F.col("appname").alias(_DICT_NAME), F.lit(True).alias(_HIT))


def app_name_broadcast_fill(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``app_name``: the logged name, else the dictionary's (one name per id), else "unclear"."""
    joined = dimension_join(log, _names(latest), "appid", "left")
    name = F.coalesce(F.when(_nonblank(F.col("appname")), F.col("appname")), F.col(_DICT_NAME), F.lit(UNKNOWN_NAME))
    return joined.withColumn("app_name", name).drop(_DICT_NAME, _HIT)


def app_name_store_lookup(log: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``app_name``: the logged name, else the store's name for the id, else NULL."""
    joined = dimension_join(log, _names(store), "appid", "left")
    name = F.coalesce(F.when(_nonblank(F.col("appname")), F.col("appname")), F.col(_DICT_NAME))
    return joined.withColumn("app_name", name).drop(_DICT_NAME, _HIT)


def app_name_log_first(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(app_name, appid)``: the logged name unless '', else the matched dictionary name
    (one row per matching line), else NULL.  The placeholder name is kept."""
    joined = dimension_join(log, _names(dictionary), "appid", "left")
    name = F.when(F.col("appname") != "", F.col("appname")).otherwise(F.col(_DICT_NAME))
    return joined.select(name.alias("app_name"), "appid")


def replace_placeholder_name(appname: Column, dict_name: Column) -> Column:
    """The dictionary name where the logged name is '', NULL or the placeholder."""
    return F.when(F.coalesce(appname, F.lit("")).isin("", PLACEHOLDER_NAME), dict_name).otherwise(appname)


def app_name_replace_placeholder(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``app_name``: the dictionary's name (one row per matching line) where the logged
    name is '', NULL or the placeholder; otherwise the logged name.  A miss gives NULL."""
    joined = dimension_join(log, _names(dictionary), "appid", "left")
    return joined.withColumn(
        "app_name", replace_placeholder_name(F.col("appname"), F.col(_DICT_NAME))
    ).drop(_DICT_NAME, _HIT)


def app_name_dict_first(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(app_name, appid)``: the matched dictionary name, even '', else the logged name."""
    joined = dimension_join(log, _names(dictionary), "appid", "left")
    name = F.when(F.col(_HIT), F.col(_DICT_NAME)).otherwise(F.col("appname"))
    return joined.select(name.alias("app_name"), "appid")


def media_funnel(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Eleven funnel metrics per app id and repaired name (placeholder policy).

    Events are added up per app id and logged name first, so the dictionary meets few rows however long the log is.
    """
    named = app_name_replace_placeholder(funnel(log, ["appid", "appname"]), dictionary)
    return named.groupBy("appid", "app_name").agg(*(F.sum(m).alias(m) for m in METRIC_NAMES))


REQUESTS = {"raw_requests": "raw_request", "valid_requests": "valid_request", "ad_requests": "ad_request"}


def request_counts(log: DataFrame, rules: str = "vector") -> DataFrame:
    """Raw, valid and ad requests per app id and logged name, before any name is filled in."""
    preds = flag_predicates(rules)
    return filter_identified_app(log).groupBy("appid", "appname").agg(
        *(F.count_if(preds[flag]).alias(name) for name, flag in REQUESTS.items())
    )


def _per_name(named: DataFrame) -> DataFrame:
    return named.groupBy("app_name").agg(*(F.sum(c).alias(c) for c in REQUESTS))


def media_requests(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Request counts per app name, names filled from the dictionary; ids sharing a name merge."""
    return _per_name(app_name_broadcast_fill(request_counts(log), latest))


def media_requests_store(log: DataFrame, store: DataFrame) -> DataFrame:
    """Request counts per app name, names filled from the store; misses form one NULL group."""
    return _per_name(app_name_store_lookup(request_counts(log), store))


def app_dictionary_coverage(log: DataFrame, dict_ids: DataFrame, store: DataFrame) -> DataFrame:
    """Per app id of the log: its events and whether the dictionary and the store know it.

    The log is aggregated to one row per id first (map-side partial counts),
    so the joins only see distinct ids.
    """
    counts = log.groupBy("appid").agg(F.count(F.lit(1)).alias("n"))
    known = dict_ids.select("appid").distinct().withColumn("_in_dict", F.lit(True))
    stored = store.select("appid").distinct().withColumn("_in_store", F.lit(True))
    return (
        counts.join(known, "appid", "left")
        .join(stored, "appid", "left")
        .select(
            "appid",
            "n",
            F.coalesce(F.col("_in_dict"), F.lit(False)).alias("in_dictionary"),
            F.coalesce(F.col("_in_store"), F.lit(False)).alias("in_store"),
        )
    )


def app_name_drift(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Logged app names that differ from the dictionary's current name for the id.

    Only real names count: '' , NULL and the placeholder are left out.  Events
    are aggregated per (id, logged name) before the size-checked dimension
    join, so the join sees distinct pairs rather than events.
    """
    logged = (
        log.where(_nonblank(F.col("appid")) & _nonblank(F.col("appname")) & (F.col("appname") != PLACEHOLDER_NAME))
        .groupBy("appid", "appname")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    current = latest.select("appid", F.col("appname").alias("current_name"))
    return (
        dimension_join(logged, current, "appid", "inner")
        .where(F.col("appname") != F.col("current_name"))
        .select("appid", "current_name", F.col("appname").alias("logged_name"), "events")
    )
