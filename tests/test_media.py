"""The five app-name policies side by side on one small log and dictionary."""

from __future__ import annotations

from bidscope.operators import media
from bidscope.sources.app_dict import app_dict_latest, app_dict_parse

# App ids, names and dictionary lines made up for the test.
LOG = [
    (1, "a", "Own"), (2, "a", ""), (3, "a", "其他"), (4, "z", "Own"), (5, "z", ""), (6, "z", "其他"),
    (7, "", ""), (8, "e", "Own"), (9, "d", ""),
]
DICT = [(1, 0, "a:Dict"), (2, 0, "e:"), (3, 0, "d:Old"), (4, 0, "d:New")]


def _inputs(spark):
    log = spark.createDataFrame(LOG, "sessionid int, appid string, appname string")
    parsed = app_dict_parse(spark.createDataFrame(DICT, "seq long, batch int, line string"))
    return log, parsed


def _by_session(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.sessionid, []).append(r.app_name)
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


def test_broadcast_fill(spark):
    log, parsed = _inputs(spark)
    got = _by_session(media.app_name_broadcast_fill(media.filter_identified_app(log), app_dict_latest(parsed)))
    assert got == {1: ["Own"], 2: ["Dict"], 3: ["其他"], 4: ["Own"], 5: ["不明确"], 6: ["其他"],
                   8: ["Own"], 9: ["New"]}


def test_store_lookup(spark):
    log, parsed = _inputs(spark)
    st = app_dict_latest(parsed).select("appid", "appname")
    got = _by_session(media.app_name_store_lookup(media.filter_identified_app(log), st))
    assert got[5] == [None] and got[9] == ["New"] and 7 not in got


def test_replace_placeholder_multiplies_on_repeated_ids(spark):
    log, parsed = _inputs(spark)
    got = _by_session(media.app_name_replace_placeholder(log, parsed))
    assert got == {1: ["Own"], 2: ["Dict"], 3: ["Dict"], 4: ["Own"], 5: [None], 6: [None], 7: [None],
                   8: ["Own"], 9: ["New", "Old"]}


def test_log_first_and_dict_first(spark):
    log, parsed = _inputs(spark)
    keep = log.withColumnRenamed("sessionid", "s")
    first = sorted((r.app_name or "<null>", r.appid) for r in media.app_name_log_first(keep, parsed).collect())
    assert ("其他", "a") in first and ("<null>", "z") in first and ("<null>", "") in first
    assert first.count(("Old", "d")) == 1 and first.count(("New", "d")) == 1
    dict_first = sorted((r.app_name, r.appid) for r in media.app_name_dict_first(keep, parsed).collect())
    assert dict_first.count(("Dict", "a")) == 3 and ("", "e") in dict_first and ("其他", "z") in dict_first
