"""Dictionary parsing, checks, last-line-wins and the versioned name store."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from bidscope.operators import store
from bidscope.sources.app_dict import app_dict_latest, app_dict_parse, app_dict_validate
from bidscope.sources.tables import read_dict_lines

LINES = "seq long, batch int, line string"


def test_parse_splits_at_the_first_colons(spark):
    df = spark.createDataFrame([(1, 0, "a:Name"), (2, 0, "a:Name:Extra"), (3, 0, "a:")], LINES)
    got = [(r.appid, r.appname) for r in app_dict_parse(df).orderBy("seq").collect()]
    assert got == [("a", "Name"), ("a", "Name"), ("a", "")]


def test_malformed_lines_fail_unless_dropped(spark):
    # Malformed dictionary lines, made up for the test.
    df = spark.createDataFrame([(1, 0, "a:Name"), (2, 0, "no colon"), (3, 0, "")], LINES)
    with pytest.raises(Exception, match="malformed"):
        app_dict_parse(df, "fail").collect()
    assert app_dict_parse(df, "drop").count() == 1
    with pytest.raises(ValueError):
        app_dict_parse(df, "ignore")


def test_validate_gives_the_first_reason(spark):
    # Suspect dictionary lines, one per reason, made up for the test.
    rows = [
        (1, 0, "a:A"), (2, 0, "#comment"), (3, 0, ":x"), (4, 0, " b:B"), (5, 0, "c:C:D"),
        (6, 0, "d:"), (7, 0, "a:A2"), (8, 0, "e:E"),
    ]
    got = {r.seq: r.reason for r in app_dict_validate(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {2: "no_colon", 3: "empty_id", 4: "white_space", 5: "extra_colon", 6: "empty_name",
                   7: "repeated_id"}


def test_latest_line_wins_even_with_an_empty_name(spark):
    rows = [(1, 0, "a:Dict"), (2, 0, "d:Old"), (3, 0, "d:New"), (4, 0, "e:Name"), (5, 0, "e:")]
    got = {r.appid: r.appname for r in app_dict_latest(app_dict_parse(spark.createDataFrame(rows, LINES))).collect()}
    assert got == {"a": "Dict", "d": "New", "e": ""}


def test_store_upsert_keeps_other_ids(spark, scratch):
    base = spark.createDataFrame([("a", "1"), ("b", "2")], "appid string, appname string")
    lines = spark.createDataFrame([(1, 1, "b:3"), (2, 1, "c:4")], LINES)
    parsed = app_dict_parse(lines)
    new = store.load_batch(spark, f"{scratch}/store", base, 1, parsed)
    assert {(r.appid, r.appname) for r in new.collect()} == {("a", "1"), ("b", "3"), ("c", "4")}
    again = store.load_batch(spark, f"{scratch}/store", base, 1, parsed)
    assert {(r.appid, r.appname) for r in again.collect()} == {("a", "1"), ("b", "3"), ("c", "4")}
    assert store.committed_batches(spark, f"{scratch}/store") == [1]


def test_no_load_is_lost(spark, scratch):
    root, base = f"{scratch}/store", spark.createDataFrame([], "appid string, appname string")

    def load(batch, *lines):
        rows = [(i, 0, line) for i, line in enumerate(lines)]
        found = store.load_batch(spark, root, base, batch, app_dict_parse(spark.createDataFrame(rows, LINES)))
        return {r.appid: r.appname for r in found.collect()}

    assert load(None, "a:one") == {"a": "one"}
    assert load(None, "a:two", "b:new") == {"a": "two", "b": "new"}
    assert load(3, "c:") == {"a": "two", "b": "new", "c": ""}
    # The same names again, in another order, change nothing.
    assert load(1, "b:new", "a:two") == load(3, "c:") == {"a": "two", "b": "new", "c": ""}
    with pytest.raises(ValueError, match="other names"):
        load(3, "c:other")
    with pytest.raises(ValueError, match="older"):
        load(2, "d:late")


@pytest.mark.parametrize("batches", [(None, None), (0, 1), (0, 0)])
def test_loads_at_the_same_time(spark, scratch, monkeypatch, batches):
    """Two loads that start from the same version both count, unless they claim one number."""
    root, base = f"{scratch}/store", spark.createDataFrame([("z", "kept")], "appid string, appname string")
    both, upsert, waited = threading.Barrier(2), store.app_dict_upsert, set()

    def together(previous, loaded):
        if threading.get_ident() not in waited:
            waited.add(threading.get_ident())
            both.wait(timeout=120)
        return upsert(previous, loaded)

    monkeypatch.setattr(store, "app_dict_upsert", together)
    failed = []

    def load(batch, line):
        try:
            store.load_batch(spark, root, base, batch, app_dict_parse(spark.createDataFrame([(0, 0, line)], LINES)))
        except ValueError as error:
            failed.append(str(error))

    jobs = [threading.Thread(target=load, args=pair) for pair in zip(batches, ("a:one", "b:two"), strict=True)]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    names = {r.appid: r.appname for r in store.current_store(spark, root, base)[1].collect()}
    expected = {"a": "one", "b": "two", "z": "kept"}
    if failed:
        # One number for different names, or the lower number came second: an error, and the other load is whole.
        assert batches != (None, None)
        assert len(failed) == 1
        assert len(names) == 2
        assert names.items() <= expected.items()
    else:
        assert batches != (0, 0)
        assert names == expected


def test_malformed_line_fails_whatever_is_read(spark):
    parsed = app_dict_parse(spark.createDataFrame([(1, 0, "a:x"), (2, 0, "no colon")], LINES))
    for read in (parsed.count, parsed.select("appname").collect):
        with pytest.raises(Exception, match="malformed"):
            read()


def test_replay_resumes_after_the_last_committed_batch(spark, scratch):
    base = spark.createDataFrame([("a", "base")], "appid string, appname string")
    lines = spark.createDataFrame(
        [(1, 0, "a:zero"), (2, 0, "b:zero"), (3, 1, "b:one"), (4, 2, "c:two"), (5, 2, "a:two")], LINES
    )
    parsed = app_dict_parse(lines)
    root = f"{scratch}/store"
    # A stop after batch 0: only that version exists.
    store.load_batch(spark, root, base, 0, parsed.where(F.col("batch") == 0))
    final = store.replay_batches(spark, root, base, parsed, [0, 1, 2])
    assert {(r.appid, r.appname) for r in final.collect()} == {("a", "two"), ("b", "one"), ("c", "two")}
    assert store.committed_batches(spark, root) == [0, 1, 2]


def test_real_dictionary_fails_on_its_malformed_lines_unless_dropped(spark, data_root):
    from bidscope.plans import dictionary

    tables = f"{data_root}/sf0.1"
    with pytest.raises(Exception, match="malformed"):
        dictionary.app_dict_parse(spark, tables, "fail").collect()
    lines = read_dict_lines(spark, tables)
    well_formed = lines.where(F.instr("line", ":") > 0).count()
    assert dictionary.app_dict_parse(spark, tables, "drop").count() == well_formed < lines.count()


def test_changes_name_added_and_renamed_apps(spark):
    before = spark.createDataFrame([("a", "A"), ("b", ""), ("c", "C")], "appid string, appname string")
    after = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C"), ("d", "")], "appid string, appname string")
    got = {tuple(r) for r in store.store_changes(before, after).collect()}
    assert got == {("b", "renamed", "", "B"), ("d", "added", None, "")}
    assert store.store_changes(after, after).isEmpty()
