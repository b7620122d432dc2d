"""File sinks: partitioned JSON reruns, single CSV files and text layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.sinks import files


def test_partitioned_json_rerun_replaces_stale_partitions(spark, scratch):
    out = f"{scratch}/json"
    first = spark.createDataFrame([("P", "A", 1), ("Q", "B", 2)], "provincename string, cityname string, n long")
    files.sink_partitioned_json(first, out, ["provincename", "cityname"])
    second = spark.createDataFrame([("P", "A", 5)], "provincename string, cityname string, n long")
    files.sink_partitioned_json(second, out, ["provincename", "cityname"])
    assert sorted(d for d in os.listdir(out) if not d.startswith(("_", "."))) == ["provincename=P"]
    part = [f for f in os.listdir(f"{out}/provincename=P/cityname=A") if f.startswith("part-")]
    assert open(f"{out}/provincename=P/cityname=A/{part[0]}").read().strip() == '{"n":5}'


def test_single_csv_keeps_null_apart_from_empty_and_refuses_to_overwrite(spark, scratch):
    out = f"{scratch}/csv"
    df = spark.createDataFrame([(None, " a "), ("", "b")], "x string, y string")
    files.sink_single_csv(df, out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
    back = {r.y: r.x for r in files.read_csv(spark, out, schema).collect()}
    assert back == {" a ": None, "b": ""}
    with pytest.raises(Exception):
        files.sink_single_csv(df, out)


def test_text_layouts(spark):
    row = spark.createDataFrame([("P", "C", 3, None)], "p string, c string, n long, app string")
    got = row.select(
        files.tab_line(F.col("p"), F.col("c"), F.col("n")).alias("tab"),
        files.nested_pair_line(F.col("p"), F.col("c"), F.col("n")).alias("nested"),
        files.province_first_line(F.col("p"), F.col("c"), F.col("n")).alias("first"),
        files.app_list_line(F.col("p"), F.col("n"), F.lit(2), F.lit(10000000)).alias("lst"),
        files.app_tab_line(F.col("app"), F.col("n"), F.lit(2), F.lit(1)).alias("apptab"),
    ).first()
    assert got.tab == "P\tC\t3"
    assert got.nested == "((P,C),3)"
    assert got.first == "(P,(C,3))"
    assert got.lst == "(P,List(3.0, 2.0, 1.0E7))"
    assert got.apptab == "null\t3.0,2.0,1.0"
