"""App dictionary jobs over a table folder: parse, check, reduce, and load into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import store
from bidscope.session import fresh_dir
from bidscope.sources import app_dict as ops
from bidscope.sources.tables import read_dict_lines, read_name_store


def app_dict_parse(spark: SparkSession, tables_dir: str, on_malformed: str = "fail") -> DataFrame:
    """Dictionary lines as ``(seq, batch, appid, appname)``; a malformed line fails the job unless told to drop it."""
    return ops.app_dict_parse(read_dict_lines(spark, tables_dir), on_malformed)


def well_formed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The well-formed dictionary lines as ``(seq, batch, appid, appname)``, malformed ones dropped."""
    return app_dict_parse(spark, tables_dir, "drop")


def app_dict_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect dictionary lines with the first reason that holds."""
    return ops.app_dict_validate(read_dict_lines(spark, tables_dir))


def app_dict_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current name per app id, the last well-formed line winning."""
    return ops.app_dict_latest(app_dict_parse(spark, tables_dir, "drop"))


def app_dict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids whose dictionary lines disagree on the name."""
    return ops.app_dict_conflicts(app_dict_parse(spark, tables_dir, "drop"))


def app_dict_store_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the initial batch into a copy-on-write store seeded from the table folder's store."""
    store_root = store_root or fresh_dir(spark, "app_name_store")
    parsed = app_dict_parse(spark, tables_dir, "drop")
    return store.load_batch(
        spark, store_root, read_name_store(spark, tables_dir), 0, parsed.where(F.col("batch") == 0)
    )


def app_dict_store_replay(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every load batch in ascending order and return the final store."""
    store_root = store_root or fresh_dir(spark, "app_name_store")
    parsed = app_dict_parse(spark, tables_dir, "drop")
    # The batch numbers are a handful of values; only they reach the driver.
    batches = [r["batch"] for r in parsed.select("batch").distinct().collect()]
    return store.replay_batches(spark, store_root, read_name_store(spark, tables_dir), parsed, batches)


def app_dict_load_changes(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every load batch in ascending order and report the app ids that each one added or renamed.

    Batches that a kept store holds already change nothing and give no rows.
    """
    store_root = store_root or fresh_dir(spark, "app_name_store")
    base, parsed = read_name_store(spark, tables_dir), app_dict_parse(spark, tables_dir, "drop")
    changes = spark.createDataFrame([], "batch int, appid string, change string, old_name string, new_name string")
    for batch in sorted(r["batch"] for r in parsed.select("batch").distinct().collect()):
        before = store.current_store(spark, store_root, base)[1]
        after = store.load_batch(spark, store_root, base, batch, parsed.where(F.col("batch") == batch))
        changes = changes.unionByName(store.store_changes(before, after).withColumn("batch", F.lit(batch)))
    return changes


# DuckDB restatements.  Dictionary lines split at ':' keeping empty parts.
_PARSED_SQL = """
SELECT seq, batch, string_split(line, ':')[1] AS appid, string_split(line, ':')[2] AS appname
FROM app_dict_lines WHERE contains(line, ':')
"""
APP_DICT_PARSE_SQL = _PARSED_SQL
APP_DICT_LATEST_SQL = f"""
SELECT appid, arg_max(appname, seq) AS appname, max(seq) AS seq FROM ({_PARSED_SQL}) GROUP BY appid
"""
APP_DICT_CONFLICTS_SQL = f"""
SELECT appid, count(*) AS n_lines, count(DISTINCT appname) AS n_names,
       list_sort(list_distinct(list(appname))) AS names
FROM ({_PARSED_SQL}) GROUP BY appid HAVING count(DISTINCT appname) >= 2
"""
APP_DICT_VALIDATE_SQL = f"""
WITH p AS (
  SELECT seq, batch, line, contains(line, ':') AS ok,
         CASE WHEN contains(line, ':') THEN string_split(line, ':')[1] END AS appid,
         CASE WHEN contains(line, ':') THEN string_split(line, ':')[2] END AS appname
  FROM app_dict_lines),
f AS (SELECT appid, min(seq) AS first_seq FROM p WHERE appid IS NOT NULL GROUP BY appid),
r AS (
  SELECT p.seq, p.batch, p.line,
    CASE WHEN NOT p.ok THEN 'no_colon'
         WHEN p.appid = '' THEN 'empty_id'
         WHEN regexp_matches(p.appid, '^\\s|\\s$') THEN 'white_space'
         WHEN len(string_split(p.line, ':')) > 2 THEN 'extra_colon'
         WHEN p.appname = '' THEN 'empty_name'
         WHEN f.first_seq < p.seq THEN 'repeated_id' END AS reason
  FROM p LEFT JOIN f ON p.appid = f.appid)
SELECT seq, batch, line, reason FROM r WHERE reason IS NOT NULL
"""
APP_DICT_STORE_LOAD_SQL = f"""
WITH l AS (SELECT appid, arg_max(appname, seq) AS appname FROM ({_PARSED_SQL}) WHERE batch = 0 GROUP BY appid)
SELECT appid, appname FROM app_name_store WHERE appid NOT IN (SELECT appid FROM l)
UNION ALL SELECT appid, appname FROM l
"""
APP_DICT_STORE_REPLAY_SQL = f"""
WITH l AS (SELECT appid, arg_max(appname, batch * 1000000000000 + seq) AS appname
           FROM ({_PARSED_SQL}) GROUP BY appid)
SELECT appid, appname FROM app_name_store WHERE appid NOT IN (SELECT appid FROM l)
UNION ALL SELECT appid, appname FROM l
"""
APP_DICT_LOAD_CHANGES_SQL = f"""
WITH named AS (
  SELECT -1 AS batch, appid, appname FROM app_name_store
  UNION ALL
  SELECT batch, appid, arg_max(appname, seq) FROM ({_PARSED_SQL}) GROUP BY batch, appid),
steps AS (
  SELECT batch, appid, appname AS new_name, lag(appname) OVER w AS old_name, row_number() OVER w AS step
  FROM named WINDOW w AS (PARTITION BY appid ORDER BY batch))
SELECT batch, appid, CASE WHEN step = 1 THEN 'added' ELSE 'renamed' END AS change, old_name, new_name
FROM steps WHERE batch >= 0 AND (step = 1 OR new_name IS DISTINCT FROM old_name)
"""
