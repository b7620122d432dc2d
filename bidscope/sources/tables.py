"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table.

Job entry points take the folder as an argument; nothing here names a
particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.schema import LEGACY_LONGITUDE

BID_LOG = "bid_log"
BID_LOG_TEXT = "bid_log_text"
APP_DICT_LINES = "app_dict_lines"
APP_NAME_STORE = "app_name_store"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a table in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def log_parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingested (typed) log, naming field 22 ``longitude`` whatever the file calls it."""
    log = spark.read.parquet(path)
    if LEGACY_LONGITUDE in log.columns and "longitude" not in log.columns:
        log = log.withColumnRenamed(LEGACY_LONGITUDE, "longitude")
    return log


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log of a table folder."""
    return log_parquet_scan(spark, table_path(tables_dir, BID_LOG))


def read_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log lines of a table folder: line_id, src_file, arrived_at, line."""
    return read_table(spark, tables_dir, BID_LOG_TEXT)


def read_dict_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw app dictionary lines of a table folder: seq, batch, line."""
    return read_table(spark, tables_dir, APP_DICT_LINES)


def read_name_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app-name store of a table folder: appid, appname."""
    return read_table(spark, tables_dir, APP_NAME_STORE)
