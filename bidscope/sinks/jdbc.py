"""Database report tables over JDBC, with connection settings from configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Session settings read by :func:`jdbc_settings`.
CONF_PREFIX = "spark.bidscope.jdbc."


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    properties: dict[str, str]


def jdbc_settings(spark: SparkSession, prefix: str = CONF_PREFIX) -> JdbcSettings | None:
    """Connection settings from the session: ``<prefix>url`` plus optional ``user``,
    ``password`` and ``driver``.  None when no URL is configured."""
    url = spark.conf.get(prefix + "url", None)
    if not url:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(prefix + key, None)
        if value:
            props[key] = value
    return JdbcSettings(url, props)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` with the report: drop (or truncate), create, batched inserts from each task."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties)
