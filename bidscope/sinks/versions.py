"""Tables kept as numbered versions, so that jobs that write at the same time never lose each other's work.

Each version is a folder ``version=<n>`` of Parquet files.  It is written under another
name and then renamed.  The rename fails if the number is taken, so of two jobs that
build on the same version only one gets the next number; the other one sees that
and builds on the new version instead.  A job that stops early leaves a folder that no
reader looks at.  Nothing is ever overwritten or deleted.

The file system has to refuse a rename onto an existing folder, as HDFS and
local disks do.  Plain object stores need a connector that gives this guarantee.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

_NOTE = re.compile(r"/version=(\d+)/_note-([^/]*)$")


@dataclass(frozen=True)
class Version:
    """A finished version: its number, its folder, and a short note on what it holds."""

    number: int
    path: str
    note: str


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def versions(spark: SparkSession, root: str) -> list[Version]:
    """The finished versions under ``root``, oldest first (file names only)."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/version=*/_note-*")
    found = []
    for status in fs.globStatus(pattern) or []:
        path = status.getPath().toString()
        if match := _NOTE.search(path):
            found.append(Version(int(match.group(1)), path.rsplit("/", 1)[0], match.group(2)))
    return sorted(found, key=lambda v: v.number)


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False if the target exists already."""
    fs, jsource = _fs(spark, source)
    _, jtarget = _fs(spark, target)
    if fs.getScheme() == "file":
        try:
            os.rename(*(unquote(urlparse(fs.makeQualified(p).toUri().toString()).path) for p in (jsource, jtarget)))
        except OSError:
            if fs.exists(jtarget):
                return False
            raise
        return True
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(jsource), fs.makeQualified(jtarget), options)
    except Exception:
        if fs.exists(jtarget):
            return False
        raise
    return True


def add_version(
    spark: SparkSession, root: str, build: Callable[[list[Version]], tuple[DataFrame, str] | None],
    partition_by: Sequence[str] = (),
) -> Version | None:
    """Write the next version and return it.

    ``build`` gets the finished versions and returns the new one's rows and note, or None if there is nothing
    to do.  It is called again if another job finished a version in the meantime.
    """
    root = root.rstrip("/")
    while True:
        finished = versions(spark, root)
        if (built := build(finished)) is None:
            return None
        rows, note = built
        draft = f"{root}/draft-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(draft)
        fs, marker = _fs(spark, f"{draft}/_note-{note}")
        fs.create(marker, False).close()
        number = finished[-1].number + 1 if finished else 0
        if _rename(spark, draft, f"{root}/version={number}"):
            return Version(number, f"{root}/version={number}", note)
