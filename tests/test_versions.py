"""Versioned tables: exclusive numbers, also through a file system other than the local one."""

from __future__ import annotations

import os

from bidscope.sinks import versions as vs


def test_rename_never_replaces(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.versions.link./data", f"file://{scratch}")
    for n, root in enumerate((scratch, f"file://{scratch}", "viewfs://versions/data")):
        for name in ("one", "two"):
            os.makedirs(f"{scratch}/{name}{n}/part")
        assert vs._rename(spark, f"{root}/one{n}", f"{root}/version={n}")
        assert not vs._rename(spark, f"{root}/two{n}", f"{root}/version={n}")
        assert os.path.isdir(f"{scratch}/two{n}")
        assert os.listdir(f"{scratch}/version={n}") == ["part"]


def test_unfinished_versions_are_ignored(spark, scratch):
    root = f"{scratch}/table"
    assert vs.versions(spark, root) == []
    first = vs.add_version(spark, root, lambda earlier: (spark.range(3), f"after-{len(earlier)}"))
    spark.range(5).write.parquet(f"{root}/draft-stopped")
    second = vs.add_version(spark, root, lambda earlier: (spark.range(4), f"after-{len(earlier)}"))
    assert vs.add_version(spark, root, lambda earlier: None) is None
    assert [(v.number, v.note) for v in vs.versions(spark, root)] == [(0, "after-0"), (1, "after-1")]
    assert [spark.read.parquet(v.path).count() for v in (first, second)] == [3, 4]
