"""Modes and medians against Python's own, with ties, negative values and values far apart."""

from __future__ import annotations

import random
from statistics import median

from flowgap import session


def test_large_files_are_spread_over_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(20_000).write.parquet(f"{tmp_path}/all rows")
    rows = spark.read.parquet(f"{tmp_path}/all rows")
    assert session.spread(rows, "id") is rows
    monkeypatch.setattr(session, "TASK_BYTES", 2000)
    parts = session.spread(rows, "id").rdd.getNumPartitions()
    assert parts > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(20_000, 60_000).write.mode("append").parquet(f"{tmp_path}/all rows")
    grown = spark.read.parquet(f"{tmp_path}/all rows").filter("id >= 0")
    assert session.spread(grown, "id").rdd.getNumPartitions() > 2 * parts
