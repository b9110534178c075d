"""Results do not depend on partitioning, row order or the other captures in the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from flowgap.operators.matching import match_acks
from flowgap.plans import reduction


def test_match_independent_of_partitioning_and_order(spark, odd):
    pk = reduction._packets(spark, odd)
    base = rows_of(match_acks(pk, 1024))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = pk.repartition(11).orderBy(F.rand(5))
        assert rows_of(match_acks(shuffled, 1024)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_one_capture_alone_gives_its_own_rows(spark, odd):
    pk = reduction._packets(spark, odd)
    captures = spark.read.parquet(f"{odd}/capture_files.parquet")
    full = reduction.forward_summary_rows(pk, captures)
    some = [r.capture_id for r in pk.select("capture_id").distinct().orderBy("capture_id").limit(3).collect()]
    alone = reduction.forward_summary_rows(pk.filter(F.col("capture_id").isin(some)), captures)
    assert rows_of(alone) == rows_of(full.filter(F.col("capture_id").isin(some)))
