"""Removing stored copies of packets."""

from __future__ import annotations

from flowgap.operators.packets import distinct_packets


def test_files_are_not_sorted_before_packets_are_dealt_out(spark, tmp_path):
    rows = [(1, 0, "a"), (1, 0, "a"), (1, 1, None), (2, 0, "b"), (1, 1, None)]
    spark.createDataFrame(rows, "capture_id bigint, frame_no bigint, src string").write.parquet(f"{tmp_path}/packets")
    got = distinct_packets(spark.read.parquet(f"{tmp_path}/packets"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted({*rows}, key=str)
    plan = got._jdf.queryExecution().sparkPlan().toString() + got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
