"""Plan shape: no packet-to-packet join, no unpartitioned window, pruned scans."""

from __future__ import annotations

from flowgap.plans import reduction


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_has_no_theta_join_or_global_window(spark, sf0001):
    text = plan_text(reduction.forward_summary_rows(
        reduction._packets(spark, sf0001), spark.read.parquet(f"{sf0001}/capture_files.parquet")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition"):
        assert bad not in text
    assert "Window" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = reduction.match_acks(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in text.split("\n") if "ReadSchema: " in line]
    assert schemas
    for schema in schemas:
        assert "src:string" not in schema and "dst:string" not in schema
