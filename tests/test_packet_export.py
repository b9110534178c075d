"""CSV files of the stored packets."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowgap.plans.ingest import export_packet_csv


def test_exported_files_hold_each_packet_once_and_in_order(spark, tmp_path):
    # Made-up packets, each stored twice and in reverse order.
    rows = spark.range(6).select(
        F.lit(1).cast("bigint").alias("capture_id"), (5 - F.col("id")).alias("frame_no"), (50 - F.col("id")).alias("timestamp_us"),
        F.lit(0).cast("bigint").alias("stream"), F.lit(True).alias("sent"), F.col("id").alias("seqnum"), F.lit(True).alias("ack"),
        F.col("id").alias("acknum"))
    rows.union(rows).write.parquet(f"{tmp_path}/in/packets.parquet")
    spark.sql("select 1L capture_id, '/a/4000_1_2_3/x.pcap' path, 1L size_bytes, now() modified_at").write.parquet(
        f"{tmp_path}/in/capture_files.parquet")
    export_packet_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").count()
    (file,) = (tmp_path / "out").glob("batch=*/capture_id=1/*.csv")
    assert [line.split(",")[0] for line in file.read_text().splitlines()] == ["timestamp", *map(str, range(45, 51))]
