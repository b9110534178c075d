"""Streaming ingest of raw captures, exactly once across restarts.

New pcap-file rows (``capture_id, path, content``) arriving as Parquet files
in a source folder are decoded per micro-batch and appended to a Parquet
packet table. Each micro-batch writes its own ``batch=<id>`` folder in
overwrite mode, so a batch replayed after a failure replaces its earlier
partial output instead of adding to it; the stream's checkpoint records which
source files were processed, so a restart decodes only new files. A capture
file is one row, so a file is always decoded whole within one batch, and
connection numbering (per file) needs nothing from other batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgap.plans.ingest import decode, read_records
from flowgap.sources import tables

PCAP_SCHEMA = "capture_id bigint, path string, content binary"


def run_ingest(spark: SparkSession, source_dir: str, listings: DataFrame, sink_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file available in ``source_dir`` now, then stop (restartable from the checkpoint)."""
    reader = spark.readStream.schema(PCAP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decode(read_records(batch), listings).write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    query = (
        files.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The packet table written by :func:`run_ingest`."""
    return spark.read.schema(f"{tables.PACKETS_SCHEMA}, batch bigint").parquet(sink_dir).select(
        *tables.PACKET_COLUMNS
    )
