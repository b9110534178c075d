"""Readers for the stored tables a measurement campaign produces.

Each table is one Parquet dataset under a data folder. Readers select only the
columns a job needs, so Parquet scans stay pruned; filters applied downstream
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PACKET_COLUMNS = [
    "capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum",
    "ack", "acknum", "src", "dst", "src_port", "dst_port",
]

PACKETS_SCHEMA = (
    "capture_id bigint, frame_no bigint, timestamp_us bigint, stream bigint, "
    "sent boolean, seqnum bigint, ack boolean, acknum bigint, src string, "
    "dst string, src_port int, dst_port int"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def packets(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded packet rows, one per TCP packet (may hold stored copies)."""
    return read_table(spark, data_dir, "packets", columns)


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of capture files: capture_id, path, size_bytes, modified_at."""
    return read_table(spark, data_dir, "capture_files")


def pcap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pcap capture files not yet decoded: capture_id, path, content."""
    return read_table(spark, data_dir, "pcap_files")


def capture_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pcap files too large for one value, in numbered pieces: capture_id, path, piece_no, content."""
    return read_table(spark, data_dir, "capture_pieces")


def packet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet CSV exports, one row per data line, all fields as text."""
    return read_table(spark, data_dir, "packet_exports")


def stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-connection summaries written by earlier runs."""
    return read_table(spark, data_dir, "stream_summaries")


def interface_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ifconfig listing of each experiment directory."""
    return read_table(spark, data_dir, "interface_listings")
