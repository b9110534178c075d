"""Packet-level jobs: restrictions, keys, directions, connection table and the ACK-driven variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.functions.experiment import parent_dir
from flowgap.operators import connections as C
from flowgap.operators import gaps as G
from flowgap.operators import matching as M
from flowgap.operators import packets as P
from flowgap.session import output_dir
from flowgap.sources import tables
from flowgap.sources.catalog import distinct_captures, experiment_params
from flowgap.sources.interfaces import local_address as _local_address

PACKETS = tables.PACKET_COLUMNS


def distinct(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct packet rows (stored copies removed), optionally pruned to ``columns``."""
    cols = columns or PACKETS
    need = sorted(set(cols) | {"capture_id", "frame_no"}, key=PACKETS.index)
    return P.distinct_packets(tables.packets(spark, data_dir, need)).select(*cols)


def dedupe_packets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per capture: stored rows, distinct rows and removed copies; writes the distinct rows as Parquet.

    Copies are whole-row duplicates (nulls compare equal), as for ``dropDuplicates()`` over every column.
    """
    out = out_dir or output_dir(spark, "dedupe_packets", data_dir)
    pk = tables.packets(spark, data_dir, PACKETS)
    clean = P.distinct_packets(pk, PACKETS)
    clean.write.mode("overwrite").parquet(f"{out}/packets")
    stored = pk.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_rows"))
    kept = spark.read.parquet(f"{out}/packets").groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    return stored.join(kept, "capture_id").select(
        "capture_id", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_removed")
    )


def project_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct packets without addresses; ports kept for the service-port test."""
    return P.project_packets(distinct(spark, data_dir))


def service_port(spark: SparkSession, data_dir: str, port: int = 1024) -> DataFrame:
    """Distinct packets whose remote port is ``port``, with that remote port."""
    return P.service_port(distinct(spark, data_dir), port).select(
        "capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "ack", "acknum", "remote_port"
    )


def select_packets(spark: SparkSession, data_dir: str, stream: int | None = None, sent: bool | None = None,
                   ack_only: bool = False) -> DataFrame:
    """Distinct packets of one connection number, one direction and/or with the ACK flag."""
    return P.select_packets(distinct(spark, data_dir), stream, sent, ack_only)


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct packets in connection and time order."""
    cols = ["capture_id", "stream", "timestamp_us", "frame_no", "sent", "seqnum", "acknum"]
    return P.ordered_preview(tables.packets(spark, data_dir, cols), n)


def connection_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct packet, its direction-free endpoint pair."""
    pk = distinct(spark, data_dir, ["capture_id", "frame_no", "src", "dst", "src_port", "dst_port"])
    return C.with_connection_key(pk).select("capture_id", "frame_no", *C.ENDPOINTS)


def _capture_local_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = distinct_captures(tables.capture_files(spark, data_dir)).select(
        "capture_id", parent_dir(F.col("path")).alias("experiment_dir")
    )
    return caps.join(_local_address(tables.interface_listings(spark, data_dir)), "experiment_dir", "left").select(
        "capture_id", "local_ip"
    )


def packet_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed direction per packet (local address, else lower endpoint) and agreement with the stored one."""
    pk = distinct(spark, data_dir, ["capture_id", "frame_no", "sent", "src", "dst", "src_port", "dst_port"])
    keyed = C.with_connection_key(pk).join(_capture_local_ip(spark, data_dir), "capture_id", "left")
    new = C.direction(F.col("local_ip"))
    return keyed.select(
        "capture_id", "frame_no", "local_ip", new.alias("new_sent"), F.col("sent").alias("stored")
    ).select("capture_id", "frame_no", "local_ip", F.col("new_sent").alias("sent"),
             (F.col("new_sent") == F.col("stored")).alias("agrees"))


def connection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per connection: endpoints, packet counts, time span and service port."""
    pk = C.with_connection_key(distinct(spark, data_dir)).withColumn("remote_port", P.remote_port())
    first = F.min(F.struct("frame_no", *C.ENDPOINTS, "remote_port"))
    return pk.groupBy("capture_id", "stream").agg(
        first.alias("f"),
        F.count(F.lit(1)).alias("n_packets"),
        F.count_if(F.col("sent")).alias("n_sent"),
        F.count_if(F.col("ack")).alias("n_ack"),
        F.min("timestamp_us").alias("first_ts_us"),
        F.max("timestamp_us").alias("last_ts_us"),
    ).select(
        "capture_id", "stream", *[F.col(f"f.{c}").alias(c) for c in C.ENDPOINTS],
        "n_packets", "n_sent", "n_ack", "first_ts_us", "last_ts_us", F.col("f.remote_port").alias("service_port"),
    )


def sequence_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection and direction in file order: how far the sequence number moved."""
    return G.sequence_advance(distinct(spark, data_dir, ["capture_id", "frame_no", "stream", "sent", "seqnum"]))


def sequence_wraps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and directions whose sequence numbers wrap past 2^32 (advance below -2^31)."""
    adv = sequence_advance(spark, data_dir).filter(F.col("advance") < F.lit(-(1 << 31)))
    return adv.groupBy("capture_id", "stream", "sent").agg(
        F.count(F.lit(1)).alias("n_wraps"), F.min("frame_no").alias("first_wrap_frame_no")
    )


def repeated_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retransmissions and duplicate ACKs: packets repeating both sequence and ACK numbers."""
    pk = distinct(spark, data_dir, ["capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "acknum"])
    return (
        pk.groupBy("capture_id", "stream", "sent", "seqnum", "acknum")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("frame_no").alias("first_frame_no"), F.max("frame_no").alias("last_frame_no"),
            F.min("timestamp_us").alias("first_ts_us"), F.max("timestamp_us").alias("last_ts_us"),
        )
        .filter(F.col("n_copies") >= 2)
    )


def unacked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent packets never acknowledged beyond their sequence number."""
    return M.unacked_segments(
        distinct(spark, data_dir, ["capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "acknum"])
    )


def last_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection and ACK number: the last ACK-flagged packet carrying it, in file order."""
    return M.last_ack(distinct(spark, data_dir, ["capture_id", "frame_no", "timestamp_us", "stream", "sent",
                                                 "ack", "acknum"]))


def _match_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "ack", "acknum"]
    # Copies do not change the match, so only the advances pay for removing them.
    packets = tables.packets(spark, data_dir, columns)
    return M.match_segments(packets, G.distinct_sequence_advance(packets, carry=("timestamp_us",)))


def match_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of match per ACK number: the last earlier-or-later packet of the other direction below it."""
    return _match_segments(spark, data_dir).select(
        "capture_id", "stream", "acknum", "ack_sent", "ack_ts_us", "seq_frame_no", "seqnum", "seq_ts_us", "seqsize"
    )


def ack_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACK-driven variant: matched ACK pairs with send and ACK gaps between consecutive ACK numbers."""
    pairs = _match_segments(spark, data_dir).select(
        "capture_id", "stream", "acknum", "first_frame_no", "ack_sent", "ack_ts_us", "seqnum", "seq_ts_us", "seqsize"
    )
    return G.ack_pair_gaps(pairs)


def ack_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft variant: smallest covering ACK number and latest covering ACK time per segment, with gaps."""
    pk = tables.packets(spark, data_dir, ["capture_id", "stream", "timestamp_us", "sent", "seqnum", "acknum"])
    return G.envelope_gaps(M.ack_envelope(pk)).select(
        "capture_id", "stream", "timestamp_us", "seqnum", "sent", "min_acknum", "last_ack_ts_us", "gin_us", "gack_us"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link speed: captures, connections, distinct ACK numbers and distinct packets.

    Counts are built from pre-aggregated tables (per connection, per ACK
    number) rather than several distinct aggregates over the packets.
    """
    pk = distinct(spark, data_dir, ["capture_id", "frame_no", "stream", "ack", "acknum"])
    lbw = experiment_params(tables.capture_files(spark, data_dir)).select("capture_id", "lbw")
    conns = pk.groupBy("capture_id", "stream").agg(F.count(F.lit(1)).alias("n")).join(lbw, "capture_id", "left")
    per_link = conns.groupBy("lbw").agg(
        F.count_distinct("capture_id").alias("n_captures"),
        F.count(F.lit(1)).alias("n_streams"),
        F.sum("n").alias("n_packets"),
    )
    acks = (
        pk.filter(F.col("ack")).select("capture_id", "stream", "acknum").distinct()
        .groupBy("capture_id").agg(F.count(F.lit(1)).alias("n"))
        .join(lbw, "capture_id", "left").groupBy("lbw").agg(F.sum("n").alias("n_ack_numbers"))
        .withColumnRenamed("lbw", "_lbw")
    )
    return per_link.join(acks, per_link["lbw"].eqNullSafe(acks["_lbw"]), "left").select(
        "lbw", "n_captures", "n_streams", F.coalesce("n_ack_numbers", F.lit(0)).alias("n_ack_numbers"),
        "n_packets",
    )
