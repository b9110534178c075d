"""Packet-level operators: de-duplication, projections and simple restrictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgap.session import spread

PACKET_KEY = ["capture_id", "frame_no"]
CONNECTION = ["capture_id", "stream"]


def distinct_packets(packets: DataFrame, key: list[str] = PACKET_KEY) -> DataFrame:
    """Drop stored copies of packet rows.

    A packet is identified by ``(capture_id, frame_no)``; rows equal in that
    key are copies of one another, so comparing the key equals a whole-row
    distinct while hashing two longs instead of twelve columns.
    The shuffle spreads a large capture over all tasks because ``frame_no``
    is part of the key.

    Copies are rare, so rows are dealt out before they are compared. An
    aggregate would first sort each input file by itself, to drop next to
    nothing, in memory that grows with the file.
    """
    copies = Window.partitionBy(*key).orderBy("frame_no")
    return spread(packets, *key).withColumn("_copy", F.lag(F.lit(1)).over(copies)).filter("_copy is null").drop("_copy")


def remote_port(sent: Column | str = "sent") -> Column:
    """The far end's port: destination port of a sent packet, source port of a received one."""
    s = F.col(sent) if isinstance(sent, str) else sent
    return F.when(s, F.col("dst_port")).otherwise(F.col("src_port"))


def service_port(packets: DataFrame, port: int = 1024) -> DataFrame:
    """Packets whose remote port is the measured service port; null ports never match."""
    return packets.withColumn("remote_port", remote_port()).filter(F.col("remote_port") == F.lit(port))


def project_packets(packets: DataFrame) -> DataFrame:
    """Packets for the reduction step: addresses dropped, ports kept for the service-port test."""
    return packets.drop("src", "dst")


def select_packets(
    packets: DataFrame,
    stream: int | None = None,
    sent: bool | None = None,
    ack_only: bool = False,
) -> DataFrame:
    """Restrict to one connection number (in every capture), one direction and/or ACK-flagged packets."""
    out = packets
    if stream is not None:
        out = out.filter(F.col("stream") == F.lit(stream))
    if sent is not None:
        out = out.filter(F.col("sent") == F.lit(sent))
    if ack_only:
        out = out.filter(F.col("ack"))
    return out


def ordered_preview(packets: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` distinct packets in connection and time order, for inspection.

    Rows may be stored more than once. Each task keeps only its first few rows
    (a top-k), and copies are removed among those that are left, so the packet
    table is neither sorted nor shuffled. Where copies leave too few rows, more are taken.
    """
    order = ["capture_id", "stream", "timestamp_us", "frame_no"]
    taken = 2 * n
    while True:
        first = packets.orderBy(*order).limit(taken)
        rows, different = first.agg(F.count("*"), F.count_distinct(F.struct(*packets.columns))).first()
        if different >= n or rows < taken:
            return first.distinct().orderBy(*order).limit(n)
        taken *= 4
