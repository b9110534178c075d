"""Matching segments with acknowledgements, without a packet-to-packet join.

The definitions are theta self-joins per connection (``seqnum < acknum`` in
the other direction), which cost n^2 rows per connection. Here each is an
ordered scan over sequence-number positions (:mod:`flowgap.operators.scans`):
O(n log n), and a connection that holds most of the packets is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgap.operators.packets import remote_port
from flowgap.operators.scans import extremes_among, part_of
from flowgap.session import spread

KEYS = ["capture_id", "stream", "dir"]
MATCH_KEY = ["capture_id", "stream", "timestamp_us", "seqnum", "sent"]


def _told_and_asked(packets: DataFrame, tells: dict[str, Column], at: Column, asks: dict[str, Column]) -> DataFrame:
    """Each packet twice, for :func:`extremes_among`: as values ``tells`` at ``at``, and as a question ``asks``.

    ``asks`` has dir, pos and part; values count for the direction and position in ``at``.
    """
    told = F.struct(at["dir"].alias("dir"), at["pos"].alias("pos"), F.lit(None).cast("bigint").alias("part"),
                    *[value.alias(name) for name, value in tells.items()])
    asked = F.struct(*[asks[c].alias(c) for c in ("dir", "pos", "part")],
                     *[F.lit(None).cast("bigint").alias(name) for name in tells])
    return packets.select("capture_id", "stream", F.inline(F.array(told, asked)))


def _covering(packets: DataFrame, port: int | None, tells: dict[str, Column], largest: dict[str, bool],
              marks: dict[str, Column] | None = None) -> DataFrame:
    """Per distinct segment (``MATCH_KEY``), extremes of ``tells`` over the other side's packets with a higher ACK number.

    ``marks`` are further columns, each true where it holds for one of the packets that make up the segment.
    """
    marks = marks or {}
    segments = packets if port is None else packets.filter(remote_port() == F.lit(port))
    # Segments are dealt over parts by time, as many may share one number.
    part = part_of("timestamp_us")
    wanted = part if port is None else F.when(remote_port() == F.lit(port), part)
    rows = _told_and_asked(packets, tells, F.struct((~F.col("sent")).alias("dir"), F.col("acknum").alias("pos")),
                           {"dir": F.col("sent"), "pos": F.col("seqnum"), "part": wanted})
    found = extremes_among(rows, KEYS, largest, above=True).withColumnsRenamed({"dir": "sent", "pos": "seqnum"})
    place = ["capture_id", "stream", "sent", "seqnum", "part"]
    # Copies are dropped where the join needs the segments, so that these are shuffled and sorted once.
    in_time = Window.partitionBy(*place).orderBy("timestamp_us")
    before = F.lag(F.struct("timestamp_us")).over(in_time)
    alike = in_time.rangeBetween(Window.currentRow, Window.currentRow)
    dealt = spread(segments.select(*MATCH_KEY, part.alias("part"), *[mark.alias(name) for name, mark in marks.items()]), *place)
    once = dealt.select(
        *MATCH_KEY, "part", before.alias("_before"), *[F.max(name).over(alike).alias(name) for name in marks],
    ).filter(~F.col("_before").eqNullSafe(F.struct("timestamp_us")))
    return once.join(found, place).select(*MATCH_KEY, *tells, *marks)


def match_acks(packets: DataFrame, port: int | None = None) -> DataFrame:
    """For each segment, the earliest time the other side acknowledged beyond its sequence number.

    A candidate for segment s is any packet a of the same connection with
    ``a.sent != s.sent`` and ``s.seqnum < a.acknum`` (numeric, no wrap
    handling, ACK flag and time order not tested). ``ack_ts_us`` is the
    smallest candidate time; segments without a candidate are dropped. One
    row per distinct ``(capture_id, stream, timestamp_us, seqnum, sent)``.
    With ``port``, only segments whose remote port equals it are matched;
    candidates are still all packets. Stored copies of packets do not change
    the result.
    """
    return _covering(packets, port, {"ack_ts_us": F.col("timestamp_us")}, {"ack_ts_us": False})


def match_acks_marked(packets: DataFrame, port: int) -> DataFrame:
    """:func:`match_acks` of all segments, with ``at_port``: true for those that it returns with ``port``."""
    return _covering(packets, None, {"ack_ts_us": F.col("timestamp_us")}, {"ack_ts_us": False},
                     {"at_port": remote_port() == F.lit(port)})


def ack_envelope(packets: DataFrame) -> DataFrame:
    """Per segment, the smallest covering ACK number and the latest covering ACK time.

    Candidates as in :func:`match_acks` (no port test). Returns the
    ``match_acks`` key with ``min_acknum`` and ``last_ack_ts_us``.
    """
    return _covering(packets, None, {"min_acknum": F.col("acknum"), "last_ack_ts_us": F.col("timestamp_us")},
                     {"min_acknum": False, "last_ack_ts_us": True})


def last_ack(packets: DataFrame) -> DataFrame:
    """Per connection and ACK number, among ACK-flagged packets: the last one in file order.

    Expects distinct packets. Returns first_frame_no, last_frame_no, ack_sent,
    ack_ts_us (of the packet at last_frame_no) and n_packets. One aggregation
    with a partial (map-side) step, so a repeated ACK number costs one row
    per task before the shuffle.
    """
    return (
        packets.filter(F.col("ack"))
        .groupBy("capture_id", "stream", "acknum")
        .agg(
            F.min("frame_no").alias("first_frame_no"),
            F.max("frame_no").alias("last_frame_no"),
            F.max_by("sent", "frame_no").alias("ack_sent"),
            F.max_by("timestamp_us", "frame_no").alias("ack_ts_us"),
            F.count(F.lit(1)).alias("n_packets"),
        )
    )


def match_segments(packets: DataFrame, advances: DataFrame) -> DataFrame:
    """As-of match: for each ACK number, the last packet in file order of the other direction below it.

    Only ACK-flagged packets take part, on both sides. For each group of
    :func:`last_ack`, the match is the packet with ``sent != ack_sent`` and
    ``seqnum < acknum`` having the largest ``frame_no`` anywhere in the
    connection. ``advances`` (from :func:`flowgap.operators.gaps.sequence_advance`,
    with ``timestamp_us``) supplies the matched packet's columns, so that only
    frame numbers go through the match.
    Stored copies of packets do not change the result; ``advances`` must come from distinct packets.
    """
    acked = packets.filter(F.col("ack"))
    groups = last_ack(packets)
    rows = _told_and_asked(acked, {"seq_frame_no": F.col("frame_no")}, F.struct(F.col("sent").alias("dir"), F.col("seqnum").alias("pos")),
                           {"dir": ~F.col("sent"), "pos": F.col("acknum"), "part": F.lit(1).cast("bigint")})
    best = extremes_among(rows, KEYS, {"seq_frame_no": True}, above=False)
    matched = groups.join(
        best.select("capture_id", "stream", (~F.col("dir")).alias("ack_sent"), F.col("pos").alias("acknum"), "seq_frame_no"),
        ["capture_id", "stream", "ack_sent", "acknum"],
    ).select(
        "capture_id", "stream", "acknum", "first_frame_no", "ack_sent", "ack_ts_us", "seq_frame_no",
    )
    adv = advances.select(
        "capture_id", F.col("frame_no").alias("seq_frame_no"), "seqnum", F.col("timestamp_us").alias("seq_ts_us"),
        F.col("advance").alias("seqsize"))
    place = ["capture_id", "seq_frame_no"]
    return matched.join(spread(adv, *place), place, "left")


def unacked_segments(packets: DataFrame) -> DataFrame:
    """Sent packets that no received packet of their connection acknowledged beyond.

    A sent packet has a candidate exactly when the largest ACK number
    received on its connection exceeds its sequence number, so this is one
    per-connection aggregate and an equi-join, not a theta join.
    Expects distinct packets.
    """
    highest = (
        packets.filter(~F.col("sent"))
        .groupBy("capture_id", "stream")
        .agg(F.max("acknum").alias("_top"))
    )
    return (
        packets.filter(F.col("sent"))
        .join(highest, ["capture_id", "stream"], "left")
        .filter(F.col("_top").isNull() | (F.col("_top") <= F.col("seqnum")))
        .select("capture_id", "frame_no", "stream", "timestamp_us", "seqnum")
    )
