"""Gap series: differences between consecutive matched segments or packets.

Three variants exist and give different answers on purpose:

* forward gaps (main reduction): next minus current, both directions
  interleaved, in (time, sequence, direction) order, positive rows only;
* one-way forward gaps: the same within one direction, so the two sequence
  spaces of a connection are never subtracted from each other;
* backward gaps (sent segments only): current minus previous, zeros on the
  first row, nothing filtered.

All use :func:`flowgap.operators.scans.neighbour`, so a long connection is
cut into time slices rather than sorted in one task. Values stay integer
microseconds and bytes; conversion to seconds happens last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgap.operators.scans import FRAME_BUCKET_BITS, TIME_BUCKET_BITS, neighbour
from flowgap.session import spread

CONNECTION = ["capture_id", "stream"]
DIFFS = ["seqlength", "gin_us", "gack_us"]


def forward_gaps(matched: DataFrame, time_bucket_bits: int = TIME_BUCKET_BITS) -> DataFrame:
    """Next minus current seqnum, timestamp and ACK time, keeping rows where all three are > 0.

    Rows of a connection are ordered by ``(timestamp_us, seqnum, sent)``,
    which is unique after matching. The last row of a connection has no next
    row and is dropped.
    """
    nxt = neighbour(
        matched, CONNECTION, ["timestamp_us", "seqnum", "sent"], ["seqnum", "timestamp_us", "ack_ts_us"],
        F.shiftright("timestamp_us", time_bucket_bits), following=True, prefix="next_",
    )
    return (
        nxt.withColumn("seqlength", F.col("next_seqnum") - F.col("seqnum"))
        .withColumn("gin_us", F.col("next_timestamp_us") - F.col("timestamp_us"))
        .withColumn("gack_us", F.col("next_ack_ts_us") - F.col("ack_ts_us"))
        .filter((F.col("seqlength") > 0) & (F.col("gin_us") > 0) & (F.col("gack_us") > 0))
        .drop("next_seqnum", "next_timestamp_us", "next_ack_ts_us")
    )


def forward_gaps_one_way(matched: DataFrame, direction: str, time_bucket_bits: int = TIME_BUCKET_BITS) -> DataFrame:
    """Forward gaps within one direction only (``'sent'`` or ``'received'``)."""
    if direction not in ("sent", "received"):
        raise ValueError("direction must be 'sent' or 'received'")
    one = matched.filter(F.col("sent") == F.lit(direction == "sent"))
    nxt = neighbour(
        one, CONNECTION, ["timestamp_us", "seqnum"], ["seqnum", "timestamp_us", "ack_ts_us"],
        F.shiftright("timestamp_us", time_bucket_bits), following=True, prefix="next_",
    )
    return (
        nxt.withColumn("direction", F.lit(direction))
        .withColumn("seqlength", F.col("next_seqnum") - F.col("seqnum"))
        .withColumn("gin_us", F.col("next_timestamp_us") - F.col("timestamp_us"))
        .withColumn("gack_us", F.col("next_ack_ts_us") - F.col("ack_ts_us"))
        .filter((F.col("seqlength") > 0) & (F.col("gin_us") > 0) & (F.col("gack_us") > 0))
        .select("capture_id", "stream", "direction", "timestamp_us", "seqnum", "ack_ts_us", *DIFFS)
    )


def backward_gaps(matched: DataFrame, time_bucket_bits: int = TIME_BUCKET_BITS) -> DataFrame:
    """Sent matched segments only: current minus previous, zeros on the first row, negatives kept.

    Rows of a connection are ordered by ``(timestamp_us, seqnum)``. The
    previous row's values are kept as ``prev_seqnum``, ``prev_ts_us`` and
    ``prev_ack_ts_us`` (null on the first row).
    """
    sent = matched.filter(F.col("sent")).select("capture_id", "stream", "timestamp_us", "seqnum", "ack_ts_us")
    prv = neighbour(
        sent, CONNECTION, ["timestamp_us", "seqnum"], ["seqnum", "timestamp_us", "ack_ts_us"],
        F.shiftright("timestamp_us", time_bucket_bits), following=False, prefix="prev_",
    )
    return prv.select(
        "capture_id", "stream", "timestamp_us", "seqnum", "ack_ts_us",
        "prev_seqnum",
        F.col("prev_timestamp_us").alias("prev_ts_us"),
        "prev_ack_ts_us",
        F.coalesce(F.col("seqnum") - F.col("prev_seqnum"), F.lit(0)).alias("seqlength"),
        F.coalesce(F.col("timestamp_us") - F.col("prev_timestamp_us"), F.lit(0)).alias("gin_us"),
        F.coalesce(F.col("ack_ts_us") - F.col("prev_ack_ts_us"), F.lit(0)).alias("gack_us"),
    )


def sequence_advance(packets: DataFrame, frame_bucket_bits: int = FRAME_BUCKET_BITS,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Per connection and direction in file order: seqnum minus the previous packet's (null first).

    Expects distinct packets. All packets take part, with or without the
    ACK flag; negative values (retransmissions, wrap-around) stay. ``carry``
    names further packet columns to keep.
    """
    base = packets.select("capture_id", "frame_no", "stream", "sent", "seqnum", *carry)
    prv = neighbour(
        base, ["capture_id", "stream", "sent"], ["frame_no"], ["seqnum"],
        F.shiftright("frame_no", frame_bucket_bits), following=False, prefix="prev_",
    )
    return prv.select(
        "capture_id", "frame_no", "stream", "sent", "seqnum", *carry,
        (F.col("seqnum") - F.col("prev_seqnum")).alias("advance"),
    )


def distinct_sequence_advance(packets: DataFrame, frame_bucket_bits: int = FRAME_BUCKET_BITS,
                              carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`sequence_advance` of packets that may be stored more than once.

    Copies are removed within the frame ranges that the advances are taken in,
    so that the packets are shuffled once for both.
    """
    keys = ["capture_id", "stream", "sent"]
    placed = packets.select("frame_no", *keys, "seqnum", *carry, F.shiftright("frame_no", frame_bucket_bits).alias("_range"))
    before = F.lag("frame_no").over(Window.partitionBy(*keys, "_range").orderBy("frame_no"))
    once = spread(placed, *keys, "_range").withColumn("_before", before).filter("_before is null or _before < frame_no").drop("_before")
    prv = neighbour(once, keys, ["frame_no"], ["seqnum"], F.col("_range"), following=False, prefix="prev_")
    return prv.select("capture_id", "frame_no", "stream", "sent", "seqnum", *carry,
                      (F.col("seqnum") - F.col("prev_seqnum")).alias("advance"))


def ack_pair_gaps(pairs: DataFrame, frame_bucket_bits: int = FRAME_BUCKET_BITS) -> DataFrame:
    """On ACK pairs ordered by the first frame of each ACK number: current minus previous times.

    Adds ``gin_us`` (segment time) and ``gack_us`` (ACK time), null on the
    first row of a connection.
    """
    prv = neighbour(
        pairs, CONNECTION, ["first_frame_no"], ["seq_ts_us", "ack_ts_us"],
        F.shiftright("first_frame_no", frame_bucket_bits), following=False, prefix="prev_",
    )
    return prv.withColumn("gin_us", F.col("seq_ts_us") - F.col("prev_seq_ts_us")).withColumn(
        "gack_us", F.col("ack_ts_us") - F.col("prev_ack_ts_us")
    ).drop("prev_seq_ts_us", "prev_ack_ts_us")


def envelope_gaps(envelope: DataFrame, time_bucket_bits: int = TIME_BUCKET_BITS) -> DataFrame:
    """On ACK-envelope rows ordered by (time, seqnum, sent): current minus previous times (null first)."""
    prv = neighbour(
        envelope, CONNECTION, ["timestamp_us", "seqnum", "sent"], ["timestamp_us", "last_ack_ts_us"],
        F.shiftright("timestamp_us", time_bucket_bits), following=False, prefix="prev_",
    )
    return prv.withColumn("gin_us", F.col("timestamp_us") - F.col("prev_timestamp_us")).withColumn(
        "gack_us", F.col("last_ack_ts_us") - F.col("prev_last_ack_ts_us")
    ).drop("prev_timestamp_us", "prev_last_ack_ts_us")
