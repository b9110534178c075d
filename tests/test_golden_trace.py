"""A hand-built 14-packet connection whose results were worked out by hand.

Sent packets go from 10.0.0.2:40000 to 10.0.0.10:1024, received packets the
other way; the ACK flag is always set. The trace exercises numeric (not
text) comparison, strict coverage, cumulative and duplicate ACKs, a
retransmission matching an earlier ACK and a segment never acknowledged.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowgap.operators import gaps as G
from flowgap.operators import matching as M

# (frame_no, ts_us, sent, seqnum, acknum)
TRACE = [
    (0, 0, True, 900, 50), (1, 100, True, 1000, 50), (2, 200, True, 1100, 50), (3, 300, True, 1200, 50),
    (4, 450, True, 1400, 50), (5, 500, False, 50, 1000), (6, 650, False, 50, 1200), (7, 900, False, 50, 1400),
    (8, 950, False, 50, 1400), (9, 1000, True, 1200, 50), (10, 1100, True, 1500, 50), (11, 1200, False, 50, 1500),
    (12, 1300, True, 1700, 50), (13, 1500, False, 50, 1700),
]


@pytest.fixture(scope="module")
def trace(spark):
    rows = []
    for frame, ts, sent, seq, ack in TRACE:
        src, dst, sp, dp = ("10.0.0.2", "10.0.0.10", 40000, 1024) if sent else ("10.0.0.10", "10.0.0.2", 1024, 40000)
        rows.append((1, frame, ts, 0, sent, seq, True, ack, src, dst, sp, dp))
    schema = ("capture_id bigint, frame_no bigint, timestamp_us bigint, stream bigint, sent boolean, seqnum bigint, "
              "ack boolean, acknum bigint, src string, dst string, src_port int, dst_port int")
    # Stored copies of two rows must not change any result.
    return spark.createDataFrame(rows + rows[3:5], schema)


def test_match_acks(trace):
    got = sorted((r.timestamp_us, r.seqnum, r.ack_ts_us) for r in M.match_acks(trace, 1024).filter("sent").collect())
    assert got == [(0, 900, 500), (100, 1000, 650), (200, 1100, 650), (300, 1200, 900), (450, 1400, 1200),
                   (1000, 1200, 900), (1100, 1500, 1500)]


def test_backward_gaps(trace):
    got = [
        (r.seqlength, r.gin_us, r.gack_us)
        for r in G.backward_gaps(M.match_acks(trace, None)).orderBy("timestamp_us", "seqnum").collect()
    ]
    assert got == [(0, 0, 0), (100, 100, 150), (100, 100, 0), (100, 100, 250), (200, 150, 300),
                   (-200, 550, -300), (300, 100, 600)]


def test_sequence_advance(trace):
    pk = trace.dropDuplicates(["capture_id", "frame_no"])
    got = [r.advance for r in G.sequence_advance(pk).orderBy("frame_no").collect()]
    assert got == [None, 100, 100, 100, 200, None, 0, 0, 0, -200, 300, 0, 200, 0]


def test_match_segments_and_ack_pair_gaps(trace):
    pk = trace.dropDuplicates(["capture_id", "frame_no"])
    pairs = M.match_segments(pk, G.sequence_advance(pk, carry=("timestamp_us",)))
    got = sorted((r.acknum, r.ack_ts_us, r.seq_frame_no) for r in pairs.filter(~F.col("ack_sent")).collect())
    assert got == [(1000, 500, 0), (1200, 650, 2), (1400, 950, 9), (1500, 1200, 9), (1700, 1500, 10)]
    flow = G.ack_pair_gaps(pairs.filter(~F.col("ack_sent")))
    got = [(r.gin_us, r.gack_us) for r in flow.orderBy("first_frame_no").collect()]
    assert got == [(None, None), (200, 150), (800, 300), (0, 250), (100, 300)]


def test_unacked(trace):
    pk = trace.dropDuplicates(["capture_id", "frame_no"])
    got = [r.frame_no for r in M.unacked_segments(pk).collect()]
    assert got == [12]
