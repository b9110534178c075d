"""The two-level ordered scans against direct computations on random data with many ties."""

from __future__ import annotations

import random

from flowgap.operators.gaps import distinct_sequence_advance, sequence_advance
from flowgap.operators.matching import match_acks, match_acks_marked
from flowgap.operators.scans import PARTS, extreme_beyond, extremes_beyond, neighbour, part_of, running_index
from pyspark.sql import functions as F


def test_extreme_beyond_matches_brute_force(spark):
    rng = random.Random(1)
    values = [(rng.randint(0, 2), rng.randint(0, 300_000), rng.randint(0, 50)) for _ in range(800)]
    queries = [(rng.randint(0, 2), rng.randint(0, 300_000)) for _ in range(300)] + [(k, p) for k, p, _ in values[:50]]
    vdf = spark.createDataFrame(values, "k bigint, pos bigint, value bigint")
    qdf = spark.createDataFrame(queries, "k bigint, pos bigint")
    for above, largest in [(True, False), (False, True), (True, True), (False, False)]:
        # Small buckets so that most answers cross bucket edges.
        got = {(r.k, r.pos): r.result for r in
               extreme_beyond(vdf, qdf, ["k"], above=above, largest=largest, bucket_bits=6).collect()}
        want = {}
        for k, p in set(queries):
            cands = [v for kk, pp, v in values if kk == k and (pp > p if above else pp < p)]
            if cands:
                want[(k, p)] = max(cands) if largest else min(cands)
        assert got == want


def test_neighbour_matches_lead_and_lag(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 3), i, rng.randint(0, 5000), rng.randint(-9, 9)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, t bigint, v bigint")
    for following in (True, False):
        got = {r.id: r.nb_v for r in neighbour(df, ["k"], ["t", "id"], ["v"], F.shiftright("t", 7),
                                               following=following, prefix="nb_").collect()}
        want = {}
        for k in range(4):
            seq = sorted((t, i, v) for kk, i, t, v in rows if kk == k)
            for j, (_t, i, _v) in enumerate(seq):
                other = j + 1 if following else j - 1
                want[i] = seq[other][2] if 0 <= other < len(seq) else None
        assert got == want


def test_running_index(spark):
    rows = [(k, o) for k in range(3) for o in random.Random(k).sample(range(100_000), 400)]
    df = spark.createDataFrame(rows, "k bigint, o bigint")
    got = {(r.k, r.o): r._index for r in running_index(df, ["k"], "o", bucket_bits=5).collect()}
    for k in range(3):
        for idx, o in enumerate(sorted(o for kk, o in rows if kk == k)):
            assert got[(k, o)] == idx


def test_shared_position_is_dealt_over_parts(spark):
    # One sequence number fills most of a connection, as on the side that only acknowledges.
    rows = [(1, 0, t, False, 7, 50, 1024, 9) for t in range(2000)] + [(1, 0, 3000 + i, True, i, 5 + i, 9, 1024) for i in range(30)]
    packets = spark.createDataFrame(rows, "capture_id bigint, stream bigint, timestamp_us bigint, sent boolean, "
                                          "seqnum bigint, acknum bigint, src_port int, dst_port int")
    got = {(r.timestamp_us, r.seqnum, r.sent): r.ack_ts_us for r in match_acks(packets).collect()}
    want = {}
    for _, _, t, sent, seq, *_ in rows:
        covering = [r[2] for r in rows if r[3] != sent and r[5] > seq]
        if covering:
            want[t, seq, sent] = min(covering)
    assert got == want and len(got) == 2030
    sizes = [r["count"] for r in packets.filter("seqnum = 7").groupBy(part_of("timestamp_us")).count().collect()]
    assert len(sizes) == PARTS and max(sizes) < 80


def test_copies_are_removed_where_advances_are_taken(spark, tmp_path, capsys):
    rows = [(1, i, i % 2, i % 3 == 0, i * i, 10 * i) for i in range(40)]
    packets = spark.createDataFrame(rows, "capture_id bigint, frame_no bigint, stream bigint, sent boolean, seqnum bigint, timestamp_us bigint")
    packets.union(packets.filter("frame_no % 5 < 2")).write.parquet(f"{tmp_path}/packets")
    stored = spark.read.parquet(f"{tmp_path}/packets")
    found = distinct_sequence_advance(stored, 3, ("timestamp_us",))
    assert sorted(map(str, found.collect())) == sorted(map(str, sequence_advance(packets, 3, ("timestamp_us",)).collect()))
    found.explain()
    assert not [x for x in capsys.readouterr().out.splitlines() if "hashpartitioning(" in x and "frame_no" in x]


def test_several_extremes_take_one_scan(spark):
    values = spark.createDataFrame([(k, p, p, (p * 37) % 101) for k in (1, 2) for p in range(0, 90, 7)], "k int, pos bigint, low bigint, high bigint")
    queries = spark.range(0, 95, 2).selectExpr("1 as k", "id as pos")
    both = extremes_beyond(values, queries, ["k"], {"low": False, "high": True}, above=True, bucket_bits=4)
    want = [(1, p, min(x for x in range(0, 90, 7) if x > p), max(x * 37 % 101 for x in range(0, 90, 7) if x > p)) for p in range(0, 84, 2)]
    assert sorted(map(tuple, both.collect())) == want


def test_one_match_tells_the_segments_of_a_port(spark):
    rows = [(1, 0, t, t % 3 > 0, 9 * t % 40, t, *((1024, 7) if t % 2 else (7, 1024))) for t in range(60)]
    packets = spark.createDataFrame(rows + rows[:20], "capture_id bigint, stream bigint, timestamp_us bigint, sent boolean, "
                                                      "seqnum bigint, acknum bigint, src_port int, dst_port int")
    marked = match_acks_marked(packets, 1024)
    assert sorted(marked.drop("at_port").collect()) == sorted(match_acks(packets).collect())
    one = sorted(marked.filter("at_port").drop("at_port").collect())
    assert one == sorted(match_acks(packets, 1024).collect()) and 0 < len(one) < marked.count()
