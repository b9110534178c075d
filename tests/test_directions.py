"""Recomputed packet directions against a plain computation on the odd tables."""

from __future__ import annotations

from flowgap.plans import catalog, packets


def test_packet_direction_matches_plain_computation(spark, odd):
    local_by_dir = {r.experiment_dir: r.local_ip for r in catalog.local_address(spark, odd).collect()}
    local_by_capture = {}
    for r in spark.read.parquet(f"{odd}/capture_files.parquet").collect():
        local_by_capture[r.capture_id] = local_by_dir.get(r.path.rsplit("/", 1)[0])
    want = {}
    for p in spark.read.parquet(f"{odd}/packets.parquet").dropDuplicates(["capture_id", "frame_no"]).collect():
        local = local_by_capture.get(p.capture_id)
        if p.src is None:
            sent = None
        elif local is not None:
            sent = p.src == local
        elif None in (p.dst, p.src_port, p.dst_port):
            sent = None
        else:
            sent = (p.src, p.src_port) <= (p.dst, p.dst_port)
        want[(p.capture_id, p.frame_no)] = (local, sent, None if sent is None else sent == p.sent)
    got = {(r.capture_id, r.frame_no): (r.local_ip, r.sent, r.agrees)
           for r in packets.packet_direction(spark, odd).collect()}
    assert got == want
