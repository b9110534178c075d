"""The packet preview with rows that are stored many times."""

from __future__ import annotations

from flowgap.operators.packets import ordered_preview


def test_copies_do_not_take_places(spark):
    schema = "capture_id bigint, stream bigint, timestamp_us bigint, frame_no bigint"
    rows = [(1, 0, 5, 0)] * 40 + [(1, 0, 4, i) for i in range(3)] + [(0, 9, 9, 7)] * 9
    packets = spark.createDataFrame(rows, schema).repartition(4)
    want = sorted(set(rows))
    for n in (1, 2, 4, 5, 9):
        assert [tuple(r) for r in ordered_preview(packets, n).collect()] == want[:n]
    assert ordered_preview(packets.limit(0), 3).count() == 0
