"""Packet archives of any length read back whole, in runs of bounded length."""

from __future__ import annotations

import io
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowgap.sources.npz import ELEMENTS_PER_FRAME, _decode_archives, _elements, read_npz

FIELDS = [("timestamp", "i8"), ("stream", "i8"), ("sent", "?"), ("seqnum", "i8"), ("ack", "?"), ("acknum", "i8"),
          ("src", "S15"), ("dst", "S15"), ("src_port", "i8"), ("dst_port", "i8")]


def made_up_array(length: int) -> np.ndarray:
    packets = np.zeros(length, FIELDS)
    packets["timestamp"] = np.arange(length) * 7
    packets["seqnum"] = (1 << 32) - 1 - np.arange(length)
    packets["sent"] = np.arange(length) % 2 == 0
    packets["src"] = np.where(np.arange(length) % 3 == 0, b"", b"10.0.0.1")
    packets["dst"] = b"192.168.100.200"
    packets["src_port"], packets["dst_port"] = 1024, 65535
    return packets


def test_long_short_and_empty_archives(spark, tmp_path):
    long = 2 * ELEMENTS_PER_FRAME + 5
    np.savez_compressed(tmp_path / "1.npz", packets=made_up_array(long), other=np.zeros(3))
    np.savez(tmp_path / "2.npz", packets=made_up_array(4))
    np.savez(tmp_path / "3.npz", packets=made_up_array(0))
    rows = read_npz(spark, str(tmp_path))
    counts = rows.groupBy("capture_id").agg(
        F.count("*"), F.count_distinct("frame_no"), F.max("frame_no"),
        F.count_if((F.col("timestamp_us") == F.col("frame_no") * 7) & (F.col("seqnum") == (1 << 32) - 1 - F.col("frame_no"))
                   & (F.col("sent") == (F.col("frame_no") % 2 == 0)) & ~F.col("ack")),
        F.count_if((F.col("frame_no") % 3 == 0) == F.col("src").isNull()), F.count("src_port"), F.count("dst_port"),
    ).collect()
    assert sorted(map(tuple, counts)) == [
        (1, long, long, long - 1, long, long, long - (long + 2) // 3, long), (2, 4, 4, 3, 4, 4, 2, 4)]
    assert [tuple(x)[6:] for x in rows.filter("capture_id = 2 and frame_no < 2").orderBy("frame_no").collect()] == [
        (False, 0, None, "192.168.100.200", None, 65535), (False, 0, "10.0.0.1", "192.168.100.200", 1024, 65535)]


def test_memory_stays_flat_as_an_archive_grows():
    peaks = []
    for length in (2 * ELEMENTS_PER_FRAME, 12 * ELEMENTS_PER_FRAME):
        packed = io.BytesIO()
        np.savez_compressed(packed, packets=np.zeros(length, FIELDS))
        content = packed.getvalue()
        tracemalloc.start()
        assert sum(len(x) for _, x in _elements(content)) == length
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_packed_archives_are_not_copied():
    length, stored = 24 * ELEMENTS_PER_FRAME, io.BytesIO()
    np.savez(stored, packets=np.zeros(length, FIELDS))
    batch = pa.RecordBatch.from_pydict({"path": ["file:/x/5.npz"], "content": [stored.getvalue()]})
    size = stored.tell()
    del stored
    tracemalloc.start()
    assert sum(x.num_rows for x in _decode_archives(iter([batch]))) == length
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < size / 2
