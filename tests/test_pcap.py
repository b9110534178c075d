"""Decoding hand-assembled pcap files: byte orders, non-TCP frames, IP options, truncation."""

from __future__ import annotations

import struct

from flowgap.plans.ingest import decode, read_records


def ipv4(a: str) -> bytes:
    return bytes(int(p) for p in a.split("."))


def tcp_frame(src, sport, dst, dport, seq, ack, flags=0x10, options=b"") -> bytes:
    eth = b"\x02" * 6 + b"\x04" * 6 + struct.pack(">H", 0x0800)
    ihl = 5 + len(options) // 4
    ip = struct.pack(">BBHHHBBH", 0x40 | ihl, 0, 20 + len(options) + 20, 1, 0, 64, 6, 0) + ipv4(src) + ipv4(dst) + options
    tcp = struct.pack(">HHIIBBHHH", sport, dport, seq, ack, 0x50, flags, 1000, 0, 0)
    return eth + ip + tcp + b"payload"


def other_frames() -> list[bytes]:
    arp = b"\xff" * 6 + b"\x04" * 6 + struct.pack(">H", 0x0806) + b"\x00" * 28
    udp_ip = struct.pack(">BBHHHBBH", 0x45, 0, 28, 1, 0, 64, 17, 0) + ipv4("10.0.0.1") + ipv4("10.0.0.2")
    udp = b"\x02" * 6 + b"\x04" * 6 + struct.pack(">H", 0x0800) + udp_ip + b"\x00" * 8
    ipv6 = b"\x02" * 6 + b"\x04" * 6 + struct.pack(">H", 0x86DD) + b"\x00" * 40
    return [arp, udp, ipv6]


def pcap(frames, big_endian=False, truncate=False) -> bytes:
    o = ">" if big_endian else "<"
    out = struct.pack(o + "IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1)
    for i, f in enumerate(frames):
        out += struct.pack(o + "IIII", 1_700_000_000 + i, 250 * i, len(f), len(f)) + f
    if truncate:
        out += struct.pack(o + "IIII", 1_800_000_000, 0, 80, 80) + b"\x00" * 30
    return out


def test_decode_streams_directions_and_unsigned_numbers(spark):
    big = 3_000_000_000
    frames = [
        other_frames()[0],
        tcp_frame("10.0.0.9", 5000, "10.0.0.10", 1024, big, 7),
        tcp_frame("10.0.0.10", 1024, "10.0.0.9", 5000, 7, big + 10, options=b"\x01\x01\x01\x00"),
        tcp_frame("10.0.0.2", 40000, "10.0.0.10", 1024, 11, 12, flags=0x02),
        tcp_frame("10.0.0.10", 1024, "10.0.0.2", 40000, 13, 14),
    ]
    files = spark.createDataFrame(
        [(1, "/e/x/dumpfile1", pcap(frames)), (2, "/e/y/dumpfile2", pcap(frames, big_endian=True))],
        "capture_id bigint, path string, content binary",
    )
    listings = spark.createDataFrame(
        [("/e/x", "lo: flags=73<UP>  mtu 65536\n        inet 127.0.0.1\n\neth0: flags=1  mtu 1500\n        inet 10.0.0.9\n\n")],
        "experiment_dir string, listing string",
    )
    rows = {(r.capture_id, r.frame_no): r for r in decode(read_records(files), listings).collect()}
    assert len(rows) == 8
    for cid in (1, 2):
        assert [rows[(cid, f)].stream for f in range(4)] == [0, 0, 1, 1]
        assert rows[(cid, 0)].seqnum == big and rows[(cid, 1)].acknum == big + 10
        assert rows[(cid, 1)].src == "10.0.0.10" and rows[(cid, 1)].src_port == 1024
        assert rows[(cid, 2)].ack is False and rows[(cid, 3)].ack is True
    # Listing names 10.0.0.9 as local for capture 1; capture 2 has none, so the lower endpoint
    # ('10.0.0.10' sorts before '10.0.0.2' and '10.0.0.9' as text) is the sender.
    assert [rows[(1, f)].sent for f in range(4)] == [True, False, False, False]
    assert [rows[(2, f)].sent for f in range(4)] == [False, True, False, True]


def reference_decode(content: bytes, local: str | None) -> list[tuple]:
    """Straightforward single-file decoder used only to check the Spark job."""
    import struct as st

    magic = content[:4]
    order = "<" if st.unpack("<I", magic)[0] in (0xA1B2C3D4, 0xA1B23C4D) else ">"
    nano = st.unpack(order + "I", magic)[0] == 0xA1B23C4D
    off, out, streams = 24, [], {}
    while off + 16 <= len(content):
        sec, frac, incl, _ = st.unpack_from(order + "IIII", content, off)
        if off + 16 + incl > len(content):
            break
        frame = content[off + 16: off + 16 + incl]
        off += 16 + incl
        if len(frame) < 34 or st.unpack(">H", frame[12:14])[0] != 0x0800 or frame[23] != 6:
            continue
        ihl = (frame[14] & 15) * 4
        t = 14 + ihl
        src = ".".join(str(b) for b in frame[26:30])
        dst = ".".join(str(b) for b in frame[30:34])
        sport, dport, seq, ack = st.unpack_from(">HHII", frame, t)
        flags = frame[t + 13]
        key = tuple(sorted([(src, sport), (dst, dport)]))
        stream = streams.setdefault(key, len(streams))
        sent = src == local if local is not None else (src, sport) == key[0]
        ts = sec * 1_000_000 + (frac // 1000 if nano else frac)
        out.append((len(out), ts, stream, sent, seq, bool(flags & 0x10), ack, src, dst, sport, dport))
    return out
