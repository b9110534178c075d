"""Jobs over made-up packets of one link whose available rate and capacity are known.

Each connection sends 1000-byte segments at a constant rate. Its ACK gaps follow the model with an available
rate of 400,000 bytes/s and a capacity of 1,000,000 bytes/s, which is also what the experiment's labels imply.
"""

from __future__ import annotations

from datetime import date

import pytest

from flowgap.plans import catalog, diagnostics, model, trains
from flowgap.sources.tables import PACKETS_SCHEMA

EXPERIMENT = "/data/run1/8000,4,200,500"
# Send and ACK gaps in microseconds: equal up to the available rate, then ack = send * (1 + (rate - 400000) / 1000000).
GAPS = [(10000, 10000), (5000, 5000), (4000, 4000), (2500, 2500), (2000, 2200), (1600, 1960), (1250, 1750), (1000, 1600)]
START_US = 1_772_452_800_000_000  # 2026-03-02 12:00 UTC
LISTING = "lo: flags=73<UP>\n        inet 127.0.0.1  netmask 255.0.0.0\n\neth0: flags=4163<UP>\n        inet 10.0.0.2  netmask 255.255.255.0\n"


@pytest.fixture(scope="module")
def link(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("link"))
    rows = []
    for stream, (send, ack) in enumerate(GAPS):
        for i in range(20):
            sent_at = START_US + stream * 60_000_000 + i * send
            answered_at = START_US + stream * 60_000_000 + 1000 + i * ack
            rows.append((stream, sent_at, True, 1 + 1000 * i, 7, "10.0.0.2", "10.0.0.9", 40000 + stream, 1024))
            rows.append((stream, answered_at, False, 7, 1001 + 1000 * i, "10.0.0.9", "10.0.0.2", 1024, 40000 + stream))
    rows.sort(key=lambda r: r[1])
    packets = [(1, frame, at, stream, sent, seq, True, ack, *ends) for frame, (stream, at, sent, seq, ack, *ends) in enumerate(rows)]
    tables = {
        "packets": (packets, PACKETS_SCHEMA),
        "capture_files": ([(1, f"{EXPERIMENT}/dumpfile1.npz", None, None), (2, "/data/other/dumpfile2.npz", None, None)],
                          "capture_id bigint, path string, size_bytes bigint, modified_at timestamp"),
        "pcap_files": ([], "capture_id bigint, path string, content binary"),
        "interface_listings": ([(EXPERIMENT, LISTING)], "experiment_dir string, listing string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_trains_of_a_day_give_the_planted_link(spark, link):
    (row,) = trains.track_links(spark, link, out_dir=f"{link}/days").collect()
    assert (row.lbw, row.day, row.n_points, row.status) == (8000, date(2026, 3, 2), len(GAPS), "ok")
    assert (row.knee, row.capacity) == pytest.approx((400_000, 1_000_000), rel=1e-9)


def test_context_of_captures(spark, link):
    got = {r.capture_id: tuple(r)[1:] for r in catalog.attach_context(spark, link).collect()}
    assert got[1] == (f"{EXPERIMENT}/dumpfile1.npz", EXPERIMENT, "8000,4,200,500", 8000, 4, 200, 500, "10.0.0.2")
    assert got[2][:2] == ("/data/other/dumpfile2.npz", "/data/other") and got[2][3:] == (None,) * 5


def test_profile_of_connections(spark, link):
    got = {r.stream: r for r in diagnostics.stream_profile(spark, link, out_dir=f"{link}/profile").collect()}
    assert set(got) == set(range(len(GAPS)))
    for stream, (send, ack) in enumerate(GAPS):
        assert got[stream].median_gack_per_gin == pytest.approx(ack / send)
        assert got[stream].median_l_per_gin == pytest.approx(1000 / send)  # bytes per microsecond
    series = spark.read.parquet(f"{link}/profile/series").filter("stream = 4").orderBy("timestamp_us").collect()
    assert {(r.seqlength, r.gin_us, r.gack_us) for r in series[1:]} == {(1000, 2000, 2200)}


def test_fits_from_modes_and_per_experiment(spark, tmp_path):
    # Medians follow a knee at 400,000 bytes/s, modes one at 500,000; both slopes are 1e-6.
    def gap_ratio(rate: float, knee: float) -> float:
        return 1 + max(0.0, rate - knee) * 1e-6

    rows = []
    for stream, rate in enumerate((1e5, 2e5, 4e5, 5e5, 6e5, 8e5, 1e6)):
        gap = 1000 / rate
        rows.append(("outdata/8000/a_aggs.csv", "8000_4_200_500", 8000, stream, 1000.0, gap, gap * gap_ratio(rate, 5e5),
                     1000.0, gap, gap * gap_ratio(rate, 4e5), 500))
    schema = ("source_file string, filename string, lbw bigint, stream bigint, l_mode double, gin_mode double, gack_mode double, "
              "l_median double, gin_median double, gack_median double, main_flow_bw bigint")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/stream_summaries.parquet")
    (modes,) = model.fit_link_model_modes(spark, str(tmp_path)).collect()
    assert (modes.lbw, modes.n_points, modes.status) == (8000, 7, "ok")
    assert (modes.knee, modes.capacity) == pytest.approx((5e5, 1e6), rel=1e-6)
    (fit,) = model.fit_experiment_model(spark, str(tmp_path)).collect()
    assert (fit.lbw, fit.nflow, fit.flowbw, fit.available_bytes_s) == (8000, 4, 200, 400_000)
    assert (fit.knee, fit.capacity) == pytest.approx((4e5, 1e6), rel=1e-6)
