"""Capture paths of both naming layouts, including malformed names, parsed by hand-worked rules."""

from __future__ import annotations

import datetime

from flowgap.sources.catalog import capture_catalog, capture_labels, experiment_params

# Paths made up for the test.
PATHS = {
    1: "/d/run1/8000,3,200,500/dumpfile1.npz",
    2: "/d/run2/8000,3,200,500_r1/dumpfile2.NPZ",
    3: "/d/flat/b1/dumpfile_12000_5_250.npz",
    4: "/d/flat/b2/dumpfile_12000_5_250",
    5: "/d/run3/4000,1,50,80/dumpfile 5.csv",
    6: "/d/run3/40x0,1,50/dumpfile6",
    7: "/d/a/b/c/d/e/20000,6,50,160/dumpfile7.pcap.gz",
    8: "dumpfile8.npz",
}


def _captures(spark):
    ts = datetime.datetime(2026, 3, 2)
    rows = [(cid, p, 100, ts) for cid, p in PATHS.items()] + [(1, PATHS[1], 100, ts)]
    return spark.createDataFrame(rows, "capture_id bigint, path string, size_bytes bigint, modified_at timestamp")


def test_experiment_params(spark):
    got = {r.capture_id: tuple(r)[1:] for r in experiment_params(_captures(spark)).collect()}
    assert got == {
        1: ("main", "8000,3,200,500", 8000, 3, 200, 500),
        2: ("main", "8000,3,200,500_r1", 8000, 3, 200, 500),
        3: ("flat", "dumpfile_12000_5_250", 12000, 5, 250, None),
        4: ("flat", "dumpfile_12000_5_250", 12000, 5, 250, None),
        5: ("main", "4000,1,50,80", 4000, 1, 50, 80),
        6: ("main", "40x0,1,50", None, 1, 50, None),
        7: ("main", "20000,6,50,160", 20000, 6, 50, 160),
        8: ("main", None, None, None, None, None),
    }


def test_catalog_kinds(spark):
    got = {r.capture_id: (r.experiment_dir, r.file_name, r.kind) for r in capture_catalog(_captures(spark)).collect()}
    assert got[1] == ("/d/run1/8000,3,200,500", "dumpfile1.npz", "archive")
    assert got[2][2] == "archive"
    assert got[4][2] == "raw" and got[6][2] == "raw"
    assert got[5] == ("/d/run3/4000,1,50,80", "dumpfile 5.csv", "csv")
    assert got[7][2] == "other"
    assert len(got) == len(PATHS)


def test_labels(spark):
    got = {r.capture_id: (r.stem, r.archive_name, r.summary_name) for r in capture_labels(_captures(spark)).collect()}
    assert got[1] == ("dumpfile1", "dumpfile1_8000_3_200_500.npz", "8000/dumpfile1_8000_3_200_500_aggs.csv")
    assert got[2] == ("dumpfile2", "dumpfile2_8000_3_200_500_r1.npz", "8000/dumpfile2_8000_3_200_500_r1_aggs.csv")
    assert got[3] == ("dumpfile_12000_5_250", "dumpfile_12000_5_250.npz", None)
    assert got[6][2] is None
    assert got[7][0] == "dumpfile7.pcap"
