"""Properties of the approximate and sampled diagnostics, which have no single exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowgap.plans import diagnostics, reduction


def test_approximate_quantiles_are_within_rank_tolerance(spark, odd):
    approx = {(r.capture_id, r.stream, r.metric, r.q): (r.value, r.n)
              for r in reduction.gap_quantiles_approx(spark, odd).collect()}
    gaps = reduction.forward_gaps(spark, odd).collect()
    series = {}
    for g in gaps:
        for metric, v in (("l", g.seqlength), ("gin", g.gin_us), ("gack", g.gack_us)):
            series.setdefault((g.capture_id, g.stream, metric), []).append(v)
    assert len(approx) == 3 * len(series)
    for (cid, stream, metric), values in series.items():
        n = len(values)
        for q in (0.25, 0.5, 0.75):
            value, count = approx[(cid, stream, metric, q)]
            assert count == n and value in values
            smaller = sum(1 for v in values if v < value)
            not_larger = sum(1 for v in values if v <= value)
            assert smaller <= (q + 0.01) * n and not_larger >= (q - 0.01) * n


def test_sample_is_repeatable_subset_of_expected_size(spark, odd):
    gaps = diagnostics.backward_gap_rows(spark, odd)
    key = ["capture_id", "stream", "timestamp_us", "seqnum"]
    a = diagnostics.sample(gaps, 0.5, 42)
    b = diagnostics.sample(gaps.repartition(13).orderBy(F.rand(3)), 0.5, 42)
    rows_a = {tuple(r) for r in a.select(*key).collect()}
    rows_b = {tuple(r) for r in b.select(*key).collect()}
    everything = {tuple(r) for r in gaps.select(*key).collect()}
    assert rows_a == rows_b and rows_a <= everything
    n = len(everything)
    assert abs(len(rows_a) - 0.5 * n) <= 4 * math.sqrt(n * 0.25)
    other = {tuple(r) for r in diagnostics.sample(gaps, 0.5, 7).select(*key).collect()}
    assert other != rows_a


def test_series_arrays_align_with_gap_rows(spark, sf0001):
    gaps = diagnostics.backward_gap_rows(spark, sf0001)
    by_conn = {}
    for g in gaps.orderBy("timestamp_us", "seqnum").collect():
        by_conn.setdefault((g.capture_id, g.stream), []).append(g)
    for r in diagnostics.series(gaps).collect():
        rows = by_conn[(r.capture_id, r.stream)]
        assert r.n == len(rows) == len(r.ts) == len(r.l) == len(r.gin) == len(r.gack)
        assert r.ts == [float(g.timestamp_us) for g in rows]
        assert r.l == [float(g.seqlength) for g in rows]
