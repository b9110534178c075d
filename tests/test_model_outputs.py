"""Curve and residual tables agree with the fitted models they are built from."""

from __future__ import annotations

import pytest

from flowgap.plans import model


def test_curve_and_residuals_follow_the_models(spark, sf001):
    fits = {r.lbw: r for r in model.fit_link_model(spark, sf001).collect()}
    ok = {lbw for lbw, r in fits.items() if r.status == "ok"}
    assert ok
    curve = model.fitted_curve(spark, sf001).collect()
    assert {r.lbw for r in curve} == ok
    for lbw in ok:
        pts = sorted((r.i, r.x, r.y) for r in curve if r.lbw == lbw)
        assert [p[0] for p in pts] == list(range(100)) and pts[0][1] == 0.0
        f = fits[lbw]
        for _, x, y in pts:
            assert y == pytest.approx(1 + f.slope * max(0.0, x - f.knee), rel=1e-12)
    resid = model.fit_residuals(spark, sf001).collect()
    assert {r.lbw for r in resid} == ok
    for r in resid:
        assert r.residual == pytest.approx(r.y - r.predicted, abs=1e-12)
    by_link = {}
    for r in resid:
        by_link[r.lbw] = by_link.get(r.lbw, 0.0) + r.residual ** 2
    for lbw in ok:
        assert by_link[lbw] == pytest.approx(fits[lbw].sse, rel=1e-9, abs=1e-12)
        assert max(p[1] for p in ((r.i, r.x) for r in curve if r.lbw == lbw)) == pytest.approx(
            max(r.x for r in resid if r.lbw == lbw), rel=1e-12)
