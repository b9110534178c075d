"""The command-line runner: lists jobs and stores a job's result as Parquet."""

from __future__ import annotations

import tempfile

from flowgap.__main__ import jobs, main
from flowgap.plans import model


def test_runs_a_job_with_parameters(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/links"
    assert main(["select_links", sf0001, out, "--param", "links=[12000, 20000]"]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() == model.select_links(spark, sf0001, links=[12000, 20000]).count()
    assert {r.lbw for r in stored.select("lbw").distinct().collect()} <= {12000, 20000}
