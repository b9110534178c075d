"""How often the jobs read, join and shuffle the packet table."""

from __future__ import annotations

from flowgap.operators.gaps import backward_gaps
from flowgap.operators.matching import match_acks
from flowgap.plans.incremental import MATCH_INPUT, packets_of
from flowgap.plans.reduction import forward_summary_rows
from flowgap.session import materialize
from flowgap.sources import tables


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_matching_joins_only_its_result_to_the_segments(spark, sf0001):
    plan = final_plan(backward_gaps(match_acks(tables.packets(spark, sf0001, MATCH_INPUT))))
    assert "FullOuter" not in plan
    # The segments, the positions and the extremes per bucket.
    assert plan.count("FileScan parquet") == 3


def test_summaries_of_some_captures_share_their_scans(spark, sf0001):
    listed = tables.capture_files(spark, sf0001)
    some = materialize(listed.select("capture_id").distinct().filter("capture_id % 2 = 0"))
    summaries = forward_summary_rows(packets_of(spark, sf0001, some), listed)
    plan = final_plan(summaries)
    assert plan.count("packets.parquet") == 3
    every = forward_summary_rows(tables.packets(spark, sf0001, MATCH_INPUT), listed)
    assert sorted(summaries.collect(), key=str) == sorted(every.filter("capture_id % 2 = 0").collect(), key=str)
