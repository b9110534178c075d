"""The packet store holds every form's packets, each capture in one form only."""

from __future__ import annotations

from flowgap.plans.ingest import build_packet_store


def test_store_holds_all_forms(spark, sf0001, tmp_path):
    out = str(tmp_path)
    store = build_packet_store(spark, sf0001, out)
    rows = store.groupBy("form", "capture_id").count().collect()
    found = {r.capture_id: (r.form, r["count"]) for r in rows}
    assert len(found) == len(rows)
    assert store.select("capture_id", "frame_no").distinct().count() == store.count()
    packets = spark.read.parquet(f"{sf0001}/packets.parquet")
    raw, pieces = (spark.read.parquet(f"{out}/{form}/packets") for form in ("raw", "pieces"))
    want: dict[int, tuple] = {}
    for form, table in (("archive", packets.distinct()), ("raw", raw), ("pieces", pieces)):
        for r in table.groupBy("capture_id").count().collect():
            want.setdefault(r.capture_id, (form, r["count"]))
    assert {c: f for c, f in found.items() if f[0] != "csv"} == want
    assert {form for form, _ in found.values()} == {"archive", "raw", "pieces", "csv"}
    assert store.filter("form = 'pieces' and lbw is null").count() == 0
    reasons = {r.reason.split()[0] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons <= {"invalid", "file"}
    missing = {r.capture_id for r in spark.read.parquet(f"{out}/without_packets").collect()}
    assert not missing & set(found)
