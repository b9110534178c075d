"""Jobs that store results: restarts, skipping finished work, file layouts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from conftest import rows_of
from flowgap.plans import incremental, ingest, reduction
from flowgap.sources import tables


def copy_of_tables(source: str, captures, spark) -> str:
    """A folder with the packets of ``source`` and a capture listing made up for the test."""
    folder = tempfile.mkdtemp(prefix="tables-")
    os.symlink(f"{source}/packets.parquet", f"{folder}/packets.parquet")
    rows = [(c, path, None, None) for c, path in captures]
    schema = "capture_id bigint, path string, size_bytes bigint, modified_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/capture_files.parquet")
    return folder


def test_resume_after_a_stop_gives_each_row_once(spark, odd):
    state = tempfile.mkdtemp(prefix="resume-")
    listed = tables.capture_files(spark, odd)
    want = rows_of(reduction.forward_summary_rows(reduction._packets(spark, odd), listed)
                   .join(listed.select("capture_id").distinct(), "capture_id", "left_semi"))
    # A run stops after writing its rows, another one while it records its captures.
    assert incremental.run_once(spark, odd, state, stop_before_record=True) > 0
    os.makedirs(f"{state}/finished/batch=stopped/_temporary")
    assert incremental.run_once(spark, odd, state) > 0
    assert rows_of(incremental.stored_summaries(spark, f"{state}/summaries")) == want
    # The folder itself holds every row once, whoever reads it.
    files = spark.read.option("header", True).csv(f"{state}/summaries")
    assert files.count() == len(want)
    # A further complete run has nothing left to do and changes nothing.
    assert incremental.run_once(spark, odd, state) == 0
    assert rows_of(incremental.resume_summaries(spark, odd, out_dir=state)) == want


def test_resume_completes_a_run_that_wrote_only_some_captures(spark, sf0001):
    state, whole = tempfile.mkdtemp(prefix="resume-"), tempfile.mkdtemp(prefix="resume-")
    want = rows_of(incremental.resume_summaries(spark, sf0001, out_dir=whole))
    parts = sorted(glob.glob(f"{whole}/summaries/batch=*/lbw=*"))
    assert len(parts) > 1
    shutil.copytree(parts[0], f"{state}/summaries/batch=stopped/{os.path.basename(parts[0])}")
    assert rows_of(incremental.resume_summaries(spark, sf0001, out_dir=state)) == want


def test_export_files_have_header_and_python_booleans(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-") + "/csv"
    first = rows_of(ingest.export_packet_csv(spark, sf0001, out_dir=out))
    files = sorted(glob.glob(f"{out}/batch=*/capture_id=*/*.csv"))
    assert files
    assert len(files) == len({os.path.dirname(f) for f in files}), "one file per capture"
    with open(files[0]) as fh:
        header = fh.readline().strip()
        line = fh.readline().strip().split(",")
    assert header == "timestamp,stream,sent,seqnum,ack,acknum,lbw"
    assert line[2] in ("True", "False") and line[4] in ("True", "False")
    stamp = {f: os.path.getmtime(f) for f in files}
    again = rows_of(ingest.export_packet_csv(spark, sf0001, out_dir=out))
    assert again == first
    assert {f: os.path.getmtime(f) for f in files} == stamp


def test_export_completes_captures_without_a_file(spark, sf0001):
    whole, out = tempfile.mkdtemp(prefix="export-") + "/csv", tempfile.mkdtemp(prefix="export-") + "/csv"
    want = rows_of(ingest.export_packet_csv(spark, sf0001, out_dir=whole))
    folders = sorted(glob.glob(f"{whole}/batch=*/capture_id=*"))
    # A stopped run left one capture complete and an empty folder for another.
    shutil.copytree(folders[0], f"{out}/batch=stopped/{os.path.basename(folders[0])}")
    os.makedirs(f"{out}/batch=stopped/{os.path.basename(folders[1])}")
    assert rows_of(ingest.export_packet_csv(spark, sf0001, out_dir=out)) == want


def test_summarize_capture_keeps_captures_apart(spark, sf0001):
    summaries = reduction.forward_summary_rows(reduction._packets(spark, sf0001), tables.capture_files(spark, sf0001))
    ids = [r.capture_id for r in summaries.groupBy("capture_id").count().orderBy("capture_id").collect()]
    assert len(ids) >= 2
    a, b = ids[:2]
    main = "run1/8000,3,200,500/dumpfile1.npz"
    for captures, path, expected in (
        ([(a, "/x/flat/b1/dumpfile_8000_3_200.npz")], "/x/flat/b1/dumpfile_8000_3_200.npz", [a]),  # flat layout
        ([(a, f"/x/{main}"), (b, f"/x/{main}")], f"/x/{main}", [a, b]),  # one path under two ids
        ([(a, f"/x/{main}"), (b, f"/y/{main}")], f"/y/{main}", [b]),  # equal names under two roots
        ([(a, f"/x/{main}")], "/not/listed", []),
    ):
        folder, out = copy_of_tables(sf0001, captures, spark), tempfile.mkdtemp(prefix="summaries-")
        want = rows_of(reduction.forward_summary_rows(
            reduction._packets(spark, folder), tables.capture_files(spark, folder)).filter(f"capture_id in ({', '.join(map(str, [*expected, -1]))})"))
        incremental.summarize_capture(spark, folder, out_dir=out)
        for _ in range(2):
            assert rows_of(incremental.summarize_capture(spark, folder, path=path, out_dir=out)) == want
        files = [x for x in glob.glob(f"{out}/**", recursive=True) if os.path.isfile(x)]
        names = {os.path.relpath(x, out) for x in files}
        assert names == ({"8000/dumpfile1_8000_3_200_500_aggs.csv"} if "run1" in captures[0][1] else {f"unnamed/{a}_aggs.csv"})
        assert sum(len(open(f).readlines()) - 1 for f in files) == summaries.filter(f"capture_id in ({', '.join(str(c) for c, _ in captures)})").count()


def test_summary_files_gain_captures_and_survive_a_stop(spark, sf0001):
    summaries = reduction.forward_summary_rows(reduction._packets(spark, sf0001), tables.capture_files(spark, sf0001))
    a, b = sorted(r.capture_id for r in summaries.select("capture_id").distinct().collect())[:2]
    out = tempfile.mkdtemp(prefix="summaries-")
    path = "run1/8000,3,200,500/dumpfile1.npz"
    incremental.summarize_capture(spark, copy_of_tables(sf0001, [(a, f"/x/{path}")], spark), out_dir=out)
    (file,) = glob.glob(f"{out}/*/*.csv")
    before = open(file).read()
    # A stopped run leaves its unfinished files aside, where no reader looks.
    os.makedirs(f"{out}/_aside-stopped/file=1")
    with open(f"{out}/_aside-stopped/file=1/part-0.csv", "w") as f:
        f.write(before)
    both = copy_of_tables(sf0001, [(a, f"/x/{path}"), (b, f"/y/{path}")], spark)
    got = incremental.summarize_capture(spark, both, out_dir=out)
    assert {r.capture_id for r in got.collect()} == {a, b} and glob.glob(f"{out}/*/*.csv") == [file]
    assert set(before.splitlines()) < set(open(file).read().splitlines())
    stamp = os.stat(file).st_mtime_ns
    incremental.summarize_capture(spark, both, out_dir=out)
    assert os.stat(file).st_mtime_ns == stamp


def test_jobs_without_rows_return_none(spark, sf0001):
    for links in ([], [1]):
        assert reduction.backward_summary(spark, sf0001, links=links, out_dir=tempfile.mkdtemp()).count() == 0
    folder = tempfile.mkdtemp(prefix="tables-")
    os.symlink(f"{sf0001}/capture_files.parquet", f"{folder}/capture_files.parquet")
    tables.packets(spark, sf0001).limit(0).write.parquet(f"{folder}/packets.parquet")
    assert ingest.consolidate_gaps(spark, folder, out_dir=tempfile.mkdtemp()).count() == 0


def test_csv_fields_are_read_properly(spark):
    fields = ["5\t", " 1\r", "True ", "7", "false", "9.0", "\t8000"]
    row = spark.createDataFrame([("f", 2, *fields)], "file_path string, line_no bigint, " + ", ".join(f"{c} string" for c in ingest.CSV_FIELDS))
    got = ingest.validate_exports(row).first()
    assert got.failed_column is None and (got.timestamp_us, got.stream, got.acknum, got.lbw) == (5, 1, 9, 8000)


def test_quoted_commas_stay_in_their_field(spark):
    from flowgap.sources.summaries import read_summary_tree

    folder = tempfile.mkdtemp(prefix="summaries-")
    with open(f"{folder}/aggs.csv", "w") as f:
        f.write('filename,LBW,stream,l_mode\r\n"8000,3,200,500",8000,4,1460.0\r\n')
    got = read_summary_tree(spark, folder).first()
    assert (got.filename, got.lbw, got.stream, got.l_mode) == ("8000,3,200,500", 8000, 4, 1460.0)


def test_labels_that_look_like_a_header_are_data(spark):
    from flowgap.sources.summaries import read_summary_tree

    folder = tempfile.mkdtemp(prefix="summaries-")
    with open(f"{folder}/aggs.csv", "w") as f:
        f.write("\ufefffilename,LBW,stream\nfilename_8000,8000,4\nfilename,8000,5\n")
    assert sorted((r.filename, r.stream) for r in read_summary_tree(spark, folder).collect()) == [("filename", 5), ("filename_8000", 4)]


def test_summary_files_are_written_by_many_tasks(spark, tmp_path):
    schema = f"{incremental.SUMMARY_SCHEMA}, summary_name string"
    files = spark.createDataFrame([(i, 0, "e", *[1.0] * 6, 5, i % 3, f"{i % 3}/{i}_aggs.csv") for i in range(40)], schema).coalesce(1)
    context = spark.sparkContext
    for group in ("new", "again"):
        context.setJobGroup(group, group)
        incremental._publish(files, str(tmp_path))
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
        assert max(s.numTasks for s in stages if s) >= context.defaultParallelism > 1
        assert rows_of(incremental._named_summaries(spark, str(tmp_path))) == rows_of(files)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(list(tmp_path.glob("*/*_aggs.csv"))) == 40
