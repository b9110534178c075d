"""Incremental runs: process only captures without a stored result.

Each run writes to a folder of its own, ``<state>/summaries/batch=<id>``. One
task writes all rows of a capture into one file, which appears at once when it
is complete. So whatever a stopped run left behind is whole: the next run
finds the captures it holds, does not process them again, and writes the rest. No
row is lost or repeated, and nothing has to be cleaned up.
"""

from __future__ import annotations

import itertools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.plans.reduction import SERVICE_PORT, SUMMARY_COLUMNS, SUMMARY_SCHEMA, forward_summary_rows
from flowgap.session import materialize, output_dir, path_exists
from flowgap.sources import tables
from flowgap.sources.catalog import capture_labels, distinct_captures

MATCH_INPUT = ["capture_id", "stream", "timestamp_us", "sent", "seqnum", "acknum", "src_port", "dst_port"]
# A rename mostly waits for the file system.
RENAMES_AT_ONCE = 16
RENAMES_IN_LINE = 4096


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows of every run under ``folder``; none if it does not exist or holds no file."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
    rows = spark.read.schema(f"{SUMMARY_SCHEMA}, batch string").option("header", True).csv(folder)
    return rows.select(*SUMMARY_COLUMNS)


def write_new_summaries(summaries: DataFrame, folder: str) -> None:
    """Add ``summaries`` to ``folder`` as CSV with header, each capture's rows in one file."""
    batch = f"{folder}/batch={uuid.uuid4().hex}"
    # Columns keep the order in which they are read back; the partition column is not in the files.
    order = [x.split()[0] for x in SUMMARY_SCHEMA.split(", ")]
    rows = summaries.select(*order)
    rows.repartition("lbw", "capture_id").write.partitionBy("lbw").option("header", True).csv(batch)


def finished_captures(spark: SparkSession, state: str) -> DataFrame:
    """Captures recorded as finished, those without summary rows included."""
    if not path_exists(spark, f"{state}/finished"):
        return spark.createDataFrame([], "capture_id bigint")
    return spark.read.schema("capture_id bigint, batch string").parquet(f"{state}/finished").select("capture_id").distinct()


def packets_of(spark: SparkSession, data_dir: str, captures: DataFrame) -> DataFrame:
    """The stored packets of ``captures``, a stored list of ids.

    The list is sent to all tasks, so that packets are filtered where they are read. It is stored because the
    matching reads the packets several times, and Spark shares that work only if each reading has the same plan.
    """
    return tables.packets(spark, data_dir, MATCH_INPUT).join(F.broadcast(captures), "capture_id", "left_semi")


def run_once(spark: SparkSession, data_dir: str, state: str, port: int = SERVICE_PORT,
             stop_before_record: bool = False) -> int:
    """One incremental run. Returns the number of captures it finished.

    ``stop_before_record`` stops after the summaries are written and before
    the captures are recorded, as a crash there would.
    """
    listed = tables.capture_files(spark, data_dir)
    have = tables.packets(spark, data_dir, ["capture_id"]).distinct()
    todo = distinct_captures(listed).select("capture_id").join(have, "capture_id", "left_semi")
    todo = todo.join(finished_captures(spark, state), "capture_id", "left_anti").cache()
    count = todo.count()
    if count:
        # A stopped run may have written captures without recording them.
        written = stored_summaries(spark, f"{state}/summaries").select("capture_id").distinct()
        new = materialize(todo.join(written, "capture_id", "left_anti"))
        packets = packets_of(spark, data_dir, new)
        write_new_summaries(forward_summary_rows(packets, listed, port), f"{state}/summaries")
        if not stop_before_record:
            todo.write.parquet(f"{state}/finished/batch={uuid.uuid4().hex}")
    todo.unpersist()
    return count


def resume_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     port: int = SERVICE_PORT) -> DataFrame:
    """Incremental forward summaries: one run over pending captures, then the folder's content."""
    state = out_dir or output_dir(spark, "resume_summaries", data_dir)
    run_once(spark, data_dir, state, port)
    return stored_summaries(spark, f"{state}/summaries")


def summarize_capture(spark: SparkSession, data_dir: str, path: str | None = None, out_dir: str | None = None,
                      port: int = SERVICE_PORT) -> DataFrame:
    """Forward summaries of the captures listed under ``path``, or of every listed capture.

    Each capture's rows are in the CSV file ``<out_dir>/<lbw>/<stem>_<experiment>_aggs.csv``, named by
    :func:`flowgap.sources.catalog.capture_labels`; captures that share a name share the file and keep
    their own rows, and one without a name has the file ``unnamed/<capture_id>_aggs.csv``. A capture
    whose rows are in a file is skipped. Files are written aside and get their name once they are
    complete, so a stopped run leaves either the old file or the new one. Returns the stored rows of the selected captures.
    """
    out = out_dir or output_dir(spark, "summarize_capture", data_dir)
    listed = distinct_captures(tables.capture_files(spark, data_dir))
    if path is not None:
        listed = listed.filter(F.col("path") == F.lit(path))
    stored = _named_summaries(spark, out)
    todo = materialize(listed.join(stored.select("capture_id").distinct(), "capture_id", "left_anti").select("capture_id"))
    packets = packets_of(spark, data_dir, todo)
    names = capture_labels(listed).select(
        "capture_id", F.coalesce("summary_name", F.format_string("unnamed/%d_aggs.csv", "capture_id")).alias("summary_name"))
    new = materialize(forward_summary_rows(packets, listed, port).join(names, "capture_id").select(*stored.columns))
    # A file that gets more rows keeps those it has.
    kept = stored.join(new.select("summary_name").distinct(), "summary_name", "left_semi").select(*stored.columns)
    _publish(new.unionByName(kept), out)
    return _named_summaries(spark, out).join(listed.select("capture_id"), "capture_id", "left_semi").select(*SUMMARY_COLUMNS)


def _named_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all published summary files under ``folder``, each with the name of its file."""
    schema = f"{SUMMARY_SCHEMA}, summary_name string"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).option("recursiveFileLookup", True).csv(folder)


def _publish(summaries: DataFrame, folder: str) -> None:
    """Write ``summaries`` as one CSV file per ``summary_name``, replacing files of that name in one step each.

    Only the list of files reaches Spark's driver, which renames them as it does when it commits any other output.
    """
    spark = summaries.sparkSession
    aside = f"{folder}/_aside-{uuid.uuid4().hex}"  # readers skip names that start with an underscore
    named = summaries.withColumn("file", F.sha1("summary_name"))
    # Nobody reads the folder aside before it is whole, so tasks may put their files there themselves. The number
    # of tasks is given, as Spark would leave these many small files to one of them.
    named.repartition(spark.sparkContext.defaultParallelism, "file").write.partitionBy("file").option("header", True).option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2").csv(aside)
    fs, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    source = fs.Path(aside).getFileSystem(conf)
    files = fs.FileContext.getFileContext(source.getUri(), conf)
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    options[0] = getattr(fs, "Options$Rename").OVERWRITE

    def publish(row) -> None:
        (written,) = [x.getPath() for x in source.listStatus(fs.Path(f"{aside}/file={row.file}")) if x.getPath().getName().startswith("part-")]
        target = fs.Path(folder, row.summary_name)
        source.mkdirs(target.getParent())
        # Only a file that is there already needs the slower rename, which replaces it in one step.
        if source.exists(target) or not source.rename(written, target):
            files.rename(written, target, options)

    rows = named.select("file", "summary_name").distinct().toLocalIterator()
    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        while some := list(itertools.islice(rows, RENAMES_IN_LINE)):
            list(pool.map(publish, some))
    source.delete(fs.Path(aside), True)
