"""Ingest and storage jobs: raw captures, packet CSV exports, consolidated gaps and summary unions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgap.functions.experiment import parent_dir
from flowgap.operators import connections as C
from flowgap.operators.packets import distinct_packets
from flowgap.operators.scans import running_index
from flowgap.plans.model import GAP_STATS, OLDER_LAYOUT_FILE
from flowgap.plans.reduction import backward_gap_rows, forward_summary_rows
from flowgap.session import materialize, output_dir, path_exists
from flowgap.sources import pcap, tables
from flowgap.sources.catalog import experiment_params
from flowgap.sources.interfaces import local_address
from flowgap.sources.pcap_pieces import split_large_captures

PACKET_OUTPUT = tables.PACKET_COLUMNS


# Raw captures ---------------------------------------------------------------------------------


def read_records(pcap_files: DataFrame) -> DataFrame:
    """Records of the capture files, split once and stored in the shared checkpoint folder.

    Several steps read the records (frame numbering, connection ranking,
    the error report); storing them once keeps the Python walk over the
    files to a single pass.
    """
    return materialize(pcap.split_records(pcap_files))


def frames_of(records: DataFrame) -> DataFrame:
    """IPv4 TCP frames numbered from 0 per capture in file order (``frame_no``)."""
    tcp = pcap.tcp_headers(pcap.link_census(records))
    return running_index(tcp, ["capture_id"], "record_no").withColumnRenamed("_index", "frame_no")


def decode(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Packet rows of raw captures (from :func:`read_records`): connection numbers and directions.

    The local address comes from the listing of each file's directory (the
    first interface that is not the loopback); without one, the source of a
    packet is local when it is the lower endpoint of its connection.
    """
    frames = C.with_connection_key(frames_of(records))
    numbered = C.assign_streams(frames)
    local = local_address(listings)
    with_local = numbered.withColumn("experiment_dir", parent_dir(F.col("path"))).join(
        local, "experiment_dir", "left"
    )
    return with_local.select(
        "capture_id", "frame_no", "timestamp_us", "stream",
        F.when(F.col("local_ip").isNotNull(), F.col("src") == F.col("local_ip"))
        .otherwise(C.source_is_lower(with_local)).alias("sent"),
        "seqnum", "ack", "acknum", "src", "dst", "src_port", "dst_port",
    )


def pcap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-layer census of raw captures: one row per complete record."""
    census = pcap.link_census(pcap.split_records(tables.pcap_files(spark, data_dir)))
    return census.select("capture_id", "record_no", "timestamp_us", "caplen", "ethertype", "ip_protocol")


def tcp_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPv4 TCP frames of raw captures with their header fields."""
    return frames_of(read_records(tables.pcap_files(spark, data_dir))).select(
        "capture_id", "frame_no", "timestamp_us", "src", "dst", "src_port", "dst_port", "seqnum", "acknum",
        "ack", "syn",
    )


def assign_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection numbers of raw captures, 0, 1, ... by first frame."""
    frames = C.with_connection_key(frames_of(read_records(tables.pcap_files(spark, data_dir))))
    return C.assign_streams(frames).select("capture_id", "frame_no", "stream")


def decode_captures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw captures into packet rows, stored as Parquet; unreadable files are reported.

    Writes ``<out>/packets`` (the decoded rows) and ``<out>/failed`` (one row
    per file that could not be parsed, with the reason), and returns the
    stored packets.
    """
    out = out_dir or output_dir(spark, "decode_captures", data_dir)
    records = read_records(tables.pcap_files(spark, data_dir))
    return _store_decoded(records, tables.interface_listings(spark, data_dir), out)


def _store_decoded(records: DataFrame, listings: DataFrame, out: str) -> DataFrame:
    """Write the packets (``<out>/packets``) and the captures with errors (``<out>/failed``); return the packets."""
    decode(records, listings).write.mode("overwrite").parquet(f"{out}/packets")
    records.filter(F.col("error").isNotNull()).select("capture_id", "path", "error").write.mode(
        "overwrite"
    ).parquet(f"{out}/failed")
    return records.sparkSession.read.parquet(f"{out}/packets").select(*PACKET_OUTPUT)


def decode_large_captures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw captures of any size, which arrive in numbered pieces, into packet rows stored as Parquet.

    The rows are those that :func:`decode_captures` gives for the joined
    file. A capture counts up to its first missing piece; ``<out>/failed``
    names the captures that lack one or cannot be parsed.
    """
    out = out_dir or output_dir(spark, "decode_large_captures", data_dir)
    records = materialize(split_large_captures(tables.capture_pieces(spark, data_dir)))
    return _store_decoded(records, tables.interface_listings(spark, data_dir), out)


def decode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw capture files that cannot be decoded, with the reason (not a pcap file, too short, ...).

    Decoding never fails on such a file; this report is how they are found.
    """
    records = pcap.split_records(tables.pcap_files(spark, data_dir))
    return records.filter(F.col("error").isNotNull()).select("capture_id", "path", "error")


# Packet CSV exports ---------------------------------------------------------------------------

INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
CSV_FIELDS = ["timestamp", "stream", "sent", "seqnum", "ack", "acknum", "lbw"]
CHECK_ORDER = ["timestamp", "stream", "seqnum", "acknum", "lbw", "sent", "ack"]
MAX_TCP_NUMBER = (1 << 32) - 1


def validate_exports(exports: DataFrame) -> DataFrame:
    """Typed fields and the first failing column (null when the line is valid) per export line.

    Header lines repeated inside a file are removed.
    """
    rows = exports.dropDuplicates(["file_path", "line_no"])
    trimmed = rows.select("file_path", "line_no", *[F.regexp_replace(c, r"^\s+|\s+$", "").alias(c) for c in CSV_FIELDS])
    header = F.lit(True)
    for c in CSV_FIELDS:
        header = header & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    trimmed = trimmed.filter(~header)

    def as_long(c: str):
        return F.when(F.col(c).rlike(INTEGER_TEXT), F.regexp_extract(F.col(c), r"^([+-]?[0-9]+)", 1).try_cast("bigint"))

    def as_bool(c: str):
        low = F.lower(F.col(c))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))

    typed = trimmed.select(
        "file_path", "line_no",
        as_long("timestamp").alias("timestamp_us"), as_long("stream").alias("stream"),
        as_long("seqnum").alias("seqnum"), as_long("acknum").alias("acknum"), as_long("lbw").alias("lbw"),
        as_bool("sent").alias("sent"), as_bool("ack").alias("ack"),
    )
    ok = {
        "timestamp": F.col("timestamp_us").isNotNull(),
        "stream": F.col("stream").isNotNull(),
        "seqnum": F.col("seqnum").between(0, MAX_TCP_NUMBER),
        "acknum": F.col("acknum").between(0, MAX_TCP_NUMBER),
        "lbw": F.col("lbw").isNotNull(),
        "sent": F.col("sent").isNotNull(),
        "ack": F.col("ack").isNotNull(),
    }
    failing = F.lit(None).cast("string")
    for c in reversed(CHECK_ORDER):
        failing = F.when(~F.coalesce(ok[c], F.lit(False)), F.lit(c)).otherwise(failing)
    return typed.withColumn("failed_column", failing)


def load_packet_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed packet rows of valid export lines; invalid lines are written to a quarantine table.

    ``frame_no`` is a line's rank within its file among valid lines.
    """
    out = out_dir or output_dir(spark, "load_packet_csv", data_dir)
    checked = validate_exports(tables.packet_exports(spark, data_dir))
    checked.filter(F.col("failed_column").isNotNull()).select("file_path", "line_no", "failed_column").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    valid = checked.filter(F.col("failed_column").isNull())
    ranked = running_index(valid, ["file_path"], "line_no").withColumnRenamed("_index", "frame_no")
    return ranked.select("file_path", "line_no", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "ack",
                         "acknum", "lbw")


def _exported_captures(spark: SparkSession, out: str) -> DataFrame:
    """Captures whose CSV file is there. Only names are read, by Spark; a folder without a file does not count."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(out)
    return files.select(F.regexp_extract("path", r"/capture_id=(\d+)/", 1).cast("bigint").alias("capture_id")).distinct()


def export_packet_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each listed capture's distinct packets as one CSV without endpoint columns.

    Files go to ``<out>/batch=<run>/capture_id=<id>/`` with header
    ``timestamp,stream,sent,seqnum,ack,acknum,lbw`` and booleans as
    ``True``/``False``, rows in frame order. One task writes a capture's file
    and it appears at once when it is complete, so after a stop the next run
    skips the captures that have one and exports the rest. Returns every
    exported row in the folder.
    """
    out = out_dir or output_dir(spark, "export_packet_csv", data_dir)
    params = experiment_params(tables.capture_files(spark, data_dir)).select("capture_id", "lbw")
    if path_exists(spark, out):
        params = params.join(_exported_captures(spark, out), "capture_id", "left_anti")
    pk = tables.packets(spark, data_dir, ["capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "ack",
                                          "acknum"])
    # Copies lie side by side in the order of the file, so the shuffle and sort that write it serve to drop them too.
    before = F.lag(F.struct("frame_no")).over(Window.partitionBy("capture_id").orderBy("frame_no"))
    rows = pk.join(F.broadcast(params), "capture_id").repartition("capture_id").withColumn("_before", before).filter(
        ~F.col("_before").eqNullSafe(F.struct("frame_no")))

    def text_bool(c: str):
        return F.when(F.col(c), F.lit("True")).otherwise(F.lit("False"))

    rows.sortWithinPartitions("capture_id", "frame_no").select(
        "capture_id", F.col("timestamp_us").alias("timestamp"), "stream", text_bool("sent").alias("sent"), "seqnum",
        text_bool("ack").alias("ack"), "acknum", "lbw",
    ).write.partitionBy("capture_id").option("header", True).csv(f"{out}/batch={uuid.uuid4().hex}")
    back = spark.read.schema(
        "timestamp bigint, stream bigint, sent string, seqnum bigint, ack string, acknum bigint, lbw bigint, "
        "capture_id bigint, batch string"
    ).option("header", True).csv(out)
    return back.select(
        "capture_id", F.col("timestamp").alias("timestamp_us"), "stream", (F.col("sent") == "True").alias("sent"),
        "seqnum", (F.col("ack") == "True").alias("ack"), "acknum", "lbw",
    )


# One store for all forms ----------------------------------------------------------------------


def _quarantine(spark: SparkSession, valid: DataFrame, ids: DataFrame, out: str) -> None:
    """Write the CSV lines that did not get into the store, with file, line and reason."""
    invalid = spark.read.parquet(f"{out}/csv/quarantine").select(
        "file_path", "line_no", F.concat(F.lit("invalid "), "failed_column").alias("reason"))
    unlisted = valid.join(ids, "file_path", "left_anti").select(
        "file_path", "line_no", F.lit("file not listed").alias("reason"))
    invalid.unionByName(unlisted).write.mode("overwrite").parquet(f"{out}/quarantine")


def build_packet_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every capture's packets in one Parquet table, whichever form the capture arrived in.

    ``form`` names the origin: ``archive`` (stored packets), ``raw`` (capture
    files), ``pieces`` (large capture files) or ``csv`` (exports, without
    endpoints). A capture found in several forms counts in the first of them.
    Writes ``<out>/packets`` by link speed, ``<out>/quarantine`` (rejected CSV
    lines) and ``<out>/without_packets`` (listed captures that gave none).
    """
    out = out_dir or output_dir(spark, "build_packet_store", data_dir)
    captures = tables.capture_files(spark, data_dir)
    ids = captures.groupBy(F.col("path").alias("file_path")).agg(F.min("capture_id").alias("capture_id"))
    exported = materialize(load_packet_csv(spark, data_dir, f"{out}/csv"))
    _quarantine(spark, exported, ids, out)
    forms = {
        "archive": distinct_packets(tables.packets(spark, data_dir, PACKET_OUTPUT)),
        "raw": decode_captures(spark, data_dir, f"{out}/raw"),
        "pieces": decode_large_captures(spark, data_dir, f"{out}/pieces"),
        "csv": exported.join(F.broadcast(ids), "file_path").drop("lbw", "file_path", "line_no"),
    }
    paths = {"raw": tables.pcap_files(spark, data_dir), "pieces": tables.capture_pieces(spark, data_dir)}
    listed = experiment_params(captures).select("capture_id", F.col("lbw").alias("_listed"), F.lit(True).alias("_known"))
    store, earlier = None, []
    for form, rows in forms.items():
        found = rows.select("capture_id").distinct()
        for other in earlier:
            rows = rows.join(other, "capture_id", "left_anti")
        earlier.append(found)
        rows = rows.join(listed, "capture_id", "left").withColumn("form", F.lit(form))
        own = F.lit(None).cast("bigint")
        if form in paths:
            rows = rows.join(experiment_params(paths[form]).select("capture_id", F.col("lbw").alias("_own")), "capture_id", "left")
            own = F.col("_own")
        rows = rows.withColumn("lbw", F.when(F.col("_known"), F.col("_listed")).otherwise(own)).drop("_known", "_listed", "_own")
        store = rows if store is None else store.unionByName(rows, allowMissingColumns=True)
    columns = ["capture_id", "frame_no", "form", "lbw", *PACKET_OUTPUT[2:]]
    store = store.select(*columns)
    store.write.mode("overwrite").partitionBy("lbw").parquet(f"{out}/packets")
    back = spark.read.schema(store.schema).parquet(f"{out}/packets").select(*columns)
    captures.select("capture_id", "path").distinct().join(back.select("capture_id").distinct(), "capture_id", "left_anti").write.mode(
        "overwrite").parquet(f"{out}/without_packets")
    return back


# Stored gaps and summaries --------------------------------------------------------------------

GAP_COLUMNS = [
    "capture_id", "stream", "lbw", "timestamp_us", "seqnum", "ack_ts_us", "prev_seqnum", "prev_ts_us",
    "prev_ack_ts_us", "seqlength", "gin_us", "gack_us",
]


def consolidate_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backward gap rows stored as Parquet partitioned by link speed, reused when already stored."""
    out = out_dir or output_dir(spark, "consolidate_gaps", data_dir)
    folder = f"{out}/gaps"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        pk = tables.packets(spark, data_dir, ["capture_id", "stream", "timestamp_us", "sent", "seqnum", "acknum"])
        lbw = experiment_params(tables.capture_files(spark, data_dir)).select("capture_id", "lbw")
        gaps = backward_gap_rows(pk).join(lbw, "capture_id", "left")
        gaps.select(*GAP_COLUMNS).write.mode("overwrite").partitionBy("lbw").parquet(folder)
    back = spark.read.schema(", ".join(f"{c} bigint" for c in GAP_COLUMNS)).parquet(folder)
    return back.select(*GAP_COLUMNS)


def combine_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier summary rows (gaps in seconds) united with forward summaries of the current packets."""
    older = F.col("source_file") == F.lit(OLDER_LAYOUT_FILE)
    earlier = tables.stream_summaries(spark, data_dir).distinct()
    for c in GAP_STATS:
        earlier = earlier.withColumn(c, F.when(older, F.col(c) / F.lit(1e6)).otherwise(F.col(c)))
    pk = tables.packets(spark, data_dir, ["capture_id", "stream", "timestamp_us", "sent", "seqnum", "acknum",
                                          "src_port", "dst_port"])
    current = forward_summary_rows(pk, tables.capture_files(spark, data_dir)).withColumn(
        "filename", F.translate("experiment", ",", "_")
    ).drop("experiment")
    cols = ["source_file", "filename", "capture_id", "lbw", "stream", "l_mode", "gin_mode", "gack_mode",
            "l_median", "gin_median", "gack_median", "main_flow_bw"]
    return earlier.unionByName(current, allowMissingColumns=True).select(
        *[F.col(c).cast(t).alias(c) for c, t in zip(cols, [
            "string", "string", "bigint", "bigint", "bigint", "double", "double", "double", "double", "double",
            "double", "bigint"])]
    )
