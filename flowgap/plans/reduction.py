"""Main reduction jobs: packets -> matched segments -> gaps -> per-connection summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.operators import gaps as G
from flowgap.operators.matching import match_acks as _match_acks
from flowgap.operators.summary import gap_medians as _gap_medians
from flowgap.operators.summary import gap_modes as _gap_modes
from flowgap.operators.summary import summarize_gaps
from flowgap.session import materialize, output_dir
from flowgap.sources import tables
from flowgap.sources.catalog import experiment_params

SERVICE_PORT = 1024
SUMMARY_COLUMNS = [
    "capture_id", "stream", "experiment", "lbw", "l_mode", "gin_mode", "gack_mode",
    "l_median", "gin_median", "gack_median", "main_flow_bw",
]
SUMMARY_SCHEMA = (
    "capture_id bigint, stream bigint, experiment string, l_mode double, gin_mode double, gack_mode double, "
    "l_median double, gin_median double, gack_median double, main_flow_bw bigint, lbw bigint"
)
BACKWARD_SUMMARY_SCHEMA = (
    "capture_id bigint, stream bigint, lbw bigint, l_mode double, gin_mode double, gack_mode double, "
    "l_median double, gin_median double, gack_median double"
)


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.packets(
        spark, data_dir, ["capture_id", "stream", "timestamp_us", "sent", "seqnum", "acknum", "src_port", "dst_port"]
    )


def forward_gap_rows(packets: DataFrame, port: int | None = SERVICE_PORT) -> DataFrame:
    """Forward gap rows of packets: match, then next minus current, positive rows only."""
    return G.forward_gaps(_match_acks(packets, port))


def forward_summary_rows(packets: DataFrame, capture_files: DataFrame, port: int = SERVICE_PORT) -> DataFrame:
    """Per connection: modes and medians of forward gaps in seconds, labelled with the experiment.

    Labels come from the capture path; unlisted captures get null labels.
    The label table has one row per capture and is joined after the
    reduction, when there is one row per connection.
    """
    summary = summarize_gaps(forward_gap_rows(packets, port))
    labels = experiment_params(capture_files).select("capture_id", "experiment", "lbw", "main_flow_bw")
    return summary.join(labels, "capture_id", "left").select(*SUMMARY_COLUMNS)


def write_summaries(summaries: DataFrame, folder: str) -> None:
    """Write summaries as CSV with header, one sub-folder per link speed (``lbw=...``)."""
    summaries.write.mode("overwrite").partitionBy("lbw").option("header", True).csv(folder)


def read_written_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read summaries written by :func:`write_summaries` back with an explicit schema."""
    return spark.read.schema(SUMMARY_SCHEMA).option("header", True).csv(folder).select(*SUMMARY_COLUMNS)


def record_finished(captures: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Record processed capture ids (including those that gave no summary rows) as Parquet."""
    captures.select("capture_id").distinct().write.mode(mode).parquet(folder)


# Jobs -----------------------------------------------------------------------------------------


def match_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each segment, the earliest time the other side acknowledged beyond its sequence number."""
    return _match_acks(_packets(spark, data_dir), None)


def forward_gaps(spark: SparkSession, data_dir: str, port: int = SERVICE_PORT) -> DataFrame:
    """Forward gap rows of the main reduction (service-port segments, positive gaps only)."""
    return forward_gap_rows(_packets(spark, data_dir), port)


def forward_gaps_one_way(spark: SparkSession, data_dir: str, direction: str = "sent",
                         port: int = SERVICE_PORT) -> DataFrame:
    """Forward gaps within one direction, so the two sequence spaces are never mixed."""
    return G.forward_gaps_one_way(_match_acks(_packets(spark, data_dir), port), direction)


def gap_modes(spark: SparkSession, data_dir: str, port: int = SERVICE_PORT) -> DataFrame:
    """Per connection, the most frequent advance, send gap and ACK gap (smallest on ties)."""
    return _gap_modes(forward_gap_rows(_packets(spark, data_dir), port))


def gap_medians(spark: SparkSession, data_dir: str, port: int = SERVICE_PORT) -> DataFrame:
    """Per connection, exact medians of advance, send gap and ACK gap."""
    return _gap_medians(forward_gap_rows(_packets(spark, data_dir), port))


def forward_summary(spark: SparkSession, data_dir: str, port: int = SERVICE_PORT,
                    out_dir: str | None = None) -> DataFrame:
    """Main reduction: per-connection forward summaries, written as CSV per link speed.

    Writes ``<out>/summaries/lbw=<lbw>/*.csv`` (with header, capture_id in
    every row) and ``<out>/finished`` (every capture processed, including
    those that gave no rows), then returns the written summaries.
    """
    out = out_dir or output_dir(spark, "forward_summary", data_dir)
    pk = _packets(spark, data_dir)
    rows = forward_summary_rows(pk, tables.capture_files(spark, data_dir), port)
    write_summaries(rows, f"{out}/summaries")
    record_finished(pk, f"{out}/finished")
    return read_written_summaries(spark, f"{out}/summaries")


def backward_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent matched segments: current minus previous, zeros first, negatives kept."""
    return G.backward_gaps(_match_acks(_packets(spark, data_dir), None))


def backward_gap_rows(packets: DataFrame) -> DataFrame:
    return G.backward_gaps(_match_acks(packets, None))


def backward_summary(spark: SparkSession, data_dir: str, links: list[int] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Backward-gap summaries (bytes and microseconds) for chosen link speeds.

    Captures whose link speed is not in ``links`` (or null) are skipped
    before matching. Writes the gap rows as Parquet partitioned by lbw and
    the summaries as CSV with header, and returns the summaries.
    """
    out = out_dir or output_dir(spark, "backward_summary", data_dir)
    params = experiment_params(tables.capture_files(spark, data_dir)).select("capture_id", "lbw")
    chosen = params.filter(F.col("lbw").isNotNull())
    if links is not None:
        chosen = chosen.filter(F.col("lbw").isin(list(links)))
    # One short row per capture: sent to all tasks, so that no packet is shuffled to meet it.
    chosen = F.broadcast(materialize(chosen))
    pk = _packets(spark, data_dir).join(chosen, "capture_id", "left_semi")
    gaps = backward_gap_rows(pk).join(chosen, "capture_id")
    gaps.write.mode("overwrite").partitionBy("lbw").parquet(f"{out}/gaps")
    stored = spark.read.schema(gaps.schema).parquet(f"{out}/gaps")
    cols = ["capture_id", "stream", "lbw", "l_mode", "gin_mode", "gack_mode", "l_median", "gin_median",
            "gack_median"]
    summary = summarize_gaps(stored, ["capture_id", "stream", "lbw"], seconds=False).select(*cols)
    summary.write.mode("overwrite").option("header", True).csv(f"{out}/summaries")
    return spark.read.schema(BACKWARD_SUMMARY_SCHEMA).option("header", True).csv(f"{out}/summaries")


def gap_quantiles_approx(spark: SparkSession, data_dir: str, port: int = SERVICE_PORT,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of forward gap series, for connections too long for exact medians.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the series length), merged partially on the map side.
    """
    gaps = forward_gap_rows(_packets(spark, data_dir), port)
    long_form = gaps.select(
        "capture_id", "stream",
        F.explode(F.array(
            F.struct(F.lit("l").alias("metric"), F.col("seqlength").alias("v")),
            F.struct(F.lit("gin").alias("metric"), F.col("gin_us").alias("v")),
            F.struct(F.lit("gack").alias("metric"), F.col("gack_us").alias("v")),
        )).alias("s"),
    ).select("capture_id", "stream", "s.metric", "s.v")
    qs = [0.25, 0.5, 0.75]
    agg = long_form.groupBy("capture_id", "stream", "metric").agg(
        F.percentile_approx("v", qs, accuracy).alias("vals"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "capture_id", "stream", "metric",
        F.posexplode("vals").alias("i", "value"), "n",
    ).select(
        "capture_id", "stream", "metric",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"), "n",
    )
