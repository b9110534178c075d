"""Jobs over packet trains: round-trip times, and link models per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.functions.features import ratio
from flowgap.operators import trains as T
from flowgap.operators.hinge import fit_hinge
from flowgap.operators.packets import remote_port
from flowgap.operators.scans import TIME_BUCKET_BITS, neighbour
from flowgap.operators.summary import gap_medians
from flowgap.plans.estimate import all_packets
from flowgap.plans.reduction import SERVICE_PORT
from flowgap.session import materialize, output_dir
from flowgap.sources import tables
from flowgap.sources.catalog import experiment_params

TRAIN = [*T.DIRECTION, "first_ts_us"]
TRAIN_INPUT = ["capture_id", "frame_no", "timestamp_us", "stream", "sent", "seqnum", "ack", "acknum", "src_port", "dst_port"]


def _in_trains(packets: DataFrame, idle_us: int) -> DataFrame:
    return materialize(T.with_train(packets, idle_us))


def round_trip_times(spark: SparkSession, data_dir: str, idle_us: int = T.IDLE_US) -> DataFrame:
    """Per packet train of a connection and direction: how many segments were answered, and how fast.

    A train ends at a pause above ``idle_us``; trains without an answered segment give no row.
    """
    packets = _in_trains(tables.packets(spark, data_dir, TRAIN_INPUT), idle_us)
    spans = packets.groupBy(*TRAIN).agg(F.max("timestamp_us").alias("last_ts_us"))
    answered = T.answered_segments(packets).withColumn("rtt", F.col("answer_us") - F.col("timestamp_us"))
    times = answered.groupBy(*TRAIN).agg(
        F.count(F.lit(1)).alias("n_answered"), F.min("rtt").alias("min_rtt_us"),
        F.median("rtt").alias("median_rtt_us"), F.max("rtt").alias("max_rtt_us"),
    )
    return times.join(spans, TRAIN).select(*TRAIN, "last_ts_us", "n_answered", "min_rtt_us", "median_rtt_us", "max_rtt_us")


def train_points(answered: DataFrame) -> DataFrame:
    """One point (x, y) per train: send rate in bytes/s and gap ratio, from medians over its gaps.

    Gaps are next minus current number, time and answer time, in order of time, where all three are positive.
    """
    following = neighbour(
        answered, TRAIN, ["timestamp_us", "seqnum"], ["seqnum", "timestamp_us", "answer_us"],
        F.shiftright("timestamp_us", TIME_BUCKET_BITS), following=True, prefix="next_",
    )
    step = F.pmod(F.col("next_seqnum") - F.col("seqnum") + T.HALF, F.lit(2 * T.HALF)) - T.HALF
    gaps = following.select(
        *TRAIN, step.alias("seqlength"), (F.col("next_timestamp_us") - F.col("timestamp_us")).alias("gin_us"),
        (F.col("next_answer_us") - F.col("answer_us")).alias("gack_us"),
    ).filter("seqlength > 0 and gin_us > 0 and gack_us > 0")
    return gap_medians(gaps, TRAIN).select(
        *TRAIN, ratio(F.col("l_median"), F.col("gin_median_us") / 1e6).alias("x"),
        ratio(F.col("gack_median_us"), F.col("gin_median_us")).alias("y"),
    )


def track_links(spark: SparkSession, data_dir: str, port: int = SERVICE_PORT, idle_us: int = T.IDLE_US,
                out_dir: str | None = None) -> DataFrame:
    """Per link speed and UTC day, the hinge model over the packet trains that began that day.

    Every train counts once, so a transfer of many days counts whenever it sends. The points behind
    the estimates are written to ``<out>/points``.
    """
    out = out_dir or output_dir(spark, "track_links", data_dir)
    packets = _in_trains(all_packets(spark, data_dir, out, TRAIN_INPUT), idle_us)
    answered = T.answered_segments(packets).filter(remote_port() == port)
    links = experiment_params(tables.capture_files(spark, data_dir)).select("capture_id", "lbw").dropna()
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("first_ts_us") / 86_400_000_000).cast("int"))
    points = train_points(answered).join(links, "capture_id").withColumn("day", day)
    points.write.mode("overwrite").parquet(f"{out}/points")
    stored = spark.read.schema(points.schema).parquet(f"{out}/points")
    return fit_hinge(stored.select("lbw", "day", "x", "y"), ["lbw", "day"]).select(
        "lbw", "day", "n_points", "knee", "slope", "capacity", "status")
