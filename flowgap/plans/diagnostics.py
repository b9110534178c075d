"""Diagnostics over backward gaps: sequence check, length statistics, histograms,
densities, ratio points, aligned series, samples and a per-capture quality report."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.operators import gaps as G
from flowgap.operators.matching import match_acks, match_acks_marked
from flowgap.operators.scans import FRAME_BUCKET_BITS, TIME_BUCKET_BITS, neighbour
from flowgap.plans.reduction import SERVICE_PORT
from flowgap.session import materialize, output_dir
from flowgap.sources import tables

CONNECTION = ["capture_id", "stream"]
MATCH_INPUT = ["capture_id", "stream", "timestamp_us", "sent", "seqnum", "acknum", "src_port", "dst_port"]
# Upper limit on histogram bins, as in the usual distribution plots.
MAX_BINS = 50
GRID_POINTS = 100
# The density grid extends this many kernel widths beyond the data.
GRID_CUT = 3
# Kernel widths beyond which exp(-d^2 / 2) is zero in double precision.
KERNEL_REACH = 39


def backward_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward gap rows of all stored packets (the input of every diagnostic here)."""
    return G.backward_gaps(match_acks(tables.packets(spark, data_dir, MATCH_INPUT), None))


def check_sequences(gaps: DataFrame) -> DataFrame:
    """Per connection: rows, rows with negative length, pass/fail result and first offending time."""
    neg = F.col("seqlength") < 0
    return gaps.groupBy(*CONNECTION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(neg).alias("n_negative"),
        F.min(F.when(neg, F.col("timestamp_us"))).alias("first_negative_ts_us"),
    ).select(*CONNECTION, "n_rows", "n_negative", (F.col("n_negative") == 0).alias("passed"),
             "first_negative_ts_us")


def sequence_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per connection, whether any sent segment went backwards; offending rows written in time order."""
    out = out_dir or output_dir(spark, "sequence_check", data_dir)
    gaps = materialize(backward_gap_rows(spark, data_dir))
    gaps.filter(F.col("seqlength") < 0).select(
        *CONNECTION, "timestamp_us", "prev_ts_us", "seqnum", "prev_seqnum", "seqlength", "gin_us"
    ).orderBy(*CONNECTION, "timestamp_us", "seqnum").write.mode("overwrite").parquet(f"{out}/offending")
    return check_sequences(gaps)


def stats_of_lengths(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy(*CONNECTION).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("seqlength").alias("mean_l"),
        F.stddev_pop("seqlength").alias("std_l"),
        F.min("seqlength").alias("min_l"),
        F.max("seqlength").alias("max_l"),
        F.median("seqlength").alias("median_l"),
    )


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: mean, population std, min, max and median of backward lengths (zero row included)."""
    return stats_of_lengths(backward_gap_rows(spark, data_dir))


def _long_series(gaps: DataFrame) -> DataFrame:
    return gaps.select(
        *CONNECTION,
        F.explode(F.array(
            F.struct(F.lit("l").alias("metric"), F.col("seqlength").alias("v")),
            F.struct(F.lit("gin").alias("metric"), F.col("gin_us").alias("v")),
            F.struct(F.lit("gack").alias("metric"), F.col("gack_us").alias("v")),
        )).alias("s"),
    ).select(*CONNECTION, "s.metric", F.col("s.v").cast("double").alias("v"))


def histogram(gaps: DataFrame, bins: int | None = None) -> DataFrame:
    """Equal-width histogram of each series between its minimum and maximum.

    Default bin count: Freedman-Diaconis, at most 50; the square root of n
    when the IQR is 0; 1 for fewer than two values. Series are reduced to value
    counts first, so the binning joins one row per distinct value.
    """
    series = _long_series(gaps)
    counts = series.groupBy(*CONNECTION, "metric", "v").agg(F.count(F.lit(1)).alias("c"))
    # Statistics from the value counts: percentiles weighted by each value's frequency.
    stats = counts.groupBy(*CONNECTION, "metric").agg(
        F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.percentile("v", [0.25, 0.75], F.col("c")).alias("q"),
    )
    n = F.col("n").cast("double")
    iqr = F.col("q")[1] - F.col("q")[0]
    fd = F.ceil((F.col("hi") - F.col("lo")) / (2 * iqr * F.pow(n, -1.0 / 3)))
    auto = F.when(F.col("n") < 2, F.lit(1)).when(iqr > 0, F.least(F.lit(MAX_BINS), fd)).otherwise(F.floor(F.sqrt(n)))
    stats = stats.withColumn("bins", (F.lit(bins) if bins else auto).cast("int"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    bucket = F.when(F.col("w") > 0, F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.col("bins"))
                    ).otherwise(F.lit(1)).cast("int")
    binned = counts.join(stats, [*CONNECTION, "metric"]).withColumn("bucket", bucket)
    return binned.groupBy(*CONNECTION, "metric", "bins", "bucket", "lo", "w").agg(F.sum("c").alias("count")).select(
        *CONNECTION, "metric", "bins", "bucket",
        (F.col("lo") + (F.col("bucket") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bucket") * F.col("w")).alias("upper"),
        "count",
    )


def gap_histogram(spark: SparkSession, data_dir: str, bins: int | None = None) -> DataFrame:
    """Histogram table of backward length, send gap and ACK gap per connection."""
    return histogram(backward_gap_rows(spark, data_dir), bins)


def density(gaps: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per series on an evenly spaced grid (Scott's rule for the width).

    The kernel width is ``s * n^(-1/5)`` with the sample standard deviation
    ``s``; the grid runs from ``min - 3h`` to ``max + 3h``. Each distinct
    value contributes ``count * kernel`` at the grid points where its kernel is
    not zero in double precision, which in series with a long tail are few. The
    smallest value of a series visits the whole grid, so every point has a row.
    """
    series = _long_series(gaps)
    counts = series.groupBy(*CONNECTION, "metric", "v").agg(F.count(F.lit(1)).alias("c"))
    stats = series.groupBy(*CONNECTION, "metric").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).withColumn(
        "start", F.col("lo") - GRID_CUT * F.col("h")
    ).withColumn("step", (F.col("hi") - F.col("lo") + 2 * GRID_CUT * F.col("h")) / (points - 1))
    placed = counts.join(stats, [*CONNECTION, "metric"]).withColumn("_at", (F.col("v") - F.col("start")) / F.col("step")
                                                                    ).withColumn("_reach", KERNEL_REACH * F.col("h") / F.col("step"))
    everywhere = F.col("v") == F.col("lo")
    first = F.when(everywhere, 0).otherwise(F.greatest(F.lit(0), F.ceil(F.col("_at") - F.col("_reach"))))
    last = F.when(everywhere, points - 1).otherwise(F.least(F.lit(points - 1), F.floor(F.col("_at") + F.col("_reach"))))
    grid = placed.select("*", first.alias("_first"), last.alias("_last")).filter("_first <= _last").withColumn(
        "point", F.explode(F.sequence("_first", "_last"))
    ).withColumn("x", F.col("start") + F.col("point") * F.col("step"))
    kernel = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.col("h") * F.col("h")))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return grid.groupBy(*CONNECTION, "metric", "point", "x", "n", "h").agg(F.sum(kernel).alias("_k")).select(
        *CONNECTION, "metric", F.col("point").cast("int").alias("point"), "x", (F.col("_k") / norm).alias("density")
    )


def gap_density(spark: SparkSession, data_dir: str, points: int = GRID_POINTS) -> DataFrame:
    """Kernel density of backward length, send gap and ACK gap per connection."""
    return density(backward_gap_rows(spark, data_dir), points)


def ratios(gaps: DataFrame) -> DataFrame:
    """Scatter points per gap row: length and gaps, their ratios and log-scaled gaps."""
    return gaps.select(
        *CONNECTION, "timestamp_us", "seqnum", "seqlength", "gin_us", "gack_us",
        F.try_divide(F.col("seqlength").cast("double"), F.col("gin_us").cast("double")).alias("l_per_gin"),
        F.try_divide(F.col("gack_us").cast("double"), F.col("gin_us").cast("double")).alias("gack_per_gin"),
        F.when(F.col("gin_us") > 0, F.log10(F.col("gin_us").cast("double"))).alias("log_gin"),
        F.when(F.col("gack_us") > 0, F.log10(F.col("gack_us").cast("double"))).alias("log_gack"),
    )


def packet_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backward gap row: the scatter points of length and gaps."""
    return ratios(backward_gap_rows(spark, data_dir))


def sample(gaps: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Repeatable sample without replacement: a row is kept when a seeded hash of its key is below ``fraction``.

    The decision depends only on the row's key and the seed, never on
    partitioning, row order or task retries.
    """
    h = F.xxhash64(F.lit(seed), *CONNECTION, "timestamp_us", "seqnum")
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return gaps.filter(u < F.lit(fraction))


def sample_gaps(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Repeatable half sample of backward gap rows."""
    return sample(backward_gap_rows(spark, data_dir), fraction, seed).select(
        *CONNECTION, "timestamp_us", "seqnum", "ack_ts_us", "seqlength", "gin_us", "gack_us"
    )


def series(gaps: DataFrame) -> DataFrame:
    """Per connection, aligned arrays of time, length, send gap and ACK gap in time order.

    The output is by definition one row per connection holding all of its
    rows; use it for connections of inspectable size.
    """
    rows = F.array_sort(F.collect_list(F.struct("timestamp_us", "seqnum", "seqlength", "gin_us", "gack_us")))
    agg = gaps.groupBy(*CONNECTION).agg(rows.alias("r"))
    return agg.select(
        *CONNECTION, F.size("r").cast("bigint").alias("n"),
        F.transform("r", lambda e: e["timestamp_us"].cast("double")).alias("ts"),
        F.transform("r", lambda e: e["seqlength"].cast("double")).alias("l"),
        F.transform("r", lambda e: e["gin_us"].cast("double")).alias("gin"),
        F.transform("r", lambda e: e["gack_us"].cast("double")).alias("gack"),
    )


def stream_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection, four aligned float arrays of its backward gaps."""
    return series(backward_gap_rows(spark, data_dir))


def stream_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Diagnostics for connections that pass the sequence check.

    Writes the histogram, density, ratio and series tables of the passing
    connections as Parquet under the job's folder and returns one profile
    row per passing connection: length statistics, histogram bin count for
    lengths, and approximate medians of the per-row rate and gap ratio. The
    series keep one row per gap, in time order, so that a long connection is
    not gathered into one row.
    """
    out = out_dir or output_dir(spark, "stream_profile", data_dir)
    gaps = backward_gap_rows(spark, data_dir)
    passing = check_sequences(gaps).filter("passed").select(*CONNECTION)
    ok = materialize(gaps.join(passing, CONNECTION, "left_semi"))
    histogram(ok).write.mode("overwrite").parquet(f"{out}/histogram")
    density(ok).write.mode("overwrite").parquet(f"{out}/density")
    ratios(ok).write.mode("overwrite").parquet(f"{out}/ratios")
    slices = ok.withColumn("time_slice", F.shiftright("timestamp_us", TIME_BUCKET_BITS))
    slices.select(*CONNECTION, "time_slice", "timestamp_us", "seqlength", "gin_us", "gack_us").repartition(
        *CONNECTION, "time_slice"
    ).sortWithinPartitions(*CONNECTION, "timestamp_us").write.mode("overwrite").parquet(f"{out}/series")
    ratio_medians = ratios(ok).groupBy(*CONNECTION).agg(
        F.percentile_approx("l_per_gin", 0.5).alias("median_l_per_gin"),
        F.percentile_approx("gack_per_gin", 0.5).alias("median_gack_per_gin"),
    )
    bins = spark.read.parquet(f"{out}/histogram").filter(F.col("metric") == "l").groupBy(*CONNECTION).agg(
        F.max("bins").alias("l_bins")
    )
    return stats_of_lengths(ok).join(ratio_medians, CONNECTION, "left").join(bins, CONNECTION, "left")


def capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture: stored and distinct rows, late rows, rows without endpoints, failed checks, summarised connections."""
    stored = tables.packets(spark, data_dir, ["frame_no", *MATCH_INPUT, "src"])
    # Copies of a packet share its frame_no, so each row's predecessor tells whether it is one, and whether it is late.
    frame = F.struct("frame_no")
    placed = neighbour(
        stored.select("capture_id", "stream", "frame_no", "timestamp_us", F.col("src").isNull().alias("_bare"), frame.alias("frame")),
        ["capture_id"], ["frame_no"], ["frame", "timestamp_us"], F.shiftright("frame_no", FRAME_BUCKET_BITS),
        following=False, prefix="prev_",
    ).withColumn("_new", ~F.col("prev_frame").eqNullSafe(F.col("frame")))
    streams = placed.groupBy(*CONNECTION).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("_new").alias("n_packets"),
        F.count_if(F.col("_new") & (F.col("timestamp_us") < F.col("prev_timestamp_us"))).alias("n_late"),
        F.count_if(F.col("_new") & F.col("_bare")).alias("n_no_endpoints"),
    )
    base = streams.groupBy("capture_id").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_packets", "n_late", "n_no_endpoints")],
        F.count_if(F.col("stream").isNotNull() & (F.col("n_packets") > 0)).alias("n_streams"),
    )
    # Both kinds of gaps come from one match.
    matched = materialize(match_acks_marked(stored, SERVICE_PORT))
    failed = check_sequences(G.backward_gaps(matched)).groupBy("capture_id").agg(F.count_if(~F.col("passed")).alias("n_failed_check"))
    captures = tables.capture_files(spark, data_dir)
    # A connection has a summary exactly when it has a forward gap row.
    summarised = G.forward_gaps(matched.filter("at_port")).select(*CONNECTION).distinct().groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_summarised")
    )
    listed = captures.select("capture_id").distinct().withColumn("listed", F.lit(True))
    return (
        base
        .join(failed, "capture_id", "left").join(summarised, "capture_id", "left").join(listed, "capture_id", "left")
        .select(
            "capture_id", "n_rows", "n_packets", "n_late", "n_no_endpoints",
            "n_streams", F.coalesce("n_failed_check", F.lit(0)).alias("n_failed_check"),
            F.coalesce("n_summarised", F.lit(0)).alias("n_summarised"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )
