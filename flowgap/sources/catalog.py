"""The capture catalog: which capture files exist, what experiment they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgap.functions.experiment import file_name, parent_dir, with_capture_labels, with_experiment_params


def distinct_captures(capture_files: DataFrame) -> DataFrame:
    """One row per capture_id; listing rows equal in capture_id are copies."""
    return capture_files.dropDuplicates(["capture_id"])


def capture_catalog(capture_files: DataFrame) -> DataFrame:
    """Captures with experiment_dir, file_name and kind ('archive', 'csv', 'raw' or 'other')."""
    name = file_name(F.col("path"))
    lower = F.lower(name)
    kind = (
        F.when(lower.endswith(".npz"), F.lit("archive"))
        .when(lower.endswith(".csv"), F.lit("csv"))
        .when(F.instr(name, ".") == 0, F.lit("raw"))
        .otherwise(F.lit("other"))
    )
    return distinct_captures(capture_files).select(
        "capture_id", "path",
        parent_dir(F.col("path")).alias("experiment_dir"),
        name.alias("file_name"),
        kind.alias("kind"),
        "size_bytes", "modified_at",
    )


def experiment_params(capture_files: DataFrame) -> DataFrame:
    """Per capture: layout, experiment label and the integers lbw, nflow, flowbw, main_flow_bw."""
    return with_experiment_params(distinct_captures(capture_files).select("capture_id", "path")).select(
        "capture_id", "layout", "experiment", "lbw", "nflow", "flowbw", "main_flow_bw"
    )


def capture_labels(capture_files: DataFrame) -> DataFrame:
    """Per capture: file stem, archive name and per-link summary file name."""
    base = with_experiment_params(distinct_captures(capture_files).select("capture_id", "path"))
    return with_capture_labels(base).select("capture_id", "stem", "archive_name", "summary_name")


def experiment_catalog(capture_files: DataFrame, listings: DataFrame) -> DataFrame:
    """Experiment directories holding captures, their capture counts and whether a listing exists."""
    dirs = (
        distinct_captures(capture_files)
        .select(parent_dir(F.col("path")).alias("experiment_dir"), "capture_id")
        .groupBy("experiment_dir")
        .agg(F.count_distinct("capture_id").alias("n_captures"))
    )
    listed = listings.filter(F.col("listing").isNotNull()).select("experiment_dir").distinct().withColumn(
        "has_listing", F.lit(True)
    )
    return dirs.join(listed, "experiment_dir", "left").select(
        "experiment_dir", "n_captures", F.coalesce("has_listing", F.lit(False)).alias("has_listing")
    )


def attach_context(capture_files: DataFrame, local_addresses: DataFrame) -> DataFrame:
    """Per capture: path, experiment_dir, parsed experiment parameters and the local address."""
    base = with_experiment_params(distinct_captures(capture_files).select("capture_id", "path")).withColumn(
        "experiment_dir", parent_dir(F.col("path"))
    )
    return base.join(local_addresses, "experiment_dir", "left").select(
        "capture_id", "path", "experiment_dir", "experiment", "lbw", "nflow", "flowbw", "main_flow_bw", "local_ip"
    )


def pending_captures(capture_files: DataFrame, packets: DataFrame) -> DataFrame:
    """Listed captures with no decoded packet rows yet (an anti-join on capture_id).

    The packet side is reduced to its distinct capture ids first; the partial
    aggregation leaves one row per capture and task before the shuffle.
    """
    have = packets.select("capture_id").distinct()
    return distinct_captures(capture_files).select("capture_id", "path").join(have, "capture_id", "left_anti")
