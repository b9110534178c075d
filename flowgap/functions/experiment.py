"""Experiment labels parsed from capture paths and summary file labels.

An experiment directory is named ``<lbw>,<nflow>,<flowbw>,<main_flow_bw>``:
link speed in kbit/s, number of flows, rate per cross flow and rate of the
main flow, both in kbyte/s. An older flat layout names the capture file
``dumpfile_<lbw>_<nflow>_<flowbw>[.ext]`` and has no main-flow token.
All parsing is built-in column expressions, so it stays inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A flat-layout capture file name: dumpfile_<lbw>_<nflow>_<flowbw>, optionally with an extension.
FLAT_NAME = r"^(dumpfile_[0-9]+_[0-9]+_[0-9]+)(\..*)?$"
DIGITS = r"^[0-9]+$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_dir(path: Column) -> Column:
    """The path up to (not including) its last '/'; empty when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def parent_name(path: Column) -> Column:
    """The path component just before the file name; null when there is none."""
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"([^/]*)/[^/]*$", 1))


def digits_to_long(token: Column, pattern: str = DIGITS) -> Column:
    """A token as bigint when it is an integer string (per ``pattern``), else null."""
    return F.when(token.rlike(pattern), token.try_cast("bigint"))


def token(tokens: Column, i: int) -> Column:
    """The i-th token (0-based), null when missing."""
    return F.get(tokens, i)


def with_experiment_params(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add layout, experiment, lbw, nflow, flowbw and main_flow_bw parsed from a capture path."""
    path = F.col(path_col)
    name = file_name(path)
    is_flat = name.rlike(FLAT_NAME)
    flat_label = F.regexp_extract(name, FLAT_NAME, 1)
    flat_tokens = F.split(flat_label, "_")
    main_label = parent_name(path)
    main_tokens = F.split(F.translate(main_label, ",", "_"), "_")
    return (
        df.withColumn("layout", F.when(is_flat, F.lit("flat")).otherwise(F.lit("main")))
        .withColumn("experiment", F.when(is_flat, flat_label).otherwise(main_label))
        .withColumn(
            "lbw",
            F.when(is_flat, digits_to_long(token(flat_tokens, 1))).otherwise(digits_to_long(token(main_tokens, 0))),
        )
        .withColumn(
            "nflow",
            F.when(is_flat, digits_to_long(token(flat_tokens, 2))).otherwise(digits_to_long(token(main_tokens, 1))),
        )
        .withColumn(
            "flowbw",
            F.when(is_flat, digits_to_long(token(flat_tokens, 3))).otherwise(digits_to_long(token(main_tokens, 2))),
        )
        .withColumn(
            "main_flow_bw",
            F.when(is_flat, F.lit(None).cast("bigint")).otherwise(digits_to_long(token(main_tokens, 3))),
        )
    )


def with_capture_labels(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add stem, archive_name and summary_name: the names linking a capture to its outputs.

    Expects the columns of :func:`with_experiment_params`.
    """
    name = file_name(F.col(path_col))
    stem = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    main_base = F.concat(stem, F.lit("_"), F.col("experiment"))
    archive = F.when(
        F.col("layout") == "flat", name
    ).otherwise(F.translate(F.concat(main_base, F.lit(".npz")), ",", "_"))
    summary = F.when(
        (F.col("layout") == "main") & F.col("lbw").isNotNull(),
        F.translate(F.concat(F.col("lbw").cast("string"), F.lit("/"), main_base, F.lit("_aggs.csv")), ",", "_"),
    )
    return df.withColumn("stem", stem).withColumn("archive_name", archive).withColumn("summary_name", summary)


def with_label_params(df: DataFrame, label_col: str = "filename", lbw_col: str = "lbw") -> DataFrame:
    """Parse nflow and flowbw (and, for ``dumpfile_`` labels, lbw) from a summary file label.

    Labels of the main layout are the experiment directory with commas as
    underscores (``<lbw>_<nflow>_<flowbw>_<main>[_rN]``); older labels are
    ``dumpfile_<lbw>_<nflow>_<flowbw>``. Missing or non-integer tokens give null.
    """
    label = F.col(label_col)
    tokens = F.split(label, "_")
    older = label.startswith("dumpfile_")
    return (
        df.withColumn(
            lbw_col,
            F.when(older, digits_to_long(token(tokens, 1), SIGNED_INTEGER)).otherwise(F.col(lbw_col).cast("bigint")),
        )
        .withColumn(
            "nflow",
            F.when(older, digits_to_long(token(tokens, 2), SIGNED_INTEGER)).otherwise(
                digits_to_long(token(tokens, 1), SIGNED_INTEGER)
            ),
        )
        .withColumn(
            "flowbw",
            F.when(older, digits_to_long(token(tokens, 3), SIGNED_INTEGER)).otherwise(
                digits_to_long(token(tokens, 2), SIGNED_INTEGER)
            ),
        )
    )
