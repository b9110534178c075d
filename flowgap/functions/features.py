"""Feature columns derived from per-connection summaries.

Rates: ``lbw`` is kbit/s, ``flowbw`` and ``main_flow_bw`` are kbyte/s, lengths
are bytes and gaps seconds. ``available_bw`` and ``overflow`` are kept exactly
as the original formulas were written (they mix units and misplace a
parenthesis); ``available_bytes_s``, ``headroom_bytes_s`` and ``is_saturated``
are the unit-consistent versions beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes per kbit/s of link speed (1000 bits / 8).
BYTES_PER_KBIT = 125


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is 0 or any operand is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_traffic_load(df: DataFrame, kbyte: int = 1000) -> DataFrame:
    """cross_traffic_bw, available_bw (as written) and available_bytes_s (consistent units)."""
    cross = (F.col("nflow") - 1) * F.col("flowbw")
    return (
        df.withColumn("cross_traffic_bw", cross)
        .withColumn("available_bw", F.col("lbw") - F.col("cross_traffic_bw"))
        .withColumn(
            "available_bytes_s",
            F.lit(BYTES_PER_KBIT) * F.col("lbw") - F.lit(kbyte) * F.col("cross_traffic_bw"),
        )
    )


def with_overflow_flag(df: DataFrame, kbyte: int = 1000) -> DataFrame:
    """overflow and is_overflown as originally written, plus headroom_bytes_s and is_saturated.

    Expects ``available_bytes_s`` from :func:`with_traffic_load`.
    """
    return (
        df.withColumn("overflow", F.col("main_flow_bw") + F.col("nflow") - F.col("flowbw"))
        .withColumn("is_overflown", F.col("overflow") < 0)
        .withColumn("headroom_bytes_s", F.col("available_bytes_s") - F.lit(kbyte) * F.col("main_flow_bw"))
        .withColumn("is_saturated", F.col("headroom_bytes_s") < 0)
    )


def with_stream_ratios(df: DataFrame, modes: bool = False) -> DataFrame:
    """l_over_gin (bytes/s) and gack_over_gin: ratios of medians, optionally also of modes."""
    out = df.withColumn("l_over_gin", ratio(F.col("l_median"), F.col("gin_median"))).withColumn(
        "gack_over_gin", ratio(F.col("gack_median"), F.col("gin_median"))
    )
    if modes:
        out = out.withColumn("l_over_gin_mode", ratio(F.col("l_mode"), F.col("gin_mode"))).withColumn(
            "gack_over_gin_mode", ratio(F.col("gack_mode"), F.col("gin_mode"))
        )
    return out


def with_unit_conversions(df: DataFrame) -> DataFrame:
    """Opt-in conversions: bytes to bits and kbytes, kbyte/s to kbit/s."""
    return (
        df.withColumn("l_median_bits", F.col("l_median") * 8)
        .withColumn("l_median_kbytes", F.col("l_median") / 1024)
        .withColumn("flowbw_kbit_s", F.col("flowbw") * 8)
        .withColumn("main_flow_bw_kbit_s", F.col("main_flow_bw") * 8)
        .withColumn("cross_traffic_kbit_s", F.col("cross_traffic_bw") * 8)
        .withColumn("available_kbit_s", F.col("lbw") - F.col("cross_traffic_kbit_s"))
    )
