"""Feature table and link-model jobs over per-connection summaries.

Earlier runs left summary CSV files in two layouts; their rows are the
``stream_summaries`` table. The feature table adds experiment labels, traffic
load, overflow flags and the fit's points (send rate ``x = l/gin`` in bytes/s
and gap ratio ``y = gack/gin``); the hinge fit per link speed then estimates
available rate (the knee) and capacity (1/slope).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.functions.experiment import with_label_params
from flowgap.functions.features import (
    with_overflow_flag,
    with_stream_ratios,
    with_traffic_load,
    with_unit_conversions,
)
from flowgap.operators.hinge import fit_hinge, predict
from flowgap.session import output_dir
from flowgap.sources import tables

# Summary files of the older layout hold gaps in microseconds.
OLDER_LAYOUT_FILE = "outdata/aggs.csv"
GAP_STATS = ["gin_mode", "gack_mode", "gin_median", "gack_median"]
SUMMARY_STATS = ["l_mode", "gin_mode", "gack_mode", "l_median", "gin_median", "gack_median"]
FEATURE_COLUMNS = [
    "source_file", "filename", "lbw", "stream", *SUMMARY_STATS, "main_flow_bw", "nflow", "flowbw",
    "cross_traffic_bw", "available_bw", "overflow", "is_overflown", "l_over_gin", "gack_over_gin",
    "available_bytes_s", "headroom_bytes_s", "is_saturated",
]
MODEL_COLUMNS = ["lbw", "n_points", "knee", "slope", "capacity", "sse", "status"]


def summaries_in_seconds(summaries: DataFrame) -> DataFrame:
    """Distinct summary rows with every gap statistic in seconds (older-layout rows divided by 1e6)."""
    older = F.col("source_file") == F.lit(OLDER_LAYOUT_FILE)
    out = summaries.distinct()
    for c in GAP_STATS:
        out = out.withColumn(c, F.when(older, F.col(c) / F.lit(1e6)).otherwise(F.col(c)))
    return out


def features(summaries: DataFrame, kbyte: int = 1000) -> DataFrame:
    """The feature table: one row per distinct summary row, with labels, load, flags and ratios."""
    base = with_label_params(summaries_in_seconds(summaries))
    full = with_stream_ratios(with_overflow_flag(with_traffic_load(base, kbyte), kbyte))
    return full.select(*FEATURE_COLUMNS)


def fit_points(feature_rows: DataFrame, x: str = "l_over_gin", y: str = "gack_over_gin",
               groups: list[str] | None = None) -> DataFrame:
    """The fit's points: rows with non-null x, y and group keys."""
    groups = groups or ["lbw"]
    cond = F.col(x).isNotNull() & F.col(y).isNotNull()
    for g in groups:
        cond = cond & F.col(g).isNotNull()
    return feature_rows.filter(cond).withColumn("x", F.col(x)).withColumn("y", F.col(y))


def link_models(feature_rows: DataFrame, x: str = "l_over_gin", y: str = "gack_over_gin") -> DataFrame:
    return fit_hinge(fit_points(feature_rows, x, y).select("lbw", "x", "y"), ["lbw"]).select(*MODEL_COLUMNS)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(tables.stream_summaries(spark, data_dir))


# Jobs -----------------------------------------------------------------------------------------


def build_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   single_file: bool = True) -> DataFrame:
    """Combine all summary files into the feature table and write it as CSV with header.

    With ``single_file`` the table is written by one task as one CSV file
    (the feature table has one row per connection, far smaller than the
    packets); set it to False to write part files in parallel.
    """
    out = out_dir or output_dir(spark, "build_features", data_dir)
    rows = _features(spark, data_dir)
    (rows.repartition(1) if single_file else rows).write.mode("overwrite").option("header", True).csv(
        f"{out}/features"
    )
    return rows


def traffic_load(spark: SparkSession, data_dir: str, kbyte: int = 1000) -> DataFrame:
    """Per label: cross traffic and available rate as originally written, plus bytes/s."""
    base = with_label_params(tables.stream_summaries(spark, data_dir).select("filename", "lbw").distinct())
    return with_traffic_load(base, kbyte).select(
        "filename", "lbw", "nflow", "flowbw", "cross_traffic_bw", "available_bw", "available_bytes_s"
    ).distinct()


def overflow_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overflow flag as originally written, beside headroom and saturation in bytes/s."""
    base = with_label_params(
        tables.stream_summaries(spark, data_dir).select("filename", "lbw", "main_flow_bw").distinct()
    )
    return with_overflow_flag(with_traffic_load(base)).select(
        "filename", "lbw", "main_flow_bw", "overflow", "is_overflown", "headroom_bytes_s", "is_saturated"
    ).distinct()


def stream_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per summary row: ratios of medians (the fit's points) and of modes."""
    base = with_label_params(summaries_in_seconds(tables.stream_summaries(spark, data_dir)))
    return with_stream_ratios(base, modes=True).select(
        "source_file", "filename", "lbw", "stream", "l_over_gin", "gack_over_gin",
        "l_over_gin_mode", "gack_over_gin_mode",
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in unit conversions on the feature table."""
    return with_unit_conversions(_features(spark, data_dir)).select(
        "source_file", "filename", "lbw", "stream", "l_median_bits", "l_median_kbytes",
        "flowbw_kbit_s", "main_flow_bw_kbit_s", "cross_traffic_kbit_s", "available_kbit_s",
    )


def select_links(spark: SparkSession, data_dir: str, links: list[int] | None = None) -> DataFrame:
    """Feature rows of chosen link speeds (all non-null link speeds when ``links`` is None)."""
    rows = _features(spark, data_dir)
    rows = rows.filter(F.col("lbw").isNotNull()) if links is None else rows.filter(F.col("lbw").isin(list(links)))
    return rows.select("source_file", "filename", "lbw", "stream", "l_median", "gin_median", "gack_median",
                       "l_over_gin", "gack_over_gin")


def link_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link speed: distinct segment-size modes, highest send rate, first row's cross traffic."""
    rows = _features(spark, data_dir).filter(F.col("lbw").isNotNull())
    first = F.min(F.struct("source_file", "filename", "stream", F.col("cross_traffic_bw").isNull().alias("_n"),
                           "cross_traffic_bw"))
    return rows.groupBy("lbw").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("l_mode").alias("n_l_modes"),
        F.max("l_over_gin").alias("max_l_over_gin"),
        first.alias("_first"),
    ).select("lbw", "n_rows", "n_l_modes", "max_l_over_gin",
             F.col("_first.cross_traffic_bw").alias("first_cross_traffic_bw"))


def fit_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link speed, the least-squares hinge fit over the feature table's points."""
    return link_models(_features(spark, data_dir))


def fit_link_model_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit with points from modes instead of medians."""
    rows = with_stream_ratios(
        with_label_params(summaries_in_seconds(tables.stream_summaries(spark, data_dir))), modes=True
    )
    return link_models(rows, "l_over_gin_mode", "gack_over_gin_mode")


def fitted_curve(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Each fitted link's model at ``points`` evenly spaced rates from 0 to its highest rate."""
    rows = _features(spark, data_dir)
    models = link_models(rows).filter(F.col("status") == "ok")
    top = fit_points(rows).groupBy("lbw").agg(F.max("x").alias("max_x"))
    grid = models.join(top, "lbw").select(
        "lbw", "knee", "slope", "max_x", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    x = F.col("i") * F.col("max_x") / F.lit(points - 1)
    return grid.select("lbw", F.col("i").cast("int").alias("i"), x.alias("x"),
                       predict(x, F.col("knee"), F.col("slope")).alias("y"))


def fit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point of a fitted link: the model's prediction and the residual."""
    rows = _features(spark, data_dir)
    models = link_models(rows).filter(F.col("status") == "ok").select("lbw", "knee", "slope")
    pts = fit_points(rows).join(models, "lbw")
    pred = predict(F.col("x"), F.col("knee"), F.col("slope"))
    return pts.select("source_file", "filename", "lbw", "stream", "x", "y", pred.alias("predicted"),
                      (F.col("y") - pred).alias("residual"))


def fit_experiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hinge fit per experiment (lbw, nflow, flowbw), with the label-implied available rate."""
    keys = ["lbw", "nflow", "flowbw"]
    rows = _features(spark, data_dir)
    pts = fit_points(rows, groups=keys).select(*keys, "x", "y")
    fits = fit_hinge(pts, keys)
    return with_traffic_load(fits).select(
        *keys, "n_points", "knee", "slope", "capacity", "sse", "status", "available_bytes_s"
    )
