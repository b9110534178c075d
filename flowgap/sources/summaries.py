"""Summary CSV trees written by earlier runs, in both header layouts.

Files of the main layout have the header
``filename,LBW,stream,l_mode,gin_mode,gack_mode,l_median,gin_median,gack_median,MainFlowBW``;
the older layout lacks ``MainFlowBW``. The CSV reader maps columns by
position, so the files are read as text lines instead and every data line is
mapped through its own file's header by name. Header-only and empty files
give no rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of summary files, and the column each maps to.
HEADER_TO_COLUMN = {
    "filename": "filename", "LBW": "lbw", "stream": "stream", "l_mode": "l_mode", "gin_mode": "gin_mode",
    "gack_mode": "gack_mode", "l_median": "l_median", "gin_median": "gin_median", "gack_median": "gack_median",
    "MainFlowBW": "main_flow_bw",
}
COLUMN_TYPES = {
    "filename": "string", "lbw": "bigint", "stream": "bigint", "l_mode": "double", "gin_mode": "double",
    "gack_mode": "double", "l_median": "double", "gin_median": "double", "gack_median": "double",
    "main_flow_bw": "bigint",
}
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*"


# A comma with an even number of quotes after it, so not one inside a quoted field.
SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _fields(col):
    """Fields of a CSV line, without the quotes around them; doubled quotes inside stand for one."""
    fields = F.transform(F.split(col, SEPARATOR), lambda f: F.regexp_replace(F.trim(f), r'^"|"$', ""))
    return F.transform(fields, lambda f: F.replace(f, F.lit('""'), F.lit('"')))


def read_summary_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every summary CSV under ``root``; ``source_file`` is the path relative to ``root``."""
    lines = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
        .select(F.regexp_replace("value", "\r$", "").alias("line"), F.col("_metadata.file_path").alias("file"))
        .filter(F.length("line") > 0)
    )
    # A header holds nothing but known column names; a label may well start like one.
    lines = lines.withColumn("vals", _fields(F.regexp_replace("line", "^\uFEFF", "")))
    is_header = (F.col("vals")[0] == "filename") & F.forall("vals", lambda x: x.isin(*HEADER_TO_COLUMN))
    headers = lines.filter(is_header).groupBy("file").agg(F.first("vals").alias("names"))
    data = lines.filter(~is_header)
    joined = data.join(headers, "file")
    prefix = re.sub(SCHEME, "", root).strip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace("file", SCHEME, ""), "^/*", "")
    cols = [F.substring_index(rel, prefix, -1).alias("source_file")] if prefix != "/" else [rel.alias("source_file")]
    for name, col in HEADER_TO_COLUMN.items():
        raw = F.get(F.col("vals"), F.array_position(F.col("names"), name).cast("int") - 1)
        raw = F.when(raw == "", F.lit(None)).otherwise(raw)
        typ = COLUMN_TYPES[col]
        if typ == "bigint":
            value = F.coalesce(raw.try_cast("bigint"), raw.try_cast("double").try_cast("bigint"))
        else:
            value = raw.try_cast(typ)
        cols.append(value.alias(col))
    return joined.select(*cols)
