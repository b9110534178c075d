"""Session helpers: where jobs keep their durable outputs.

Jobs that write results (summaries, consolidated gaps, resume state) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``. On a
local master with no such setting, a fresh temporary folder is used instead;
on a cluster the setting is required, because a machine-local folder would
not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}
# Layout version of stored job outputs; a new layout never reads state written by an older one.
OUTPUT_LAYOUT = "layout-3"
# Stored bytes per task of a large shuffle: about a million packets.
TASK_BYTES = 8 << 20


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job outputs (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="flowgap-")
        sc.setCheckpointDir(path)
        _LOCAL_FALLBACK[key] = path
    return _LOCAL_FALLBACK[key]


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    tail = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of ``job`` over the tables in ``data_dir``."""
    return f"{shared_root(spark)}/flowgap/{OUTPUT_LAYOUT}/{job}/{dataset_key(data_dir)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored rows.

    Used where one computed table feeds several outputs, so that its
    upstream shuffles run once; the stored copy also survives executor loss.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` over more tasks than the session's number, where the files it reads are large.

    Steps that sort or count by ``keys`` then follow without another shuffle, and the memory of
    one task does not grow with the input. Small input is left as it is.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    # Spark lists its files as encoded addresses.
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    parts = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths) // TASK_BYTES
    return df.repartition(parts, *keys) if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else df
