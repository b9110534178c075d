"""What the corpus operators share: stored intermediate tables, whole rows as one column, the word pattern."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.session import shared_root

# A word is a run of anything but ASCII white space (space, tab, line feed, VT, FF, CR).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no other job uses."""
    return f"{shared_root(spark)}/flowgap/llm/{name}-{uuid.uuid4().hex}"


# Per open scope of ``dropping_intermediates``, the folders of the tables stored in it.
_scopes: list[list[str]] = []


@contextmanager
def dropping_intermediates(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that are stored inside this scope when it ends, but for those taken out of the list that it gives."""
    made: list[str] = []
    _scopes.append(made)
    try:
        yield made
    finally:
        _scopes.remove(made)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return the stored rows.

    The stored copy cuts the lineage, survives the loss of executors and has a
    known size, so Spark broadcasts it in a join only when it really is small.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    if _scopes:
        _scopes[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as the struct ``row``, in which no name can clash with those that an operator adds."""
    return F.struct(*("`" + name.replace("`", "``") + "`" for name in docs.columns)).alias("row")
