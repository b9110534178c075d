"""Bring rows with equal bucket keys together in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_cells(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (bucket, id, ...) sorted by bucket and cell, without the buckets that hold a single row.

    A bucket of more than ``size`` rows is cut into parts of about that size, and each pair of parts,
    a part with itself included, is a cell. So every pair of rows of a bucket meets in a cell, and no cell
    holds more than about twice ``size`` rows. ``part`` is the row's part; ``cell`` tells the cells of a bucket apart.
    """
    counts = rows.groupBy("bucket").count().filter(F.col("count") > 1)
    parts = counts.select("bucket", F.ceil(F.col("count") / size).cast("bigint").alias("parts"))
    cells = F.expr("if(parts = 1, array(0L), transform(sequence(0L, parts - 1), "
                   "x -> least(x, part) * parts + greatest(x, part)))")
    return (
        rows.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("cell", F.explode(cells)).drop("parts")
        .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    )


def cell_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole cells, with the first and last row (exclusive) of each cell of two rows or more.

    The batches are those of a partition sorted by bucket and cell; a cell may run over several of them.
    """
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch]).combine_chunks()
        keys = np.stack([table["bucket"].to_numpy(), table["cell"].to_numpy()])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]) if len(table) else np.array([0])
        kept = table.slice(starts[-1])
        yield table, _shared(starts)
    if kept is not None:
        yield kept, _shared(np.array([0, len(kept)]))


def _shared(edges: np.ndarray) -> np.ndarray:
    runs = np.stack([edges[:-1], edges[1:]], axis=1)
    return runs[runs[:, 1] - runs[:, 0] > 1]
