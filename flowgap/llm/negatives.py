"""Mine hard negatives: vectors of another label that an anchor finds nearly as similar as its positives.

Vectors become whole numbers and are compared by inner product. Blocks of anchors meet blocks of
candidates; in each such cell all scores come from exact Strassen products of integer tiles. Two passes run
over the cells: the first keeps, per anchor, a heap of its best rows with the same label, its positives. Each
positive then opens a window of scores, and the second pass keeps a heap of the best rows of other
labels per window. Heaps of a fixed size are merged from tile to tile and, between tasks, by rank.

No row is broadcast or collected, and blocks are dealt by a hash of the id, so a label that holds
most of the rows makes no task larger.

Rows and edge cases: rows whose label or vector is null, or whose vector holds a null or non-finite
component, take no part. Where lengths differ, missing components count as zero. Ties go to the
smaller id. An anchor never finds rows with its own id; otherwise repeated rows are found each, and of
several anchors with one id, that with the smallest label and vector is used. Anchors without a
positive or without a row in a window have no rows in the result, and an empty table gives an empty result.
Scores must fit into 64 bits. Other columns of the input are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappush, heappushpop
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgap.llm.arrays import matrix
from flowgap.llm.buckets import cell_runs
from flowgap.llm.storage import store
from flowgap.llm.strassen import multiply

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A window runs from this percentage of the positive's score up to the score itself.
LEAST_PERCENT = 80
ANCHOR_ROWS = 4096
CANDIDATE_ROWS = 8192
# Sides of the tiles of a cell, which bound the scores held at once.
TILE_ANCHORS = 256
TILE_CANDIDATES = 4096

# Entries (score, negative id); the worst one comes first.
Heap = list[tuple[int, int]]
FOUND_SCHEMA = "anchor_id bigint, place bigint, vec_id bigint, score bigint"


def keep_best(heap: Heap, scores: np.ndarray, ids: np.ndarray, size: int) -> None:
    """Merge rows into ``heap``, which keeps the ``size`` highest scores, ties to smaller ids."""
    if len(heap) == size:
        better = scores >= heap[0][0]
        scores, ids = scores[better], ids[better]
    if len(scores) > size:
        better = scores >= np.partition(scores, len(scores) - size)[len(scores) - size]
        scores, ids = scores[better], ids[better]
        order = np.lexsort([ids, -scores])[:size]
        scores, ids = scores[order], ids[order]
    for entry in zip(scores.tolist(), (-ids).tolist()):
        if len(heap) < size:
            heappush(heap, entry)
        else:
            heappushpop(heap, entry)


def _scored(search: Callable[[dict, np.ndarray, np.ndarray, np.ndarray, list[Heap]], None], heaps_each: int):
    """For every cell, fill the heaps of each anchor with ``search``, tile by tile."""
    schema = pa.schema([(x.split()[0], pa.int64()) for x in FOUND_SCHEMA.split(", ")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in cell_runs(batches):
            for start, end in runs:
                cell = table.slice(start, end - start)
                asked = cell["is_anchor"].to_numpy()
                anchors, others = cell.filter(pa.array(asked)), cell.filter(pa.array(~asked))
                if not len(anchors) or not len(others):
                    continue
                width = max(np.diff(x.offsets.to_numpy()).max() for x in cell["vector"].chunks)
                ids, labels, vectors = others["id"].to_numpy(), others["label"].to_numpy(), matrix(others["vector"], width)
                for first in range(0, len(anchors), TILE_ANCHORS):
                    some = anchors.slice(first, TILE_ANCHORS)
                    asking, rows = matrix(some["vector"], width), some.select(["id", "label", "windows"]).to_pylist()
                    heaps: list[list[Heap]] = [[[] for _ in range(heaps_each)] for _ in rows]
                    for at in range(0, len(others), TILE_CANDIDATES):
                        tile = slice(at, at + TILE_CANDIDATES)
                        for row, scores, own in zip(rows, multiply(asking, vectors[tile].T), heaps):
                            search(row, scores, ids[tile], labels[tile], own)
                    found = [(row["id"], place, -entry[1], entry[0]) for row, own in zip(rows, heaps)
                             for place, heap in enumerate(own) for entry in heap]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], schema=schema)

    return score


def _positives(row: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, heaps: list[Heap]) -> None:
    same = (labels == row["label"]) & (ids != row["id"])
    keep_best(heaps[0], scores[same], ids[same], POSITIVES)


def _negatives(row: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, heaps: list[Heap]) -> None:
    windows = row["windows"]
    widest = (scores >= min(x["least"] for x in windows)) & (scores <= max(x["score"] for x in windows))
    widest &= (labels != row["label"]) & (ids != row["id"])
    scores, ids = scores[widest], ids[widest]
    for window in windows:
        inside = (scores >= window["least"]) & (scores <= window["score"])
        keep_best(heaps[window["place"]], scores[inside], ids[inside], NEGATIVES)


def _best(found: DataFrame, order: list[Column], size: int) -> DataFrame:
    """The ``size`` best rows per anchor and place; Spark cuts each task's rows to as many before the shuffle."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(*order)))
    return ranked.filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives per anchor and positive of ``vectors`` (vec_id, label, embedding).

    Returns anchor_id, positive_id, rank (from 1, within the positive's window), negative_id, positive_score and
    negative_score. ``is_anchor`` is a condition on the columns of ``vectors``.
    """
    usable = F.expr("label is not null and embedding is not null"
                    " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = store(vectors.filter(usable).select(
        F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "negative-vectors")
    anchors = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = store(anchors.select("id", "row.*"), "negative-anchors")
    anchor_parts, parts = (max(1, ceil(x.count() / size)) for x, size in ((anchors, ANCHOR_ROWS), (rows, CANDIDATE_ROWS)))
    window = "array<struct<place: bigint, score: bigint, least: bigint>>"

    def cells(anchors: DataFrame) -> DataFrame:
        """Every block of anchors with every block of candidates, sorted by cell."""
        def block(count: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(count)).cast("bigint")

        def every(count: int) -> Column:
            return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

        asking = anchors.select(
            block(anchor_parts).alias("bucket"), every(parts).alias("cell"), "id", "label", "vector", F.lit(True).alias("is_anchor"), "windows")
        found = rows.select(
            every(anchor_parts).alias("bucket"), block(parts).alias("cell"), "id", "label", "vector",
            F.lit(False).alias("is_anchor"), F.lit(None).cast(window).alias("windows"))
        dealt = asking.unionByName(found).repartition(anchor_parts * parts, "bucket", "cell")
        return dealt.sortWithinPartitions("bucket", "cell")

    first = cells(anchors.withColumn("windows", F.lit(None).cast(window))).mapInArrow(_scored(_positives, 1), FOUND_SCHEMA)
    order = [F.col("score").desc(), F.col("vec_id")]
    positives = store(_best(first, order, POSITIVES).select(
        "anchor_id", (F.col("rank") - 1).cast("bigint").alias("place"), F.col("vec_id").alias("positive_id"), "score"), "negative-positives")
    # The least whole score of at least LEAST_PERCENT of the positive's.
    least = F.expr(f"(score * {LEAST_PERCENT} + pmod(-score * {LEAST_PERCENT}, 100)) div 100").alias("least")
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("place", "score", least)).alias("windows"))
    second = cells(anchors.join(windows, "id")).mapInArrow(_scored(_negatives, POSITIVES), FOUND_SCHEMA)
    return _best(second, order, NEGATIVES).withColumnRenamed("score", "negative_score").join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("positive_score"), "negative_score")
