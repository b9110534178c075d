"""Near-duplicate embeddings: vectors share a spherical-cap filter, then their cosine is checked.

A filter is a direction on the sphere; a vector passes it if their inner product
exceeds a threshold. Similar vectors pass many of the same filters. The directions form a few
product codes: each is the join of one short random vector per half of the (randomly rotated)
dimensions, so all filters a vector passes are decoded from two short lists of inner
products instead of one per direction. Vectors that share a filter are compared by
cosine in double precision. The groups found this way are small sets in which every
pair is then compared once, which gives exact link counts within a group.

The number of directions follows the number of vectors, so that a filter is passed by about
``FILTER_ROWS`` of them. Two vectors at the least cosine agree on fewer of such narrow filters, so each vector passes
more of them as the table grows: the pair shares ``SHARED_FILTERS`` on average at any size, and meets in
at least one with a chance above 0.95. Equal vectors count as one and are never compared; filters and groups
above ``CELL_ROWS`` are cut into parts, each pair of which is compared on its own.

Rows and edge cases: vectors that are null, zero or hold a null or non-finite component
link with nothing, and vectors of different lengths do not link. Repeated rows are separate
vectors. An empty table gives an empty result. Other columns of the input are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm.buckets import bucket_cells, cell_runs
from flowgap.llm.components import connected_components
from flowgap.llm.storage import store
from flowgap.sources.tables import read_table

MIN_COSINE = 0.9
# Filters that two vectors at the least cosine share on average, and vectors that pass a filter.
SHARED_FILTERS = 10
FILTER_ROWS = 100
# Largest share of the vectors that pass a filter.
WIDEST = 0.02
# Product codes with rotations of their own: vectors that lie badly for one are reached by the others.
CODES = 8
# Vectors whose filters are decoded together.
DECODED_ROWS = 256
CELL_ROWS = 2048
SEED = 7


def cap_shares(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles from 0 to pi, and the share of the sphere in ``dims`` dimensions within each of a direction."""
    angles = np.linspace(0, np.pi, 20_001)
    density = np.sin(angles) ** max(dims - 2, 0)
    share = np.concatenate([[0], np.cumsum(density[1:] + density[:-1])])
    return angles, share / share[-1]


@cache
def filter_plan(dims: int, count: int) -> tuple[int, float]:
    """Code words per half and threshold of the filters for ``count`` vectors of ``dims`` dimensions."""
    angles, shares = cap_shares(dims)
    near = float(np.interp(np.arccos(MIN_COSINE), angles, shares))
    if near >= WIDEST / 4:  # in few dimensions so many pairs are near that one filter takes all vectors
        return 1, -2.0
    share = max(min(WIDEST, FILTER_ROWS / max(count, 1)), near)
    widest = float(np.interp(share, shares, angles))
    # Chance that a vector at the least cosine from one that passes a filter passes it too.
    steps = (np.arange(2000) + 0.5) * widest / 2000
    needed = (np.cos(widest) - MIN_COSINE * np.cos(steps)) / (sqrt(1 - MIN_COSINE**2) * np.sin(steps))
    both = np.interp(np.arccos(np.clip(needed, -1, 1)), *cap_shares(dims - 1))
    agree = float(np.average(both, weights=np.sin(steps) ** (dims - 2)))
    return ceil(sqrt(SHARED_FILTERS / agree / share / CODES)), float(np.cos(widest))


@cache
def product_codes(dims: int, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per product code, ``words`` directions for each half of its randomly rotated dimensions."""
    codes = []
    for number in range(CODES):
        random = np.random.default_rng([SEED, dims, words, number])
        turn = np.linalg.qr(random.normal(size=(dims, dims)))[0]
        halves = []
        for part in np.split(turn, [dims // 2], axis=1):
            short = random.normal(size=(words, part.shape[1]))
            short *= sqrt(part.shape[1] / dims) / np.maximum(np.linalg.norm(short, axis=1, keepdims=True), 1e-300)
            halves.append(part @ short.T)
        codes.append(tuple(halves))
    return codes


def decode_filters(vectors: np.ndarray, words: int, threshold: float) -> Iterator[np.ndarray]:
    """For each unit vector, the numbers of all directions whose inner product with it reaches ``threshold``."""
    codes = product_codes(vectors.shape[1], words)
    for start in range(0, len(vectors), DECODED_ROWS):
        some = vectors[start : start + DECODED_ROWS]
        for products in zip(*(zip(some @ first, some @ second) for first, second in codes)):
            found = []
            for number, (a, b) in enumerate(products):
                # Only code words that can reach the threshold with the best one of the other half are joined.
                i, j = np.flatnonzero(a >= threshold - b.max()), np.flatnonzero(b >= threshold - a.max())
                x, y = np.nonzero(a[i][:, None] + b[j] >= threshold)
                found.append((number * words + i[x]) * words + j[y])
            yield np.concatenate(found)


def unit_rows(column: pa.Array | pa.ChunkedArray, start: int, end: int) -> np.ndarray:
    """Rows ``start`` to ``end`` of a column of vectors of one length, scaled to length 1 in double precision."""
    part = column.slice(start, end - start)
    part = part.combine_chunks() if isinstance(part, pa.ChunkedArray) else part
    vectors = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(end - start, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filters_of(plans: dict[int, tuple[int, int, float]]):
    """Filters that each vector passes. ``plans`` has the first filter number, code words and threshold per length."""

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch["vector"]])
            for dims in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == dims)))
                first, words, threshold = plans[int(dims)]
                found = list(decode_filters(unit_rows(rows["vector"], 0, len(rows)), words, threshold))
                at = np.repeat(np.arange(len(rows)), [len(x) for x in found])
                numbers = np.concatenate(found) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int64()), *(rows[x].take(pa.array(at)) for x in ("id", "vector"))],
                    ["bucket", "id", "vector"])

    return filters


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar vectors of each cell."""
    for table, runs in cell_runs(batches):
        ids = table["id"].to_numpy()
        for start, end in runs:
            unit = unit_rows(table["vector"], start, end)
            near = unit @ unit.T >= MIN_COSINE
            linked = np.flatnonzero(near.sum(axis=1) > 1)
            near, label, before = near[np.ix_(linked, linked)], np.arange(len(linked)), None
            while before is None or (label != before).any():
                before, label = label, np.where(near, label, len(linked)).min(axis=1, initial=len(linked))
            own = ids[start:end][linked]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[label])], ["a", "b"])


def _link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector of a cell, how many vectors, copies included, it links with there."""
    for table, runs in cell_runs(batches):
        ids, copies, part = (table[x].to_numpy() for x in ("id", "copies", "part"))
        for start, end in runs:
            unit, parts = unit_rows(table["vector"], start, end), part[start:end]
            near = unit @ unit.T >= MIN_COSINE
            np.fill_diagonal(near, False)
            if (parts != parts[0]).any():  # pairs within a part are counted in its own cell
                near &= parts[:, None] != parts
            yield pa.RecordBatch.from_arrays([pa.array(ids[start:end]), pa.array(near @ copies[start:end])], ["id", "links"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links and component_id.

    ``n_links`` counts the other vectors with a cosine of at least ``MIN_COSINE``; ``component_id`` is the
    smallest vec_id reached by links, the vector itself included.
    """
    usable = F.expr("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = rows.filter("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = store(distinct, "vector-classes")
    plans, first = {}, 0
    for dims, count in sorted(distinct.groupBy(F.size("vector")).count().collect()):
        words, threshold = filter_plan(dims, count)
        plans[dims] = first, words, threshold
        first += CODES * words**2
    kind = distinct.schema["vector"].dataType.simpleString()
    passed = distinct.select("id", "vector").mapInArrow(_filters_of(plans), f"bucket bigint, id bigint, vector {kind}")
    links = bucket_cells(store(passed, "vector-filters"), CELL_ROWS).mapInArrow(_links, "a bigint, b bigint")
    groups = store(connected_components(links), "vector-groups")
    members = distinct.join(groups, distinct["id"] == groups["node"]).select(F.col("component").alias("bucket"), "id", "copies", "vector")
    counts = bucket_cells(members, CELL_ROWS).mapInArrow(_link_counts, "id bigint, links bigint")
    classes = (
        distinct.join(counts.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, F.col("id") == groups["node"], "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every row of ``embeddings``; ``kept`` marks one vector of each group."""
    found = near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
