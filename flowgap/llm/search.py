"""Exact top-k search by inner product over integer vectors, term at a time.

Vectors are made of terms (dimensions) with integer weights. Candidates are
dealt into blocks, each with an inverted index: per term, which candidates have a
weight other than zero, and the weights. A query walks over its own terms and adds each posting, times its
weight, into a dense array of scores, one per candidate of the block. The best of a block are
selected without sorting the rest, and the blocks' selections are merged.

Blocks of queries meet blocks of candidates: rows are repeated once per block of the other
side, no pair of rows leaves a task, and no side is broadcast or collected.

Rows and edge cases: vectors that are null or hold null or non-finite components take no part;
an empty vector scores zero with all. Where lengths differ, missing terms count as zero.
Repeated rows are separate candidates, except that a query never finds rows with its own id.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgap.llm.buckets import cell_runs
from flowgap.llm.storage import store
from flowgap.sources.tables import read_table

TOP = 20
SCALE = 64
QUERY_EVERY = 20
QUERY_ROWS = 2048
CANDIDATE_ROWS = 8192


class Postings:
    """Inverted index of one block of candidates, given as (id, weights by term) in any order."""

    def __init__(self, ids: np.ndarray, vectors: list[list[int]]):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        lengths = np.array([len(x) for x in vectors])
        rows = np.empty(len(ids), np.int64)
        rows[order] = np.arange(len(ids))
        weights = np.fromiter((x for v in vectors for x in v), np.int64, lengths.sum())
        rows = np.repeat(rows, lengths)
        terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.terms = []
        for term in range(lengths.max(initial=0)):
            has = (terms == term) & (weights != 0)
            at = rows[has]
            in_order = np.argsort(at)
            self.terms.append((at[in_order], weights[has][in_order]))

    def best(self, query_id: int, query: list[int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best candidates, ties to smaller ids, in no order."""
        scores = np.zeros(len(self.ids), np.int64)
        for weight, (rows, weights) in zip(query, self.terms):
            if weight:
                scores[rows] += weight * weights  # a candidate is once in a term's postings
        others = np.flatnonzero(self.ids != query_id)
        scores = scores[others]
        if len(scores) > top:
            least = np.partition(scores, len(scores) - top)[len(scores) - top]
            above = np.flatnonzero(scores > least)
            tied = np.flatnonzero(scores == least)[: top - len(above)]  # rows are in the order of ids
            kept = np.concatenate([above, tied])
            return self.ids[others[kept]], scores[kept]
        return self.ids[others], scores


def _search(top: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in cell_runs(batches):
            ids, is_query = table["id"].to_numpy(), table["is_query"].to_numpy()
            for start, end in runs:
                vectors, asked = table["vector"].slice(start, end - start).to_pylist(), is_query[start:end]
                own, candidates = ids[start:end], np.flatnonzero(~asked)
                if not len(candidates):
                    continue
                postings = Postings(own[candidates], [vectors[i] for i in candidates])
                for i in np.flatnonzero(asked):
                    found, scores = postings.best(own[i], vectors[i], top)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), own[i])), pa.array(found), pa.array(scores)], schema=schema)

    return search


def top_matches(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """Per query the ``top`` candidates by inner product: query_id, rank, vec_id, score.

    Both tables have the columns id (bigint) and vector (array of integers).
    """
    sides = [(queries, QUERY_ROWS), (candidates, CANDIDATE_ROWS)]
    query_parts, candidate_parts = (max(1, ceil(rows.count() / size)) for rows, size in sides)

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        parts, others = (query_parts, candidate_parts) if is_query else (candidate_parts, query_parts)
        own, other = F.pmod(F.xxhash64("id"), F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        dealt = rows.select("id", "vector", F.lit(is_query).alias("is_query"), own.alias("own"), other.alias("other"))
        bucket, cell = ("own", "other") if is_query else ("other", "own")
        return dealt.select(F.col(bucket).cast("bigint").alias("bucket"), F.col(cell).cast("bigint").alias("cell"), "id", "vector", "is_query")

    cells = dealt(queries, True).unionByName(dealt(candidates, False))
    cells = cells.repartition(query_parts * candidate_parts, "bucket", "cell").sortWithinPartitions("bucket", "cell")
    found = cells.mapInArrow(_search(top), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches among all ``embeddings`` of every vector whose id is divisible by ``QUERY_EVERY``."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    finite = F.expr("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = store(rows.filter(finite).select(F.col("vec_id").alias("id"), terms.alias("vector")), "search-vectors")
    return top_matches(vectors.filter(F.col("id") % QUERY_EVERY == 0), vectors)
