"""Compress vectors to a few bytes: the nearest codebook entry of each of their parts.

Vectors become whole numbers and are cut into equal consecutive parts. Every part has a codebook of
up to 256 entries, which start as the parts of the vectors with the smallest ids and are trained
by k-means over all vectors: assign every part to its nearest entry, then move each entry to the
mean of its parts, rounded down. Nearest entries come from an access tree over the codebook.

Each training step is one pass over the stored vectors. A task adds up its rows per entry, so only sums per
entry reach the shuffle, and only the codebooks, whose size does not depend on the number of vectors, reach Spark's
driver and the tasks. All arithmetic is in whole numbers, so the result does not depend on how rows are dealt.

Rows and edge cases: vectors that are null or hold a null or non-finite component are left out. Shorter
vectors are filled up with zeros to the longest one's length, and that to a multiple of the number of parts.
Rows that share an id are compressed each; in the starting entries they are ordered by their vectors. With fewer
vectors than entries, there are as many entries as vectors. An empty table gives an empty result.
Squared distances and sums must fit into 64 bits. Other columns than the label are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm.arrays import matrix
from flowgap.llm.gnat import Gnat
from flowgap.llm.storage import store
from flowgap.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
STEPS = 4
SUM_SCHEMA = "part bigint, entry bigint, sums array<bigint>, count bigint"


class Codebooks:
    """``entries`` by part, entry and position within the part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part of each vector, and the squared distances; both by part and vector."""
        parts = np.split(vectors, len(self.entries), axis=1)
        found = [Gnat(entries).nearest(part) for entries, part in zip(self.entries, parts)]
        return np.stack([x for x, _ in found]), np.stack([x for _, x in found])

    def moved(self, sums: pa.Table) -> Codebooks:
        """Codebooks with each entry at the mean of its parts; entries without parts stay."""
        entries = self.entries.copy()
        part, entry, position, total, count = (sums[x].to_numpy() for x in ("part", "entry", "position", "total", "count"))
        entries[part, entry, position] = total // count
        return Codebooks(entries)

    def checksum(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _sums_of(books: Codebooks):
    """Per part and entry, the sum and number of a task's parts that are nearest to it."""
    schema = pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("sums", pa.list_(pa.int64())), ("count", pa.int64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.entries.shape
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors = matrix(batch["vector"], parts * width)
            nearest, _ = books.assign(vectors)
            for part, found in enumerate(nearest):
                order = np.argsort(found, kind="stable")
                some, starts, times = np.unique(found[order], return_index=True, return_counts=True)
                counts[part, some] += times
                sums[part, some] += np.add.reduceat(vectors[order, part * width : (part + 1) * width], starts, axis=0)
        used = np.nonzero(counts)
        if len(used[0]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used[0]), pa.array(used[1]), pa.array(list(sums[used]), schema.field("sums").type), pa.array(counts[used])],
                schema=schema)

    return add_up


def _codes_of(books: Codebooks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.entries.shape
        for batch in batches:
            nearest, squares = books.assign(matrix(batch["vector"], parts * width))
            codes = [bytes(x).hex() for x in nearest.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(squares.sum(axis=0))],
                ["vec_id", "label", "code", "error"])

    return encode


def train_codebooks(vectors: DataFrame, width: int) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, vector: whole numbers) of at most ``width`` components."""
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).toArrow()
    entries = matrix(first["vector"], width).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)
    books = Codebooks(np.ascontiguousarray(entries))
    for _ in range(STEPS):
        sums = vectors.select("vector").mapInArrow(_sums_of(books), SUM_SCHEMA)
        sums = sums.select("part", "entry", "count", F.posexplode("sums").alias("position", "total"))
        books = books.moved(sums.groupBy("part", "entry", "position").agg(
            F.sum("total").alias("total"), F.sum("count").alias("count")).toArrow())
    return books


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of ``vectors`` (vec_id, embedding, label): vec_id, label, code, error, label_error and codebooks_sha256.

    ``code`` has the entry of each part as two hexadecimal digits, ``error`` the squared distances from them,
    ``label_error`` the error of all vectors with the same label. The checksum covers all entries of all codebooks.
    """
    usable = F.expr("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    rows = store(vectors.filter(usable).select("vec_id", "label", whole), "code-vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    books = train_codebooks(rows, max(-(-longest // PARTS), 1) * PARTS)
    kinds = ", ".join(f"{x} {rows.schema[x].dataType.simpleString()}" for x in ("vec_id", "label"))
    coded = store(rows.mapInArrow(_codes_of(books), f"{kinds}, code string, error bigint"), "codes")
    # Summed per label first and stored, so that a label with most of the rows is joined without a shuffle.
    errors = store(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings``."""
    return compress_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
