"""Near duplicates by SimHash: fingerprints that differ in few bits, compared many at a time.

A fingerprint holds one majority vote per bit over the hashes of a text's word
shingles. The bits are divided into blocks; fingerprints within the radius
agree in all but ``radius`` of them, so every choice of that many agreeing
blocks is a bucket key, and no pair within the radius is missed. Inside a bucket the
fingerprints are stored as bit planes. One fingerprint is compared with all others at once:
its difference to each plane is added to carry-save counters that overflow
beyond the radius, and the comparison is abandoned once all have overflowed.

Equal fingerprints count as one, so large groups of copies cost nothing. Buckets
above ``BUCKET_ROWS`` are split into blocks of rows, each pair of which is compared on its own.

Rows and edge cases: a text with fewer words than a shingle is one shingle; a null,
empty or blank text has fingerprint zero and is linked like any other. Repeated
rows share a component. An empty table gives an empty result. Other columns of the
input are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm.arrays import releasing
from flowgap.llm.buckets import bucket_cells, cell_runs
from flowgap.llm.components import connected_components
from flowgap.llm.storage import store, whole_row
from flowgap.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BUCKET_ROWS = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a text. ASCII letters are lower-cased; words are separated by ASCII white space."""
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and fingerprint, as a signed 64-bit number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), words) for x in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(releasing(of), "doc_id bigint, fingerprint bigint")


class BitPlanes:
    """Fingerprints stored by bit: plane i holds bit i of all of them, as one long integer."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.prints = [int(x) for x in prints]
        self.all = (1 << len(prints)) - 1
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        planes = [int.from_bytes(x.tobytes(), "little") for x in packed]
        # Planes on which all agree add to no distance.
        self.planes = [(i, x) for i, x in enumerate(planes) if x not in (0, self.all)]

    def within(self, row: int, radius: int, among: int) -> int:
        """Rows of the set ``among`` at most ``radius`` bits from ``row``. Sets of rows are bit masks."""
        width = (radius + 1).bit_length()
        start = (1 << width) - radius - 1  # the counters overflow on radius + 1 more
        counters = [self.all if start >> i & 1 else 0 for i in range(width)]
        one, near = self.prints[row], among
        for bit, plane in self.planes:
            carry = plane ^ self.all if one >> bit & 1 else plane
            for i in range(width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            near &= ~carry
            if not near:
                break
        return near


def spanning_links(prints: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[int, int]]:
    """Pairs of rows that connect all rows linked within ``radius``: one for each row but the first of its group."""
    planes = BitPlanes(prints)
    left, reached = planes.all, []
    while left:
        if not reached:
            reached.append((left & -left).bit_length() - 1)
            left &= left - 1
        row = reached.pop()
        near = planes.within(row, radius, left) if left else 0
        left ^= near
        while near:
            other = (near & -near).bit_length() - 1
            near &= near - 1
            reached.append(other)
            yield row, other


def _bucket_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in cell_runs(batches):
            prints, ids = table["fingerprint"].to_numpy().view(np.uint64), table["id"].to_numpy()
            found = [
                (ids[start + a], ids[start + b])
                for start, end in runs for a, b in spanning_links(prints[start:end], radius)
            ]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return links


def _buckets(radius: int) -> list:
    """Bucket keys of a fingerprint: for each choice of all but ``radius`` of its blocks, a hash of those bits."""
    blocks = radius + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << end) - (1 << start)) for start, end in zip(edges, edges[1:])]
    keys = []
    for choice in combinations(masks, blocks - radius):
        mask = sum(choice)
        signed = mask - (1 << BITS) if mask >> BITS - 1 else mask
        keys.append(F.xxhash64(F.lit(signed), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    return keys


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint and component_id, the smallest doc_id it is linked to.

    Fingerprints at most ``radius`` bits apart are linked, directly or through others.
    """
    prints = store(fingerprints(docs, words), "simhash-fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    rows = distinct.select("fingerprint", F.col("doc_id").alias("id"), F.explode(F.array(*_buckets(radius))).alias("bucket"))
    links = bucket_cells(rows, BUCKET_ROWS).mapInArrow(releasing(_bucket_links(radius)), "a bigint, b bigint")
    linked = connected_components(links)
    groups = distinct.join(linked, distinct["doc_id"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, that with the smallest doc_id, of each group of near duplicates.

    Where several rows share that id, one of those in the group is kept.
    """
    groups = store(near_duplicates(docs), "near-duplicate-groups")
    shared = store(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "near-duplicate-shared-ids")
    others = groups.filter("doc_id != component_id").select("doc_id").union(shared)
    rows = docs.select(whole_row(docs), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    single = rows.join(store(others, "near-duplicates"), "doc_id", "left_anti").select("row.*")
    if shared.isEmpty():
        return single
    # Rows that share an id are told apart by their texts.
    rows = store(rows.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]), "near-duplicate-shared-rows")
    prints = fingerprints(rows.select(F.col("text_hash").alias("doc_id"), "text")).distinct().withColumnRenamed("doc_id", "text_hash")
    firsts = groups.filter("doc_id = component_id").select("doc_id", "fingerprint").distinct()
    kept = rows.join(prints, "text_hash").join(firsts, ["doc_id", "fingerprint"])
    return single.unionByName(kept.groupBy("doc_id").agg(F.min_by("row", "text_hash").alias("row")).select("row.*"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    found = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
