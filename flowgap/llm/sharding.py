"""Cut documents into shards along a Hilbert curve over several metadata columns.

Readers that filter on language, source or length should be able to skip
shards. Each metadata column is quantised into levels that hold about equally
many documents, the cell of a document is looked up on a Hilbert curve, and
the documents in curve order are cut into shards of equal row counts.
Neighbours on the curve are neighbours in every column, so a shard covers a
small range of each of them.

Rows and edge cases: nulls are a value of their own and come first; a null text
has no bytes. Repeated rows are separate rows. With fewer documents than
shards, some shards stay empty; an empty table gives an empty result. Columns of the
input that clash with an added column are replaced by it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgap.llm.storage import store
from flowgap.sources.tables import read_table

SHARDS = 40
LEVEL_BITS = 4
# Bytes a stored document takes besides its text.
ROW_OVERHEAD = 16


def curve_positions(dims: int, bits: int) -> list[int]:
    """Position on the Hilbert curve of each cell of a ``dims``-dimensional grid with ``2**bits`` levels a side.

    Cells are listed with the last dimension running fastest. Every level of
    the curve is a Gray-code walk over the ``2**dims`` halves, entered at the
    corner ``start`` and running along the axis ``along``; both turn from half to half.
    """
    mask = (1 << dims) - 1

    def turn(x: int, by: int) -> int:
        return ((x >> by % dims) | (x << (dims - by % dims))) & mask

    def trailing_ones(x: int) -> int:
        return ((x + 1) & ~x).bit_length() - 1

    found = []
    for cell in product(range(1 << bits), repeat=dims):
        start = along = position = 0
        for bit in reversed(range(bits)):
            half = sum((x >> bit & 1) << axis for axis, x in enumerate(cell))
            gray = turn(half ^ start, along + 1)
            step = gray
            for shift in range(1, dims):
                step ^= gray >> shift
            position = position << dims | step
            entry = 0 if step == 0 else (step - 1 & ~1) ^ (step - 1 & ~1) >> 1
            axis = 0 if step == 0 else trailing_ones(step if step & 1 else step - 1)
            start ^= turn(entry, dims - (along + 1) % dims)
            along = (along + axis + 1) % dims
        found.append(position)
    return found


def _levels(docs: DataFrame, column: str, bits: int) -> DataFrame:
    """One row per value of ``column`` with its level: values in order, about equally many documents in a level."""
    before = Window.orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = docs.groupBy(F.col(column).alias("value")).count()
    middle = F.sum("count").over(before) - F.col("count") / 2
    level = F.floor(middle * (1 << bits) / F.sum("count").over(Window.partitionBy()))
    return counts.select("value", level.cast("int").alias("level"))


def shard_documents(
    docs: DataFrame, by: tuple[str, ...] = ("lang", "source", "size_class"), shards: int = SHARDS,
    bits: int = LEVEL_BITS,
) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard and its place (``slot``) in the shard.

    ``by`` names the metadata columns; ``size_class`` is the added size in
    steps of a quarter power of two. Texts are read once and not shuffled: the
    order is found on short rows, range-partitioned by curve position and document,
    so a cell with very many documents spreads over many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + ROW_OVERHEAD
    rows = docs.withColumn("size", size).withColumn("text_crc32", F.crc32(text.cast("binary")))
    rows = rows.withColumn("size_class", F.floor(4 * F.log2("size")))
    rows = store(rows.select("doc_id", "size", "text_crc32", *(F.col(c).alias(f"by{i}") for i, c in enumerate(by))), "shard-rows")
    cell = F.lit(0)
    placed = rows
    for i in range(len(by)):
        levels = store(_levels(rows, f"by{i}", bits), "shard-levels").select(
            F.col("value").alias(f"value{i}"), F.col("level").alias(f"level{i}"))
        placed = placed.join(levels, F.col(f"by{i}").eqNullSafe(F.col(f"value{i}")))
        cell = cell * (1 << bits) + F.col(f"level{i}")
    curve = F.expr(f"array({', '.join(map(str, curve_positions(len(by), bits)))})")
    ordered = (
        placed.select("doc_id", "size", "text_crc32", F.element_at(curve, cell + 1).alias("curve"))
        .repartitionByRange("curve", "doc_id", "text_crc32").sortWithinPartitions("curve", "doc_id", "text_crc32")
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    )
    ordered = store(ordered, "shard-order")
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.min("row").alias("first_row"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = parts.select(
        "part", "first_row", (F.sum("rows").over(before) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    ranked = ordered.join(store(offsets, "shard-offsets"), "part").withColumn(
        "rank", F.col("row") - F.col("first_row") + F.col("before"))
    shard = F.expr(f"rank * {shards} div total")
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        # The first rank of a shard is the least one that its number times the total allows.
        F.expr(f"rank - (shard * total + {shards} - 1) div {shards}").alias("slot"), "curve",
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` under ``path`` with one folder per shard, rows in slot order.

    Parquet's minimum and maximum of each column then let readers skip shards and row groups.
    """
    rows = docs.drop("shard", "slot").join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``; shards hold row counts at most one apart."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
