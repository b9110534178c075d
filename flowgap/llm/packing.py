"""Pack documents into token windows of fixed size, online, by the sum-of-squares rule.

A level array counts the open windows by how full they are. Each document, or
what is left of it after cutting off full windows, goes to the level where the sum of the
squared counts grows least; opening a new window competes on the same terms.
That keeps the levels balanced, so that for most lengths a window is open which they
fill exactly. At the end of a partition the windows still open are joined end to end and cut
anew, the last ones at powers of two, so no window needs padding.

Every partition packs its own rows in one pass, without a shuffle, and keeps only its
open windows in memory. Rows should come from a stored table, whose partitions a repeated
task reads in the same order.

Rows and edge cases: a null or empty text is a document of the end token alone.
Repeated rows are packed each. An empty table gives an empty result. Other columns
of the input are not used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm.arrays import releasing
from flowgap.llm.tokens import id_bytes, token_encoder, tokenizer_path
from flowgap.sources.tables import read_table

WINDOW = 2048
END_TOKEN = 1
ID_BYTES = 4
# Sequence numbers of a partition start at its number times this.
SEQUENCES_PER_PARTITION = 1 << 40
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
# Finished windows of one output batch.
BATCH = 500

# A piece of a document: doc_id, number of its first id, ids, number of ids of the whole document.
Piece = tuple[int, int, bytes, int]


class LevelPacker:
    """Open windows by fill level; ``full`` collects the finished ones."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.full: list[list[Piece]] = []

    def level_for(self, length: int) -> int:
        """The level at which ``length`` more ids add least to the sum of squared counts; 0 opens a window."""
        last = self.size - length
        here, there = self.counts[: last + 1], self.counts[length:]
        growth = 2 * (there - here) + 2
        growth[0] = 2 * there[0] + 1
        growth[last] = 1 - 2 * here[last]
        growth[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return last - int(growth[::-1].argmin())  # of equal ones, the fullest

    def add(self, doc_id: int, ids: bytes) -> None:
        total, step = len(ids) // ID_BYTES, self.size * ID_BYTES
        whole = len(ids) - len(ids) % step
        self.full += [[(doc_id, at // ID_BYTES, ids[at : at + step], total)] for at in range(0, whole, step)]
        rest = total - whole // ID_BYTES
        if rest:
            level = self.level_for(rest)
            window = self.open[level].pop() if level else []
            window.append((doc_id, total - rest, ids[whole:], total))
            self.counts[level] -= level > 0
            if level + rest == self.size:
                self.full.append(window)
            else:
                self.counts[level + rest] += 1
                self.open[level + rest].append(window)

    def close(self) -> None:
        """Join the open windows end to end and cut them into full windows and, last, powers of two."""
        pieces = [x for level in sorted(self.open, reverse=True) for window in self.open[level] for x in window]
        left = sum(len(x[2]) for x in pieces) // ID_BYTES
        room, window = 0, []
        for doc_id, start, ids, total in pieces:
            while ids:
                if not room:
                    room = min(self.size, 1 << left.bit_length() - 1)
                    window = []
                    self.full.append(window)
                part, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
                window.append((doc_id, start, part, total))
                length = len(part) // ID_BYTES
                start, room, left = start + length, room - length, left - length
        self.open.clear()
        self.counts[:] = 0


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of the documents (doc_id, text) with their place in the packed sequences.

    ``ids`` are a piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` is the number of its document's ids before it, ``doc_tokens`` the
    document's ids in all, the end token included. ``offset`` is its place in ``sequence_id``.
    """
    path = tokenizer_path(tokenizer)
    schema = pa.schema([(x.split()[0], pa.binary() if x.endswith("binary") else pa.int64()) for x in PIECE_SCHEMA.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, packer = token_encoder(path), id_bytes([END_TOKEN]), LevelPacker()
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        rows: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

        def finished() -> None:
            nonlocal sequence
            for window in packer.full:
                offset = 0
                for doc_id, start, ids, total in window:
                    length = len(ids) // ID_BYTES
                    rows.append((doc_id, start, length, ids, total, sequence, offset))
                    offset += length
                sequence += 1
            packer.full.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, encode(text.as_py()) + end)
                if len(packer.full) >= BATCH:
                    finished()
                    yield batch_of()
                    rows.clear()
        packer.close()
        finished()
        if rows:
            yield batch_of()

    return docs.select("doc_id", "text").mapInArrow(releasing(pack), PIECE_SCHEMA)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed ``documents``, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
