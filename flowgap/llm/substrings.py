"""Remove passages that occur earlier in the corpus, found with a compressed index per shard.

A window is ``WINDOW`` consecutive words. Each window has an anchor: of its short word runs, the one with the
least hash. Equal windows have equal anchors, so texts are cut into segments, runs of windows with one
anchor, and the segments are dealt to shards by anchor. Only anchors seen more than once matter; a
bit table of fixed size tells them from most others. In a shard, copies of a whole segment are settled at once.
Where segments of one anchor differ, a compressed FM-index is built over them, and backward search gives the matching
statistics of each: how many words up to a place occur elsewhere too. Where that reaches a window's length and
one of its copies starts earlier, the window is a repeat; repeats in a row are reported as one interval.

All windows are judged on the input, so the result does not depend on the order of work. A passage that
very many documents share is reduced in the task that reads them, before anything is shuffled.

Rows and edge cases: a null text has no words; texts shorter than a window keep all. A window's place is its doc_id
and word number. Rows that share a doc_id can hold a window at the same place, which makes none of them a repeat: a row
stored twice keeps its text in both. Each row loses only the passages repeated in its own text.
An empty table gives an empty result. Other columns of the input may have any name; ``without_repeats`` keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowgap.llm.arrays import releasing
from flowgap.llm.fm_index import FmIndex
from flowgap.llm.storage import store, whole_row
from flowgap.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 6
# Bits of the table of repeated anchors, 32 MB. More anchors than bits let more text through, to the same result.
TABLE_BITS = 1 << 28
# Bytes kept of a word's hash in a segment.
WORD_BYTES = 5
# Words of the segments that are indexed together.
INDEX_WORDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
SEGMENT_SCHEMA = "anchor bigint, doc_id bigint, text_hash bigint, first bigint, windows bigint, words binary"
SPAN_SCHEMA = "doc_id bigint, text_hash bigint, first bigint, windows bigint"


def word_hashes(text: str | None) -> np.ndarray:
    import xxhash

    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def segments(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each segment of a text given as word hashes."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = np.zeros(len(words) - ANCHOR_WORDS + 1, np.uint64)
    for i in range(ANCHOR_WORDS):
        runs = runs * MIX + words[i : i + len(runs)]
    runs ^= runs >> np.uint64(31)
    least, span, size = runs, 1, WINDOW - ANCHOR_WORDS + 1
    while span < size:  # minima over twice as many runs each time
        step = min(span, size - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    # An anchor ends with the window that starts with it, even if the next one is an equal run of words.
    ended = (least[1:] != least[:-1]) | (runs[: len(least) - 1] == least[:-1])
    first = np.flatnonzero(np.concatenate([[True], ended]))
    return least[first], first, np.diff(first, append=len(least))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.concatenate([np.zeros(0, np.uint64), *(segments(word_hashes(x.as_py()))[0] for x in batch["text"])])
        anchors, counts = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "count"])


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bit table of the anchors that occur more than once, as 64-bit words."""
    counts = docs.select("text").mapInArrow(releasing(_anchors), "anchor bigint, count bigint").groupBy("anchor").agg(F.sum("count").alias("count"))
    bit = F.col("anchor").bitwiseAND(F.lit(TABLE_BITS - 1))
    words = counts.filter("count > 1").select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(anchor & 63 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _segments_of(table: Broadcast):
    """Segments with repeated anchors. Those equal to an earlier one in a batch come without words: they are repeats."""
    schema = pa.schema([*((x, pa.int64()) for x in ("anchor", "doc_id", "text_hash", "first", "windows")), ("words", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = table.value
        for batch in batches:
            seen: dict[bytes, tuple[int, int]] = {}
            rows = []
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            order = np.lexsort([hashes, ids])
            again = (np.diff(ids[order]) == 0) & (np.diff(hashes[order]) == 0)
            for i in order[np.r_[True, ~again][: len(order)]]:
                words = word_hashes(batch["text"][int(i)].as_py())
                anchors, first, windows = segments(words)
                place = anchors & np.uint64(TABLE_BITS - 1)
                shared = np.flatnonzero(repeated[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                if not len(shared):
                    continue
                short = np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]).tobytes()
                doc_id, _ = own = int(ids[i]), int(hashes[i])
                for anchor, at, count in zip(*(x[shared].tolist() for x in (anchors.view(np.int64), first, windows))):
                    part = short[at * WORD_BYTES : (at + count + WINDOW - 1) * WORD_BYTES]
                    before = seen.get(part)
                    if before and (before == own or before[0] < doc_id):
                        rows.append((doc_id, *own, at, count, None))
                    else:  # new, or only seen in another text of this doc_id, where its place may be a later one
                        seen.setdefault(part, own)
                        rows.append((anchor, *own, at, count, part))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return find


def _earlier_windows(parts: list[bytes], places: np.ndarray) -> list[np.ndarray]:
    """For each segment, which of its windows also start at an earlier place. ``places`` has that of its first window."""
    raw = np.frombuffer(b"".join(x + bytes(WORD_BYTES) for x in parts), np.uint8).reshape(-1, WORD_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :WORD_BYTES] = raw
    # A separator follows each segment; as the least value it becomes word 0.
    values = wide.view("<u8").ravel()
    ends = np.cumsum([len(x) // WORD_BYTES + 1 for x in parts]) - 1
    separator = np.zeros(len(values), bool)
    separator[ends] = True
    text = np.zeros(len(values), np.int64)
    text[~separator] = np.unique(values[~separator], return_inverse=True)[1] + 1
    starts = np.concatenate([np.arange(a, b - WINDOW + 1) for a, b in zip(np.concatenate([[0], ends[:-1] + 1]), ends)])
    index = FmIndex(text, WINDOW)
    parts_found = [index.matches(text, starts[i : i + 100_000] + WINDOW - 1) for i in range(0, len(starts), 100_000)]
    length, found = (np.concatenate(x) for x in zip(*parts_found))
    repeated = length >= WINDOW
    sizes = np.array([len(x) // WORD_BYTES - WINDOW + 1 for x in parts])
    edges = np.cumsum(sizes)
    place = np.repeat(places - edges + sizes, sizes) + np.arange(edges[-1])
    least = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(least, found[repeated], place[repeated])  # equal windows have one number in the index
    return np.split(repeated & (least[found] < place), edges[:-1])


def _repeats_among(table: pa.Table) -> pa.RecordBatch:
    """Runs of repeated windows among segments of whole anchor groups."""
    columns = ("anchor", "doc_id", "text_hash", "first", "windows")
    order = np.lexsort([table[x].to_numpy() for x in ("text_hash", "first", "doc_id")])
    own = np.stack([table[x].to_numpy()[order] for x in ("doc_id", "text_hash", "first")])
    # Rows stored more than once give the same segments again.
    order = order[np.r_[True, (np.diff(own) != 0).any(axis=0)][: len(order)]]
    anchors, ids, hashes, first, windows = (table[x].to_numpy()[order] for x in columns)
    # Document and word number as one number that sorts like both.
    places = (np.unique(ids, return_inverse=True)[1] << 32) + first
    words = table["words"].take(pa.array(order)).to_pylist()
    seen: dict[bytes, int] = {}
    new = np.array([x is not None and seen.setdefault(x, place) == place for x, place in zip(words, places.tolist())], bool)
    found = [np.stack([ids, hashes, first, windows])[:, ~new]]
    groups, group, sizes = np.unique(anchors[new], return_inverse=True, return_counts=True)
    varied = np.flatnonzero(new)[sizes[group] > 1]
    if len(varied):
        for i, earlier in zip(varied, _earlier_windows([words[i] for i in varied], places[varied])):
            edges = np.flatnonzero(np.diff(earlier, prepend=False, append=False))
            found.append(np.stack([
                np.full(len(edges) // 2, ids[i]), np.full(len(edges) // 2, hashes[i]), first[i] + edges[::2], edges[1::2] - edges[::2]]))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["doc_id", "text_hash", "first", "windows"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a shard whose segments are sorted by anchor."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch["words"].nbytes // WORD_BYTES
        if size >= INDEX_WORDS:
            table = pa.Table.from_batches(kept).combine_chunks()
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
            if whole:
                yield _repeats_among(table.slice(0, whole))
                rest = table.slice(whole)
                kept, size = rest.to_batches(), size * len(rest) // len(table)
    if kept:
        yield _repeats_among(pa.Table.from_batches(kept).combine_chunks())


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows of ``docs`` (doc_id, text) that start earlier too: doc_id, text_hash, first (word number) and windows."""
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(releasing(_segments_of(table)), SEGMENT_SCHEMA)
    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(releasing(_repeats), SPAN_SCHEMA)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, runs in zip(batch["text"], batch["runs"]):
            text, runs = text.as_py(), runs.as_py()
            words = (text or "").encode().split()
            n_words.append(len(words))
            removed = 0
            if runs:
                gone = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    gone[run["first"]] += 1
                    gone[run["first"] + run["windows"] + WINDOW - 1] -= 1
                kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                removed = len(words) - len(kept)
                text = b" ".join([words[i] for i in kept]).decode()
            n_removed.append(removed)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["row", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``row``, a struct of all its columns with ``text`` reduced to the words that no repeated window
    covers, and n_words and n_removed.

    Texts without repeats stay as they are; in others, the words that are left are joined by single spaces.
    """
    runs = store(repeated_windows(docs), "repeated-windows").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("first", "windows")).alias("runs"))
    rows = docs.select(whole_row(docs), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = rows.join(runs, ["doc_id", "text_hash"], "left").select(F.col("row").dropFields("text").alias("row"), "text", "runs")
    schema = StructType([rows.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    kept = rows.mapInArrow(releasing(_keep), schema)
    fields = (F.col("text") if x == "text" else F.col("row").getField(x).alias(x) for x in docs.columns)
    return kept.select(F.struct(*fields).alias("row"), "n_words", "n_removed")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: its words, how many repeated passages cover, and a checksum of the others."""
    kept = without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select("row.*", "n_words", "n_removed")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
