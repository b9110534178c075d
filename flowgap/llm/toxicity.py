"""Score texts for toxicity with two Kneser-Ney language models, one per class.

Each class has a model of its own that predicts a word from the one before it. What a class has seen
too rarely there backs off to the number of different words that precede the word in that class, and then to
the word's letters. At the bottom, letter sequences rare in a class back off to continuation
counts that both classes share, so a word unknown to both tells them nothing apart, while inflected forms of an insult
still do. An expression is a run of up to ``RUN_WORDS`` words; its evidence is the difference of its
log-likelihoods under the two models, normalised by its length. A text's evidence is that of its most
toxic expression: one insult or threat in a long text counts as much as in a short one.

Counts are taken over a sample of at most about ``TRAINING_DOCS`` labelled texts per class. Word counts that the
discount brings to zero only matter as sums and are not sent to the workers; nothing else is left out.
A quarter of the sample is kept out of the counts and sets the cut: the score puts the evidence
that best separates the classes there at ``THRESHOLD``.

Rows and edge cases: a null, empty or blank text, or one of punctuation alone, has no evidence and scores 0. Without
labelled texts of both classes every score is 0. Rows without a label or text are not learned from; a label that is
repeated counts each time. Repeated rows are scored each. An empty table gives an empty result.
Other columns of the input may have any name.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import exp

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowgap.llm.arrays import releasing
from flowgap.llm.storage import store, whole_row
from flowgap.sources.tables import read_table

# Letters of the longest sequences, and what is taken off their counts.
ORDER = 4
DISCOUNT = 0.75
# Taken off the counts of words and pairs. Copies of one text repeat a pair two or three times without its being common.
WORD_DISCOUNT = 2.5
RUN_WORDS = 3
# An expression is judged as if so many words without evidence belonged to it; a single word has to be all the likelier.
NEUTRAL_WORDS = 2
TRAINING_DOCS = 10_000
# One in so many sampled texts sets the cut.
CUT_SHARE = 4
THRESHOLD = 0.7
START, END = "\x02", "\x03"
MIX = np.uint64(0x9E3779B97F4A7C15)
# Letters of the texts that are scored together.
CHUNK_LETTERS = 1_000_000


class Table:
    """Numbers by 64-bit key, in sorted arrays; keys that are missing have zeros."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(0))  # a last place for keys above all others
        self.values = [np.append(x[order], 0).astype(np.float32) for x in values]

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        place = np.searchsorted(self.keys[:-1], keys)
        found = self.keys[place] == keys
        found[place == len(self.keys) - 1] = False
        return [np.where(found, x[place], 0).astype(np.float64) for x in self.values]


def grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys with the sums of each of ``values``."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(place, x, minlength=len(distinct)) for x in values)


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of every word, and its end, a key of the letter with up to ``ORDER - 1`` before it, and the word's number."""
    units = np.frombuffer("".join(START + x + END for x in words).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    starts = units == ord(START)
    word, at = np.cumsum(starts) - 1, np.arange(len(units))
    inside = at - at[starts][word] if len(units) else at
    keys = units.copy()
    for back in range(1, ORDER):
        has = inside >= back
        keys[has] |= units[at[has] - back] << np.uint64(16 * back)
    return keys[~starts], word[~starts]


def last_letters(keys: np.ndarray, count: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * count) - 1)


def word_keys(words: list[str]) -> np.ndarray:
    import xxhash

    return np.fromiter((xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass")) for x in words), np.uint64, len(words))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (before * MIX) ^ words
    return mixed ^ (mixed >> np.uint64(29))


class LetterModels:
    """Both classes' log-likelihoods of words from their letters."""

    def __init__(self, keys: np.ndarray, counts: list[np.ndarray]):
        histories = keys >> np.uint64(16)
        kinds = [(x > 0).astype(float) for x in counts]
        self.own, self.histories = Table(keys, *counts), Table(*grouped(histories, *counts, *kinds))
        # In how many different longer sequences each shorter one ends, over both classes.
        self.shared, longer = [], keys
        for length in range(ORDER - 1, 0, -1):
            shorter = longer >> np.uint64(16 * length) > 0
            ends, times = np.unique(last_letters(longer[shorter], length), return_counts=True)
            self.shared.append((length, Table(ends, times), Table(*grouped(ends >> np.uint64(16), times, np.ones(len(ends))))))
            longer = np.union1d(longer[~shorter], ends)
        self.least = 1 / (1 + len(longer))

    def __call__(self, words: list[str]) -> np.ndarray:
        keys, word = letter_sequences(words)
        below = np.full(len(keys), self.least)
        for length, ends, histories in reversed(self.shared):
            is_shorter = keys >> np.uint64(16 * length) > 0
            some = last_letters(keys[is_shorter], length)
            (count,), (total, kinds) = ends(some), histories(some >> np.uint64(16))
            lower = below[is_shorter]
            below[is_shorter] = np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1), lower)
        counts, histories = self.own(keys), self.histories(keys >> np.uint64(16))
        chances = [
            np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * below) / np.maximum(total, 1), below)
            for count, total, kinds in zip(counts, histories[:2], histories[2:])
        ]
        return np.stack([np.bincount(word, np.log(x), minlength=len(words)) for x in chances])


@dataclass
class ClassModels:
    """Models of ordinary and toxic text; without ``letters`` nothing is known and every score is 0."""

    letters: LetterModels | None = None
    # Per word: how many different words precede it in each class, and the sums of that over all words.
    words: Table | None = None
    word_totals: np.ndarray | None = None
    # Share of a class's words that is left to their letters.
    word_shares: np.ndarray | None = None
    # Per pair of words: its counts. Per first word: its counts, and the shares left to the second word alone.
    pairs: Table | None = None
    histories: Table | None = None
    cut: float = 0.0
    scale: float = 1.0

    def differences(self, words: list[str], before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log of how much likelier each word is after the one before it in toxic text. Words are numbers into ``words``."""
        keys, letters = word_keys(words), self.letters(words)
        seen = self.words(keys)
        alone = [np.maximum(np.maximum(count - WORD_DISCOUNT, 0) / total + share * np.exp(own), 1e-300)
                 for count, total, share, own in zip(seen, self.word_totals, self.word_shares, letters)]
        first = np.append(keys, np.uint64(0))[before]
        counts, (*totals, ordinary, toxic) = self.pairs(pair_keys(first, keys[word])), self.histories(first)
        logs = [np.log(np.where(total > 0, np.maximum(count - WORD_DISCOUNT, 0) / np.maximum(total, 1) + share * own[word], own[word]))
                for count, total, share, own in zip(counts, totals, (ordinary, toxic), alone)]
        return logs[1] - logs[0]

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Evidence of each text; NaN for those without words."""
        words, before, word, text = text_words(texts)
        best = np.full(len(texts), -np.inf)
        if len(word):
            sums = np.concatenate([[0], np.cumsum(self.differences(words, before, word))])
            for length in range(1, RUN_WORDS + 1):
                runs = (sums[length:] - sums[:-length]) / (length + NEUTRAL_WORDS)
                whole = text[length - 1 :] == text[: len(text) - length + 1]
                np.maximum.at(best, text[length - 1 :][whole], runs[whole])
        return np.where(np.isinf(best), np.nan, best)

    def scores(self, texts: list[str | None]) -> list[float]:
        if self.letters is None:
            return [0.0] * len(texts)
        ratio = (1 - THRESHOLD) / THRESHOLD
        return [0.0 if x != x else 1 / (1 + ratio * exp(min((self.cut - x) / self.scale, 700))) for x in self.evidence(texts).tolist()]


def text_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of lower-cased texts without punctuation around them; then, per word of a text, the number of
    the word before it (-1 for the first), its own number and that of its text."""
    split = [(x or "").lower().split() for x in texts]
    raw = pa.array([x for words in split for x in words], pa.large_string()).dictionary_encode()
    stripped = pa.array([x.strip(string.punctuation) for x in raw.dictionary.to_pylist()], pa.large_string()).dictionary_encode()
    words = stripped.dictionary.to_pylist()
    word = stripped.indices.to_numpy()[raw.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), [len(x) for x in split])
    if "" in words:
        has = word != words.index("")
        word, text = word[has], text[has]
    before = np.concatenate([[-1], word[:-1]])[: len(word)]
    before[np.diff(text, prepend=-1) != 0] = -1
    return words, before, word, text


def chunks(texts: pa.Array) -> Iterator[list[str | None]]:
    """``texts`` in runs of about ``CHUNK_LETTERS``, so that long ones do not pile up."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py())
        size += len(some[-1] or "")
        if size >= CHUNK_LETTERS:
            yield some
            some, size = [], 0
    if some:
        yield some


def best_cut(evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The evidence from which texts count as toxic, with the highest F1.

    It lies between two neighbours, nearer to the class whose evidence varies less. Each text of the sample stands for ``weights`` labelled ones, so the cut does not depend on how classes are sampled.
    """
    spread, other_spread = (max(float(evidence[toxic == x].std()), 1e-9) for x in (0, 1))
    order = np.argsort(-evidence)
    evidence, hits = evidence[order], np.cumsum((toxic * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + hits[-1])
    f1[:-1][evidence[:-1] == evidence[1:]] = 0  # equal evidence falls on one side
    last = int(f1.argmax())
    above, below = evidence[last], evidence[min(last + 1, len(evidence) - 1)]
    return float(below + (above - below) * spread / (spread + other_spread))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring words with their counts in a batch; the first word of a text follows the key 0."""
    for batch in batches:
        toxic, start = batch["toxic"].to_numpy(), 0
        for texts in chunks(batch["text"]):
            words, before, word, text = text_words(texts)
            own, start = toxic[start : start + len(texts)][text], start + len(texts)
            pair, ordinary, toxic_count = grouped((before + 1) * len(words) + word, 1 - own, own)
            before, word = np.divmod(pair.astype(np.int64), max(len(words), 1))
            first = np.append(np.uint64(0), word_keys(words))[before].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first), pa.array(words, pa.string()).take(pa.array(word)),
                 *(pa.array(x.astype(np.int64)) for x in (ordinary, toxic_count))], ["before", "word", "ordinary", "toxic"])


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, word = letter_sequences(batch["word"].to_pylist())
        keys, *counts = grouped(keys, *(batch[x].to_numpy()[word] for x in ("ordinary", "toxic")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), *(pa.array(x.astype(np.int64)) for x in counts)], ["letters", "ordinary", "toxic"])


def _columns(table: DataFrame) -> list[np.ndarray]:
    """Columns of a table whose size the training sample bounds."""
    return [x.to_numpy() for x in table.toArrow().columns]


def train_models(texts: DataFrame) -> ClassModels:
    """Models without a cut from ``texts`` (text, toxic: 0 or 1)."""
    both = [F.sum(x).alias(x) for x in ("ordinary", "toxic")]
    pairs = texts.select("text", "toxic").mapInArrow(releasing(_pairs), "before bigint, word string, ordinary bigint, toxic bigint")
    pairs = store(pairs.groupBy("before", "word").agg(*both), "toxicity-pairs")
    words = store(pairs.groupBy("word").agg(*(F.count_if(F.col(x) > 0).alias(x) for x in ("ordinary", "toxic"))), "toxicity-words")
    letters, *counts = _columns(words.mapInArrow(releasing(_letters), "letters bigint, ordinary bigint, toxic bigint").groupBy("letters").agg(*both))
    if not len(letters):
        return ClassModels()

    def left(name: str) -> Column:
        """What the discount takes off: the rest of a count goes to the next lower model."""
        return F.sum(F.least(F.col(name), F.lit(WORD_DISCOUNT)))

    sums = words.agg(*both, left("ordinary").alias("left_ordinary"), left("toxic").alias("left_toxic")).first()
    totals = np.maximum(np.array(sums[:2], float), 1)
    common = (F.col("ordinary") > WORD_DISCOUNT) | (F.col("toxic") > WORD_DISCOUNT)
    word, *word_counts = _columns(words.filter(common))
    first, second, *pair_counts = _columns(pairs.filter(common))
    # Where no pair of a first word is common, all of it is left to the second word, and it needs no row.
    shares = [(left(x) / F.greatest(F.sum(x), F.lit(1))).alias(f"left_{x}") for x in ("ordinary", "toxic")]
    history, *history_counts = _columns(pairs.groupBy("before").agg(*both, *shares, F.max(common).alias("used")).filter("used").drop("used"))
    first = first.view(np.uint64)
    return ClassModels(
        LetterModels(letters.view(np.uint64), counts), Table(word_keys(word.tolist()), *word_counts), totals, np.array(sums[2:], float) / totals,
        Table(pair_keys(first, word_keys(second.tolist())), *pair_counts), Table(history.view(np.uint64), *history_counts))


def _apply(docs: DataFrame, shared: Broadcast, column: str) -> DataFrame:
    """Rows of ``docs`` (row, text) as ``row`` with ``column``, the text's evidence or score under the ``shared`` models."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            of_texts = found.scores if column == "score" else found.evidence
            values = np.concatenate([np.zeros(0), *(of_texts(x) for x in chunks(batch["text"]))])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(values, pa.float64())], ["row", column])

    return docs.select("row", "text").mapInArrow(releasing(of), StructType([docs.schema["row"]]).add(column, "double"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ClassModels:
    """Models from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1)."""
    labels = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {x["toxic"]: x["count"] for x in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ClassModels()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    share = F.when(F.col("toxic") == 1, TRAINING_DOCS / sizes[1]).otherwise(TRAINING_DOCS / sizes[0])
    # The sample has a bounded number of short rows, so it can be sent to every worker.
    sample = F.broadcast(store(labels.filter(place < share), "toxicity-sample"))
    texts = docs.filter("text is not null").select("doc_id", "text").join(sample, "doc_id")
    sets_cut = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(CUT_SHARE)) == 0  # copies of a text are all on one side
    texts = store(texts.select("text", "toxic", sets_cut.alias("sets_cut")), "toxicity-texts")

    models = train_models(texts.filter("not sets_cut"))
    if models.letters is None:
        return models
    shared = docs.sparkSession.sparkContext.broadcast(models)
    known = _apply(texts.filter("sets_cut").select(F.struct("toxic").alias("row"), "text"), shared, "evidence")
    toxic, evidence = _columns(known.select("row.toxic", "evidence").filter("not isnan(evidence)"))
    shared.destroy()
    if not 0 < toxic.sum() < len(toxic):
        return ClassModels()
    stands_for = np.array([max(sizes[x] / TRAINING_DOCS, 1) for x in (0, 1)])
    cut = best_cut(evidence, toxic, stands_for[toxic])
    return replace(models, cut=cut, scale=max(float(evidence[toxic == 0].std()), 1e-3))


def score_toxicity(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Per row of ``docs``: ``row``, a struct of all its columns, and the score of its text: 0 to 1, toxic from ``THRESHOLD``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return _apply(docs.select(whole_row(docs), "text"), shared, "score")


def held_out() -> Column:
    """True for documents whose labels are kept for testing: a third of them, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from the ``labels`` that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(~held_out())
    models = learn_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text"), models).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
