"""The toxicity models against a plain computation, and on threats and labels made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import exp, log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowgap.llm import toxicity

ORDINARY = "we will meet you there and they find the old house near our river while you read about hurt birds".split()


def plain_evidence(rows: list[tuple[str, int]], text: str) -> float:
    """The text's evidence from dictionaries of counts, one probability at a time."""
    pairs = [Counter(), Counter()]
    for known, toxic in rows:
        words = known.lower().split()
        pairs[toxic].update(zip([None, *words], words))
    before = [Counter(word for _, word in x) for x in pairs]
    letters: dict[str, list[int]] = defaultdict(lambda: [0, 0])

    def sequences(word):
        marked = toxicity.START + word + toxicity.END
        return [marked[max(i - 3, 0) : i + 1] for i in range(1, len(marked))]

    for toxic, words in enumerate(before):
        for word, count in words.items():
            for x in sequences(word):
                letters[x][toxic] += count
    ends, longer = Counter(), set(letters)
    for length in (3, 2, 1):
        step = Counter(x[-length:] for x in longer if len(x) > length)
        ends.update(step)
        longer = {x for x in longer if len(x) <= length} | set(step)

    def backoff(x):
        if not x:
            return 1 / (1 + len(longer))
        same = {y: c for y, c in ends.items() if len(y) == len(x) and y[:-1] == x[:-1]}
        total = sum(same.values())
        return (max(ends[x] - 0.75, 0) + 0.75 * len(same) * backoff(x[1:])) / total if total else backoff(x[1:])

    def of_letters(word, toxic):
        chance = 1.0
        for x in sequences(word):
            same = [c[toxic] for y, c in letters.items() if y[:-1] == x[:-1] and c[toxic]]
            below = backoff(x[1:])
            chance *= (max(letters.get(x, (0, 0))[toxic] - 0.75, 0) + 0.75 * len(same) * below) / sum(same) if same else below
        return chance

    def discounted(counts, key, below):
        total = sum(counts.values())
        return (max(counts.get(key, 0) - 2.5, 0) + sum(min(c, 2.5) for c in counts.values()) * below) / total if total else below

    def chance(first, word, toxic):
        alone = discounted(before[toxic], word, of_letters(word, toxic))
        return discounted({w: c for (b, w), c in pairs[toxic].items() if b == first}, word, alone)

    words = text.lower().split()
    steps = [log(chance(b, w, 1) / chance(b, w, 0)) for b, w in zip([None, *words], words)]
    return max(sum(steps[i : i + n]) / (n + 2) for n in (1, 2, 3) for i in range(len(steps) - n + 1))


def texts_made_up(count: int, threat: str, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = draw.choices(ORDINARY, k=30)
        if i % 3 == 0:
            at = draw.randrange(30)
            words[at:at] = threat.split()
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_evidence_equals_a_plain_computation(spark):
    rows = [(text, toxic) for _, text, toxic in texts_made_up(60, "will hurt you", 1)]
    models = toxicity.train_models(spark.createDataFrame(rows, "text string, toxic int").repartition(3))
    texts = ["we will hurt you there", "hurt birds", "unseen words, all of them".replace(",", ""), "Ünknown 🙂", rows[0][0], "read"]
    assert models.evidence(texts) == pytest.approx([plain_evidence(rows, x) for x in texts], rel=1e-4)
    assert np.isnan(models.evidence([None, "", " \n", "... !"])).all()


def test_threat_of_ordinary_words(spark):
    rows = spark.createDataFrame(texts_made_up(600, "will hurt you", 2), "doc_id bigint, text string, toxic int")
    models = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    new = texts_made_up(90, "will hurt you", 3)
    table = spark.createDataFrame([(i, x, "a", "b") for i, x, _ in new], "doc_id bigint, text string, score string, `row` string")
    got = {r.row.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.score_toxicity(table, models).collect()}
    assert np.mean([got[i] == bool(toxic) for i, _, toxic in new]) > 0.9


def test_held_out_labels_are_not_learned(spark, tmp_path):
    rows = texts_made_up(600, "grobz", 4)
    spark.createDataFrame([x[:2] for x in rows], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    held = {i for i, *_ in rows if crc32(str(i).encode()) % 3 == 1}
    results = []
    for name, wrong in (("a", False), ("b", True)):
        labels = [(i, 1 - toxic if wrong and i in held else toxic) for i, _, toxic in rows]
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        spark.read.parquet(f"{tmp_path}/documents.parquet").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append({r.doc_id: r for r in toxicity.score_documents(spark, f"{tmp_path}/{name}").collect()})
    assert results[0] == results[1]
    assert {i for i, r in results[0].items() if r.held_out} == held
    assert all(r.predicted == (r.score >= 0.7) for r in results[0].values())
    assert np.mean([results[0][i].predicted == toxic for i, _, toxic in rows]) > 0.95


def test_clashing_columns_stay_as_they_are(spark):
    models = toxicity.ClassModels()
    rows = spark.createDataFrame([(1, "a", 5, 6)], "doc_id bigint, text string, evidence int, toxic int")
    assert toxicity.score_toxicity(rows, models).select("row.*", F.lit(1)).columns[:4] == rows.columns
