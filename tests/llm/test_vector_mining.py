"""Hard negatives and vector codes against direct computations on small vectors made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowgap.llm import negatives, vector_codes
from flowgap.llm.gnat import Gnat
from flowgap.llm.strassen import multiply

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, cell string, `first` string"


def rows_made_up(dims: int = 12) -> list[tuple]:
    """Vectors around a few centres, with copies, ties, odd components and columns whose names clash."""
    draw = np.random.default_rng(8)
    found = draw.normal(size=(6, dims))[draw.integers(0, 6, 400)] + draw.normal(size=(400, dims)) * 0.3
    rows = [x.astype(np.float32).tolist() for x in found / np.linalg.norm(found, axis=1, keepdims=True)]
    rows += rows[:40] + [rows[5]] * 30 + [[0.0] * dims, None, [None, *[1.0] * (dims - 1)], [float("nan")] * dims, [float("inf")] * dims]
    return [(i * 5, x, None if i % 31 == 7 else int(draw.integers(0, 3)), "a", "b", "c") for i, x in enumerate(rows)]


def whole(rows: list[tuple], scale: int) -> list[tuple[int, np.ndarray, int | None]]:
    return [(i, np.floor(np.array(x, np.float64) * scale).astype(np.int64), label)
            for i, x, label, *_ in rows if x is not None and None not in x and np.isfinite(x).all()]


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 40), (100, 70, 130), (257, 300, 129), (0, 5, 3)])
def test_products_are_exact(shape):
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-(2**30), 2**30, size=x) for x in (shape[:2], shape[1:]))
    assert (multiply(a, b) == a @ b).all()
    assert (multiply(a, np.asfortranarray(b)) == a @ b).all()


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    rows = [x for x in whole(rows, negatives.SCALE) if x[2] is not None]
    want = set()
    for anchor, own, label in rows:
        if anchor % every:
            continue
        ranked = sorted(((-int(own @ x), i, other) for i, x, other in rows if i != anchor))
        for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
            window = [x for x in ranked if x[2] != label and -80 * score <= -100 * x[0] <= -100 * score][:5]
            want |= {(anchor, positive, rank + 1, i, -score, -other) for rank, (other, i, _) in enumerate(window)}
    return want


@pytest.mark.parametrize("block", [10_000, 60])
def test_hard_negatives(spark, monkeypatch, block):
    # Small blocks and tiles make heaps merge within and between tasks.
    for name in ("ANCHOR_ROWS", "CANDIDATE_ROWS"):
        monkeypatch.setattr(negatives, name, block)
    rows = rows_made_up()
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 35 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected_negatives(rows, 35)
    assert len(found) > 100


def test_hard_negatives_of_tiles_smaller_than_a_cell(spark):
    scores = np.random.default_rng(2).integers(0, 9, 1000)
    heap: negatives.Heap = []
    for at in range(0, 1000, 7):
        negatives.keep_best(heap, scores[at : at + 7], np.arange(at, min(at + 7, 1000)), 5)
    assert sorted(heap, reverse=True) == sorted(zip(scores.tolist(), range(0, -1000, -1)), reverse=True)[:5]
    table = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(table, F.col("vec_id") == 0).count() == 0
    # Alone, with a null label, of different lengths, or stored twice.
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.9, 0.0, 5.0], 2), (3, [0.9], None), (4, [0.95], 2), (4, [0.95], 2)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [
        (0, 1, 1, 4, 65536, 62208), (0, 1, 2, 4, 65536, 62208), (0, 1, 3, 2, 65536, 58880)]


def test_tree_finds_the_first_nearest_entry():
    draw = np.random.default_rng(4)
    for dims, spread in ((1, 5), (2, 4), (16, 300), (16, 1 << 24)):
        points = draw.integers(-spread, spread, size=(256, dims))
        points[100:120] = points[:20]
        queries = np.concatenate([points, draw.integers(-spread, spread, size=(2000, dims))])
        squares = ((queries[:, None] - points) ** 2).sum(axis=2)
        entry, least = Gnat(points).nearest(queries)
        assert (least == squares.min(axis=1)).all() and (entry == squares.argmin(axis=1)).all()


def expected_codes(rows: list[tuple]) -> tuple[dict, str]:
    rows = sorted(whole(rows, vector_codes.SCALE), key=lambda x: x[0])
    vectors = np.stack([x for _, x, _ in rows])
    parts = np.split(vectors, 4, axis=1)
    books = [x[:256].copy() for x in parts]
    for step in range(5):
        squares = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(parts, books)]
        nearest = [x.argmin(axis=1) for x in squares]
        for part, book, own in zip(parts, books, nearest):
            for entry in set(own) if step < 4 else ():
                book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
    errors = sum(x.min(axis=1) for x in squares)
    labels = [x for *_, x in rows]
    sums = {label: sum(int(e) for e, x in zip(errors, labels) if x == label) for label in set(labels)}
    entries = ",".join(str(x) for book in books for x in book.ravel())
    return ({i: ("".join(f"{x[row]:02x}" for x in nearest), int(errors[row]), sums[label]) for row, (i, _, label) in enumerate(rows)},
            hashlib.sha256(entries.encode()).hexdigest())


def test_vector_codes(spark):
    for rows in (rows_made_up(), rows_made_up()[:90]):  # more and fewer vectors than entries
        got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        want, checksum = expected_codes(rows)
        assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want and len(got) == len(want)
        assert {r.codebooks_sha256 for r in got} == {checksum}


def test_vector_codes_of_odd_tables(spark):
    table = "vec_id bigint, embedding array<double>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], table)).count() == 0
    rows = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (2, [], 4), (3, [0.0] * 5, 4)]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, table)).collect()
    assert sorted((r.vec_id, r.error, r.label_error) for r in got) == [(1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0)]
