"""Corpus operators against direct computations on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowgap.llm import licenses, mixing, packing, search, sharding, simhash, substrings, tokens, toxicity, vectors
from flowgap.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, bucket string"
LINE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"


def rows_made_up() -> list[tuple]:
    """Words from a small vocabulary, copies, near copies, shared passages, and odd texts."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "Ke", "lo", "é", "mi", "tü") for b in ("n", "ra", "sto", "'s", "12", "!?")]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    texts += texts[:12] + [x + " end" for x in texts[12:20]]
    texts += [f"{draw.choice(words)} {LINE} {draw.choice(words)}" for _ in range(10)] + [f"{LINE}\n{LINE}\t{LINE}", "ab " * 50]
    texts += [None, "", " \n\t", "x", "日本語 🙂 \x1c <|endoftext|> ΑΣ", "a" * 3000, "word " * 9000]
    return [(i * 3, x, ["en", None, "de"][i % 3], ["s1", "s2", "s2", None][i % 4], "clash", "clash") for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups_of(ids: list[int], linked) -> dict[int, int]:
    """Smallest id that each one reaches over pairs for which ``linked`` is true."""
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_token_counts_and_pieces_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    ids = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in rows_made_up()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs).collect()}
    assert counts == {r[0]: (len((r[1] or "").encode()), len(ids[r[0]])) for r in rows_made_up()}

    pieces = packing.pack_documents(docs).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        documents.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert documents == {i: [*x, packing.END_TOKEN] for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == packing.WINDOW or ends[-1].bit_count() == 1
    assert tokens.count_tokens(empty).count() == packing.pack_documents(empty).count() == 0


def test_packer_takes_the_level_with_least_growth():
    packer, draw = packing.LevelPacker(16), random.Random(1)
    for _ in range(300):
        length, before = draw.randint(1, 15), packer.counts.copy()

        def growth(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            return int((after**2).sum() - (before**2).sum())

        levels = [h for h in range(16 - length + 1) if h == 0 or before[h]]
        assert growth(packer.level_for(length)) == min(map(growth, levels))
        packer.add(0, bytes(4 * length))


def test_repeated_passages(docs, empty):
    seen, want = set(), {}
    for doc_id, text, *_ in rows_made_up():
        words = split(text)
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - substrings.WINDOW + 1):
            window = tuple(words[i : i + substrings.WINDOW])
            gone[i : i + substrings.WINDOW] |= window in seen
            seen.add(window)
        want[doc_id] = (len(words), int(gone.sum()), [x for x, g in zip(words, gone) if not g])
    kept = substrings.without_repeats(docs)
    assert kept.select("row.*").columns == docs.columns
    assert {r.row.doc_id: (r.n_words, r.n_removed, split(r.row.text)) for r in kept.collect()} == want
    assert substrings.without_repeats(empty).count() == 0


def test_rows_that_share_an_id_keep_one_copy(spark, tmp_path):
    import corpus_pipeline

    other = " ".join(f"w{i}" for i in range(30))
    rows = [(1, LINE), (1, LINE), (2, f"{other} a b"), (2, f"x {other}"), (3, f"y {LINE}"), (4, f"{LINE} {other}"), (4, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted((r.row.doc_id, r.row.text) for r in substrings.without_repeats(docs).collect())
    # In document 2 the shared passage starts one word later in the second text, which makes that one the repeat.
    assert got == sorted([(1, LINE), (1, LINE), (2, f"{other} a b"), (2, "x"), (3, "y"), (4, ""), (4, "z")])

    rows = [(1, LINE), (1, LINE), (2, LINE), (2, other), (3, "z"), (3, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.store(kept, "test"), str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == [(1, LINE), (2, other), (3, "z")]


def test_near_duplicates(docs, empty):
    def of(text):
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: of(r[1]) for r in rows_made_up()}
    want = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    assert simhash.near_duplicates(empty).count() == 0


def test_split_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 2)
    rows = [(i, " ".join(["same"] * 60 + [f"w{i}"])) for i in range(12)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), radius=6).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got}
    want = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 6)
    assert {r.doc_id: r.component_id for r in got} == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 101), (101, 100)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2)):
        cells = list(product(range(1 << bits), repeat=dims))
        walk = [c for _, c in sorted(zip(sharding.curve_positions(dims, bits), cells))]
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(walk, walk[1:]))


def test_shards_are_even_and_gapless(docs, empty):
    got = sharding.shard_documents(docs, shards=7).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows_made_up()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(x) + 16, zlib.crc32(x)) for i, x in texts.items()}
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert all(x == list(range(len(x))) for x in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shard_documents(empty).count() == 0


def test_mixing_reaches_its_targets(docs, empty):
    got = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes = {r[0]: len(split(r[1])) for r in rows_made_up()}
    assert {r.doc_id: r["size"] for r in got} == sizes
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(sizes.values()))
    for source in ("s1", "s2", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(sizes[r.doc_id] for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(0 <= r.copies <= 3 for r in own)
    assert sorted(mixing.mix_sources(docs.repartition(5)).select("row.doc_id", "copies").collect()) == sorted((r.doc_id, r.copies) for r in got)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(empty).count() == 0


def test_capped_sources_pass_on_what_they_leave(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 300), ("c", 10), (None, 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(880 / 3), "b": pytest.approx(1760 / 3), "c": 30.0, None: 0.0}


def test_selection_that_ends_before_the_first_slice(spark):
    first = F.shiftright(F.xxhash64(F.lit(mixing.SEED), F.col("id")), 64 - mixing.SLICE_BITS) == -(1 << mixing.SLICE_BITS - 1)
    ids = [r.id for r in spark.range(60_000).filter(first).limit(2).collect()]
    # "a" is held at its cap; the one document of "b" is larger than the extra words of its source.
    rows = [(ids[0], "a", "w " * 5), (ids[1], "b", "w " * 1000), (60_000, "c", "w " * 900), (60_001, "c", "w " * 100)]
    got = {r.row.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()}
    assert got[ids[0]].copies == mixing.MAX_EPOCHS and got[ids[0]].target == 15
    assert got[ids[1]].copies == 1 and got[ids[1]].target == pytest.approx(796)


def vectors_made_up() -> list[tuple]:
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 16))
    near = base[:10] + draw.normal(size=(10, 16)) * 0.1
    rows = [x.tolist() for x in np.concatenate([base, near, base[:4], base[:1] * 2])]
    rows += [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, []]
    return [(i * 5, x, 1) for i, x in enumerate(rows)]


def usable(x) -> bool:
    return x is not None and all(v is not None and np.isfinite(v) for v in x)


def test_near_vectors_and_search(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    table = spark.createDataFrame(vectors_made_up(), schema)
    values = {i: np.array(x) for i, x, _ in vectors_made_up() if usable(x) and any(x)}

    def linked(a, b):
        if a not in values or b not in values:
            return False
        return values[a] @ values[b] / np.linalg.norm(values[a]) / np.linalg.norm(values[b]) >= vectors.MIN_COSINE

    ids = [i for i, *_ in vectors_made_up()]
    got = vectors.near_vectors(table).collect()
    assert {r.vec_id: r.n_links for r in got} == {a: sum(linked(a, b) for b in ids if b != a) for a in ids}
    assert {r.vec_id: r.component_id for r in got} == groups_of(ids, linked)
    assert vectors.near_vectors(spark.createDataFrame([], schema)).count() == 0

    whole = {i: np.floor(64 * np.array(x)).astype(int) for i, x, _ in vectors_made_up() if usable(x) and x}
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in whole.items()], "id bigint, vector array<bigint>")
    found = search.top_matches(rows.filter("id % 20 = 0"), rows, 5).collect()
    want = {(q, rank + 1, i, score) for q in whole if q % 20 == 0 for rank, (score, i) in enumerate(
        sorted(((int(whole[q] @ whole[i]), i) for i in whole if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in found} == want
    assert search.top_matches(rows.limit(0), rows).count() == 0


def test_isolated_near_pairs_meet_at_any_table_size():
    draw = np.random.default_rng(11)
    for dims, count in product((2, 3, 5, 8, 16, 64, 65), (2_000, 100_000, 10_000_000)):
        a, b = draw.normal(size=(2, 600, dims))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.9 * a + 0.19**0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
        plan = vectors.filter_plan(dims, count)
        pairs = zip(vectors.decode_filters(a, *plan), vectors.decode_filters(b, *plan))
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in pairs]) > 0.95, (dims, count)


def test_near_vectors_of_few_dimensions(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [-1.0]), (3, [1.0, 0.0]), (4, [1.0, 0.1]), (5, [0.0, 1.0])]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_license_notices():
    index = licenses.TemplateIndex(licenses.read_templates())
    text = "foo\n\nThis work is, now, licensed under the GNU  General Public License version 3. bar Released under the MIT License."
    found = index.scan(text)
    assert [(name, text[start : start + length]) for name, _, start, length in found] == [
        ("GPL-3.0", "This work is, now, licensed under the GNU  General Public License version 3."),
        ("MIT", "Released under the MIT License."),
    ]
    partial = index.scan("Released under MIT License. Licensed under the Apache License, 2.0 and more")
    assert [(name, round(coverage, 2)) for name, coverage, *_ in partial] == [("Apache-2.0", 0.86)]
    assert index.scan(None) == index.scan("") == index.scan("licensed under the terms of nobody") == []


def test_license_notices_close_to_each_other():
    index = licenses.TemplateIndex(licenses.read_templates())
    for line in ("Released under the MIT License.", "Licensed under CC BY 4.0."):
        for before in ("", "a.c: ", "some other file.c: "):
            text = "\n".join([before + line] * 4)
            starts = [x[2] for x in index.scan(text)]
            assert starts == [i * (len(before + line) + 1) + len(before) for i in range(4)]


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # Harmless stand-ins for insults, made up for the test; the held-out texts inflect them otherwise.
    draw = random.Random(2)
    words = ["stone", "river", "light", "under", "table", "seven", "green", "paper", "house", "cloud"]

    def text(toxic, ending):
        found = draw.choices(words, k=60)
        return " ".join([*found, *(f"{stem}{ending}" for stem in ("grobz", "quivx"))] if toxic else found)

    rows = [(i, text(i % 4 == 0, draw.choice(["o", "an", "ed"])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    models = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = spark.createDataFrame([(i, text(i % 2 == 0, "us")) for i in range(40)] + [(41, None), (43, " ")], "doc_id bigint, text string")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(new, models).collect()}
    assert all((score >= toxicity.THRESHOLD) == (i % 2 == 0) for i, score in scores.items())
    assert scores[41] == scores[43] == 0
    unlabelled = toxicity.learn_toxicity(docs, table.select("doc_id", "toxic").limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.0}
    assert toxicity.score_toxicity(empty, models).count() == 0


def test_toxicity_cut_counts_sampled_classes_in_full(spark, monkeypatch):
    draw = np.random.default_rng(4)
    evidence, toxic = np.r_[draw.normal(size=90), draw.normal(size=30) + 1.5], np.repeat([0, 1], [90, 30])
    times = np.where(toxic, 1, 8)
    whole = toxicity.best_cut(np.repeat(evidence, times), np.repeat(toxic, times), np.ones(times.sum()))
    assert toxicity.best_cut(evidence, toxic, times) == pytest.approx(whole)

    seen, best_cut = [], toxicity.best_cut
    monkeypatch.setattr(toxicity, "TRAINING_DOCS", 100)
    monkeypatch.setattr(toxicity, "best_cut", lambda *x: seen.append(x) or best_cut(*x))
    table = spark.range(900).selectExpr("id as doc_id", "concat('word', id % 70) as text", "int(id % 9 = 0) as toxic")
    toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    (_, toxic, weights), = seen
    assert set(weights[toxic == 0]) == {8.0} and set(weights[toxic == 1]) == {1.0}


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    import corpus_pipeline

    names = ["score", "evidence", "toxic", "extra", "of", "size", "copies", "runs", "n_words", "fingerprint", "text_hash", "row", "a.b"]
    texts = [f"{LINE} x{i}" for i in range(4)] + [" ".join(f"v{i}w{j}" for j in range(30)) for i in range(8)]
    rows = [(i // 2 if i > 9 else i, x, "s", *(f"{name}{i}" for name in names)) for i, x in enumerate(texts)]  # ids 5 are shared
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    values = {tuple(r[3:]) for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        got = [tuple(r)[3:] for r in found.collect()]
        assert got and set(got) <= values, name


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    labels = [(r[0], i % 2) for i, r in enumerate(rows_made_up())]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (rows_made_up(), []):
        docs = spark.createDataFrame([(*r[:4], len(r[1] or "")) for r in rows], columns)
        for name, stage in corpus_pipeline.STAGES:
            found = corpus_pipeline.store(stage(spark, docs, str(tmp_path)), "test")
            if name != "packing":
                assert found.columns == docs.columns
                docs = found
        assert found.select(F.sum("length")).first()[0] is not None or not docs.count()


def test_pipeline_leaves_only_its_result(spark, tmp_path):
    import corpus_pipeline
    from flowgap.session import shared_root

    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([(*r[:4], len(r[1] or "")) for r in rows_made_up()], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    folder = f"{shared_root(spark)}/flowgap/llm"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    result = corpus_pipeline.run(spark, str(tmp_path))
    (left,) = set(os.listdir(folder)) - before
    assert left.startswith("pipeline-packing") and result.count() > 0


def test_kept_words_have_a_checksum(spark, tmp_path):
    rows = [(1, f"a  {LINE}"), (2, LINE), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in substrings.remove_repeated_passages(spark, str(tmp_path)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got == {1: hashlib.sha256(f"a {LINE}".encode()).hexdigest(), 2: nothing, 3: nothing}
