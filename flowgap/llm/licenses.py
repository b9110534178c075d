"""Find license notices in texts, with how much of the notice is there and where.

Each template's word triples are winnowed to fingerprints, kept in an inverted index. The triples of a text
are looked up there; hits near one diagonal are a candidate place, at which template
and text are aligned word by word inside a narrow band. Inserted, left-out and replaced words
therefore only lower the coverage. A place is reported for the template that covers most words there.

Versions and variants of a license often differ in one word. Such words are marked in the templates and must be in
the text, right after one of the two words before them in the template; else nothing is reported.

Words are runs between white space, lower-cased and without leading and trailing punctuation.
The templates are a file of ``name: text`` lines; their number bounds the index, which goes to every worker.
A word in square brackets must match. A name with ``<1.0|2.0>`` stands for one template for each of these versions,
which takes the place of ``<>`` in the text and must match too.

Rows and edge cases: a null or empty text has no notices; a text with several gives several rows.
Repeated rows are scanned each. Empty tables give an empty result. Other columns of the input are not used.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowgap.sources.tables import read_table

TEMPLATE_FILE = Path(__file__).parent / "license_texts" / "notices.txt"
GRAM_WORDS = 3
WINNOW = 2
BAND = 8
# What a word that must match adds to a score: more than all words of a template.
REQUIRED = 1 << 20
MIN_COVERAGE = 0.8
REMEMBERED_WORDS = 200_000
MATCH_SCHEMA = "doc_id bigint, license string, coverage double, start bigint, length bigint, notice string"
EDGES = re.compile(r"^\W+|\W+$")

Match = tuple[str, float, int, int]


class _WordNumbers(dict):
    """Number of a word in the templates' vocabulary; 0 for all others."""

    def __init__(self):
        super().__init__()
        self.known: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        found = self.known.get(EDGES.sub("", word.lower()), 0)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


class TemplateIndex:
    def __init__(self, templates: list[tuple[str, str]]):
        self.words = _WordNumbers()
        self.names = [name for name, _ in templates]
        known = self.words.known
        self.texts = [
            np.array([known.setdefault(EDGES.sub("", x), len(known) + 1) for x in text.lower().split()])
            for _, text in templates
        ]
        self.required = [np.array([x.startswith("[") for x in text.split()]) for _, text in templates]
        self.telling = [set(words[must].tolist()) for words, must in zip(self.texts, self.required)]
        self.base = len(known) + 1
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.texts):
            grams = self.grams(words)
            mixed = grams * 0x9E3779B1 % (1 << 32)  # any fixed order of the triples will do
            for first in range(max(len(grams) - WINNOW + 1, 0)):
                at = first + int(mixed[first : first + WINNOW].argmin())
                if (number, at) not in self.index[int(grams[at])]:
                    self.index[int(grams[at])].append((number, at))
        self.keys = np.array(sorted(self.index))

    def grams(self, words: np.ndarray) -> np.ndarray:
        """One number for each run of ``GRAM_WORDS`` words, 0 if one of them is in no template."""
        runs = np.lib.stride_tricks.sliding_window_view(words, GRAM_WORDS) if len(words) >= GRAM_WORDS else np.zeros((0, GRAM_WORDS), int)
        return np.where(runs.all(axis=1), runs @ self.base ** np.arange(GRAM_WORDS), 0)

    def scan(self, text: str | None) -> list[Match]:
        """Name, coverage, first character and length of each notice in ``text``."""
        split = (text or "").split()
        words = np.fromiter(map(self.words.__getitem__, split), np.int64, len(split))
        grams = self.grams(words)
        places = defaultdict(lambda: defaultdict(list))
        for at in np.flatnonzero(np.isin(grams, self.keys) & (grams > 0)):
            for number, own in self.index[int(grams[at])]:
                places[number][int(at) - own].append(int(at))
        found = []
        present = set(words.tolist()) if places else set()
        for number, diagonals in places.items():
            if not self.telling[number] <= present:
                continue
            # Words of notices found are taken out, and the rest of the band is searched again for others close by.
            rest, last = words.copy(), None
            for diagonal, hits in sorted(diagonals.items()):
                while rest[hits].any() and (last is None or diagonal > last + BAND):  # nearer ones lie within the same band
                    score, start, end = align(self.texts[number], self.required[number], rest, diagonal)
                    telling, matched = divmod(score, REQUIRED)
                    if telling == self.required[number].sum() and matched >= MIN_COVERAGE * len(self.texts[number]):
                        found.append((matched, start, end, number))
                        rest[start:end] = 0
                        last = None
                    else:
                        last = diagonal
        # The template that covers most words comes first, in the shortest place; what overlaps with it is left out.
        taken: list[tuple[int, int, int, int]] = []
        for matched, start, end, number in sorted(found, key=lambda x: (-x[0], x[2] - x[1], x[3], x[1])):
            if all(end <= x[1] or start >= x[2] for x in taken):
                taken.append((matched, start, end, number))
        if not taken:
            return []
        spans = [x.span() for x in re.finditer(r"\S+", text)]
        return [
            (self.names[number], matched / len(self.texts[number]), spans[start][0], spans[end - 1][1] - spans[start][0])
            for matched, start, end, number in sorted(taken, key=lambda x: x[1])
        ]


def align(template: np.ndarray, required: np.ndarray, words: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """Most template words matched in order, and the first and last (exclusive) word of the text that they cover.

    Word i of the template is only compared with the words at most ``BAND`` from ``diagonal`` + i.
    Each matched word that is required adds ``REQUIRED`` to the count.
    """
    # best[k]: most matched words, their first word and minus their end, up to word k - 1 of the region.
    offset = diagonal - BAND
    best: list[tuple[int, int, int]] = [(0, 0, 0)] * (len(template) + 2 * BAND + 2)
    for i, word in enumerate(template):
        corner = best[i]
        before = template[max(i - 2, 0) : i] if required[i] else None
        worth = 1 + REQUIRED if required[i] else 1
        for k in range(i + 1, i + 2 * BAND + 2):
            at, above = offset + k - 1, best[k]
            found = max(above, best[k - 1])
            if 0 <= at < len(words) and words[at] == word and (before is None or at and words[at - 1] in before):
                count, start, _ = corner
                found = max(found, (count + worth, start if count else at, -at - 1))
            best[k], corner = found, above
    matched, start, end = max(best)
    return matched, start, -end


def read_templates(path: str | Path = TEMPLATE_FILE) -> list[tuple[str, str]]:
    templates = []
    for line in Path(path).read_text().splitlines():
        name, text = line.split(": ", 1)
        versions = re.search(r"<(.+)>", name)
        for version in versions[1].split("|") if versions else [""]:
            words = [f"[{x.replace('<>', version)}]" if "<>" in x else x for x in text.split()]
            templates.append((re.sub("<.+>", version, name), " ".join(words)))
    return templates


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Notices in the texts of ``docs`` (doc_id, text): license, coverage, and the place and text of the notice."""
    templates = templates or read_templates()
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                        ("start", pa.int64()), ("length", pa.int64()), ("notice", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                rows += [(doc_id, *x, text[x[2] : x[2] + x[3]]) for x in index.scan(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(scan, MATCH_SCHEMA)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every text of ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
