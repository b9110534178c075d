"""Count and encode the tokens of texts word by word, with merges only where they are needed.

The vocabulary is gone through once per worker: every string that the merges
turn into exactly one token is kept in a table. A pre-token found there costs
one lookup. Only the others are merged, and results are remembered for a bounded
number of distinct words. Counts and ids are those of the ``tokenizers``
library without special tokens around the text.

Works for tokenizers that drop white space and end each word with a suffix, where words
are independent of each other. Whole texts go to the library where that is not
sure: texts with the tokenizer's added tokens, or with the control characters that
Python, but not the tokenizer, takes for white space.

Rows and edge cases: a null or empty text has no tokens. Other columns of the
input are not used. Repeated rows are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgap.llm.arrays import releasing
from flowgap.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Distinct words remembered per worker; later new words are merged each time they occur.
REMEMBERED_WORDS = 200_000
# White space to str.split, but not to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# The tokenizer's split pattern for words of Latin letters: all characters below this one.
LATIN_END = "\u0250"
_LATIN = list(map(chr, range(ord(LATIN_END))))
_LETTERS, _NUMBERS = ("".join(filter(kind, _LATIN)) for kind in (str.isalpha, str.isnumeric))
_LATIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WholeTokens:
    """A tokenizer with the table of pre-tokens that encode alone as one token."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        if [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError(f"{path}: its words are not independent of the white space around them")
        suffix = self.tokenizer.model.end_of_word_suffix
        # Bytes that are not printable characters of their own are written as those from 256 on.
        alphabet = set(ByteLevel.alphabet())
        others = [x for x in range(256) if chr(x) not in alphabet]
        self.bytes = {x: 256 + i for i, x in enumerate(others)}
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole: dict[str, int] = {}
        for entry, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            text = entry.removesuffix(suffix)
            if text and text != entry and [x.id for x in self.merge(text)] == [number]:
                self.whole[text] = number

    def pretokens(self, word: str) -> list[str]:
        """The pre-tokens of a word without white space, in the tokenizer's byte alphabet."""
        lower = word.lower()  # some capitals below LATIN_END have their small letter above it
        if lower.isascii() or max(lower) < LATIN_END:
            found = [lower] if lower.isalpha() else _LATIN_SPLIT.findall(lower)
            if lower.isascii() and lower.isprintable():
                return found
            return [x.encode().decode("latin-1").translate(self.bytes) for x in found]
        plain = self.tokenizer.normalizer.normalize_str(word)
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def separate(self, text: str) -> bool:
        """True if the words of ``text`` can be encoded one by one."""
        return not any(x in text for x in SEPARATORS) and not any(x in text for x in self.added)


@cache
def whole_tokens(path: str) -> WholeTokens:
    return WholeTokens(path)


class _Remembered(dict):
    """What ``find`` gives for a key, kept for the first ``REMEMBERED_WORDS`` keys."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(self) < REMEMBERED_WORDS:
            self[key] = found
        return found


class TokenCounter:
    """Number of tokens of a text."""

    def __init__(self, path: str):
        self.table = whole_tokens(path)
        self.merged = _Remembered(lambda pretoken: len(self.table.merge(pretoken)))
        self.words = _Remembered(self._of_word)

    def _of_word(self, word: str) -> int:
        whole, merged = self.table.whole, self.merged
        return sum(1 if x in whole else merged[x] for x in self.table.pretokens(word))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.table.separate(text):
            return len(self.table.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.words.__getitem__, text.split()))


class TokenEncoder:
    """Token ids of a text, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.table = whole_tokens(path)
        self.merged = _Remembered(lambda pretoken: id_bytes([x.id for x in self.table.merge(pretoken)]))
        self.single = {x: id_bytes([number]) for x, number in self.table.whole.items()}
        self.words = _Remembered(self._of_word)

    def _of_word(self, word: str) -> bytes:
        single, merged = self.single, self.merged
        found = [single.get(x) or merged[x] for x in self.table.pretokens(word)]
        return found[0] if len(found) == 1 else b"".join(found)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.table.separate(text):
            return id_bytes(self.table.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.words.__getitem__, text.split()))


def id_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@cache
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


@cache
def token_encoder(path: str) -> TokenEncoder:
    return TokenEncoder(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8) and n_tokens. One pass, no shuffle.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """
    path = tokenizer_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            tokens = [counter(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", n_bytes, "text").mapInArrow(releasing(count), "doc_id bigint, n_bytes bigint, n_tokens bigint")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
