"""Token ids of single letters in all kinds of company against the tokenizer library."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from flowgap.llm import tokens


def test_every_letter_next_to_letters_digits_and_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    library, encode = Tokenizer.from_file(path), tokens.TokenEncoder(path)
    letters = [chr(x) for x in range(33, 0x600)] + ["\u1e9e", "\u212a", "\u212b", "\u2c6f", "\ua7ae", "e\u0301", "\ufb01", "\u4e2d"]
    texts = [y.format(x) for x in letters for y in ("{}", "Y{}.", "a{}b", "1{}2", ",{}!", "{0}{0}", "'s{}'S", ".{}\u0254")]
    wrong = [x for x, y in zip(texts, library.encode_batch(texts, add_special_tokens=False)) if np.frombuffer(encode(x), "<u4").tolist() != y.ids]
    assert wrong == []
