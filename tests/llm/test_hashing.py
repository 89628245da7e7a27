"""Word-wise encoding against the tokenizer itself, and what parities promise about shingle sets."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.near_duplicates import parities
from ledgerline.llm.tokens import encoder_for, tokenizer_text

# Texts made up for the test: contractions, digits, marks, special tokens, combining and non-ASCII characters.
ODD_TEXTS = [
    "Don't STOP!! it's 100,000.50 0 00 a0b <|endoftext|> x",
    "<|ENDOFTEXT|> y",
    "abc'sx 'tis rock'n'roll a''s !'s 'S 'LL we'll.",
    "café! Σας. x y\u0085z   q",
    "a≠b !́ ０ ¼ x²! \x00 \x1c a\x1fb",
    "İstanbul! ſ's \U0001f600!a",
    "0",
    " \t\n",
    "",
]


def test_word_encoder_gives_the_tokenizers_ids():
    text = tokenizer_text()
    tokenizer, encoder = Tokenizer.from_str(text), encoder_for(text)
    expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in ODD_TEXTS]
    for _ in range(2):  # unknown words, then cached ones
        assert [ids.tolist() for ids in encoder.encode(ODD_TEXTS, 2)] == expected
    assert [ids.tolist() for ids in encoder.encode([None], 2)] == [[2]]


def test_differing_parities_never_exceed_differing_shingles():
    random = np.random.default_rng(5)
    for size in (1, 30, 3000):
        for changed in (0, 1, size // 3, size):
            pool = np.unique(random.integers(0, 1 << 63, 3 * size + 5, np.uint64))
            a, b = pool[:size], pool[changed : changed + size]
            differing = int(np.bitwise_count((parities(a) ^ parities(b)).view(np.uint64)).sum())
            assert differing <= len(np.setxor1d(a, b))
            assert (differing - len(np.setxor1d(a, b))) % 2 == 0
