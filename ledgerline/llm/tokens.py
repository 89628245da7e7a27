"""Token ids of whole texts, one word at a time.

The tokenizer drops white space, never joins characters across it, and
separates letters from the punctuation after them, so a text's ids are those
of its parts in a row.  Parts repeat, and each is encoded once per Python
worker, also across tasks, as long as it stays in the cache.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from ledgerline.llm.words import chunks, run_hashes

CACHED_WORDS = 300_000

#: Encoded between words that are learned together. It is a token of its own and part of no other.
DIVIDER = "0"

_SPACE, _LETTER, _MARK = 1, 2, 3
_kinds = np.zeros(256, np.uint8)
_kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
_kinds[ord("a") : ord("z") + 1] = _LETTER
_kinds[[c for c in range(33, 127) if not chr(c).isalnum()]] = _MARK

_encoders: dict[int, "WordEncoder"] = {}


def tokenizer_text(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, to be sent to the workers; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoder_for(tokenizer: str) -> "WordEncoder":
    """This process's encoder for a tokenizer file's content."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


class WordEncoder:
    """Encodes texts with a tokenizer for which white space only separates words."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        (self._divider,) = self._ids_of(DIVIDER)
        self._forget()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self._hashes, self._codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._starts, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words, given in ascending order of their hashes."""
        texts = [w.decode("utf-8", "replace") for w in words]
        apart = [i for i, text in enumerate(texts) if DIVIDER in text]
        alone = [self._ids_of(texts[i]) for i in apart]
        for i in apart:
            texts[i] = ""
        ids = np.array(self._ids_of(f" {DIVIDER} ".join([*texts, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._divider)
        sizes = np.diff(ends, prepend=-1) - 1
        starts = len(self._ids) + ends - sizes
        sizes[apart] = list(map(len, alone))
        starts[apart] = len(self._ids) + len(ids) + np.cumsum(sizes[apart]) - sizes[apart]
        self._ids = np.concatenate([self._ids, ids, np.fromiter(chain.from_iterable(alone), np.uint32)])
        at = np.searchsorted(self._hashes, hashes)
        self._codes = np.insert(self._codes, at, len(self._codes) + np.arange(len(words)))
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts, self._sizes = np.concatenate([self._starts, starts]), np.concatenate([self._sizes, sizes])

    def _codes_of(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The code of every part of ``data``, and where each begins."""
        letters = np.frombuffer(data, np.uint8)
        kinds = _kinds[letters]
        before, after = kinds[:-1], kinds[1:]
        border = (before == _LETTER) & (after == _MARK)
        starts = np.flatnonzero((after != _SPACE) & ((before == _SPACE) | border)) + 1
        ends = np.flatnonzero((before != _SPACE) & ((after == _SPACE) | border)) + 1
        hashes, first, part = np.unique(run_hashes(letters, starts, ends), return_index=True, return_inverse=True)
        if len(self._codes) > CACHED_WORDS:
            self._forget()
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        if new.any():
            self._learn(hashes[new], [data[a:b] for a, b in zip(starts[first[new]], ends[first[new]])])
        return self._codes[np.searchsorted(self._hashes, hashes)][part], starts

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """The ids of each text, closed by the id ``end``; null counts as empty."""
        out = []
        for group in chunks(texts):
            # Special tokens hold punctuation and are only known in lower case: such texts are encoded as they are.
            special = {i: self._ids_of(t.decode("utf-8", "replace")) for i, t in enumerate(group) if b"<|" in t}
            plain = [b"" if i in special else t for i, t in enumerate(group)]
            codes, starts = self._codes_of(b"\n".join([b"", *plain, b""]).lower())
            sizes = self._sizes[codes]
            ends = np.cumsum(sizes)
            ids = self._ids[np.repeat(self._starts[codes] - ends + sizes, sizes) + np.arange(sizes.sum())]
            words_before = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in plain)]))
            cuts = np.concatenate([[0], ends])[words_before]
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                out.append(np.array([*special[i], end], "<u4") if i in special else np.append(ids[a:b], np.uint32(end)).astype("<u4", copy=False))
        return out
