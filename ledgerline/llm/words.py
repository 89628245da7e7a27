"""Hashed words and word shingles of many texts at once.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
Hashes are 64 bits wide, so distinct words or shingles practically never
meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers = tuple(
            np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


def chunks(texts: list[str | None], size: int = 1 << 20, most: int = 1000) -> Iterator[list[bytes]]:
    """Encoded texts in groups of about ``size`` bytes and at most ``most`` texts; null counts as empty."""
    group, n = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        n += len(group[-1])
        if n >= size or len(group) == most:
            yield group
            group, n = [], 0
    if group:
        yield group


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    power, inverse = _power_table(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[: len(data)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(texts: list[bytes], endings: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and where each text's words begin (one more entry at the end).

    With ``endings``, also the last two bytes of each word as a number; a word
    of one byte has a blank before it.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = change[0::2], change[1::2]
    hashes = run_hashes(data, starts, ends)
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    found = hashes, np.searchsorted(starts, borders)
    if endings:
        before = np.where(ends - starts > 1, data[ends - 2], 32).astype(np.uint64)
        return *found, before * np.uint64(256) + data[ends - 1]
    return found


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole sequence as the only
    shingle; one without words has none.
    """
    words, at = word_hashes(texts)
    odd = [np.uint64(pow(_BASE, 3 * i + 2, 1 << 64)) for i in range(width)]
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i, factor in enumerate(odd):
        rolled += words[i : len(words) - width + 1 + i] * factor if len(rolled) else 0
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = mix(short * odd[0] + words[i : i + 1])
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
