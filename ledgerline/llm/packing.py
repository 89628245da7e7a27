"""Harmonic packing of token sequences.

A document first fills whole sequences.  What remains of it belongs to the
class ``k`` of lengths of which exactly ``k`` fit into a sequence, between
1/(k+1) and 1/k of its capacity, and every sequence of that class takes ``k``
documents.  The gaps left are filled with the shortest documents, cut where a
gap ends.  Every worker packs its own documents without knowing the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.tokens import encoder_for, tokenizer_text
from ledgerline.session import ship_package

CAPACITY = 4096
END = 2
PACKED_TOGETHER = 4_000_000

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    All sequences are full, but for the last few, whose lengths are powers of two.
    """
    lengths = np.asarray(lengths, np.int64)
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([doc, nth * capacity, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)], 1)]
    used = len(doc)

    rest = lengths - whole * capacity
    order = np.argsort(-rest, kind="stable")
    order = order[: np.count_nonzero(rest)]
    if not len(order):
        return pieces[0]
    size = rest[order]
    fits = capacity // size
    first = np.searchsorted(fits, fits, "left")
    opens = (np.arange(len(order)) - first) % fits == 0
    sequence = np.cumsum(opens) - 1
    filled = np.bincount(sequence, size).astype(np.int64)
    # Keep as many sequences as the documents after them can fill up.
    left = size.sum() - np.cumsum(filled)
    kept = int(np.count_nonzero(np.cumsum(capacity - filled) <= left))
    placed = int(np.searchsorted(sequence, kept, "left"))
    before = np.cumsum(size) - size
    at = before[:placed] - before[np.flatnonzero(opens)][sequence[:placed]]
    pieces.append(np.stack([order[:placed], (whole * capacity)[order[:placed]], size[:placed], used + sequence[:placed], at], 1))

    filler, amount = order[placed:], size[placed:]
    gaps = capacity - filled[:kept]
    over = int(amount.sum() - gaps.sum())
    tail = over % capacity
    more = [capacity] * (over // capacity) + [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
    room = np.concatenate([gaps, np.array(more, np.int64)])
    ends_doc, ends_room = np.cumsum(amount), np.cumsum(room)
    cuts = np.unique(np.concatenate([[0], ends_doc, ends_room]))
    begin, length = cuts[:-1], np.diff(cuts)
    of, into = np.searchsorted(ends_doc, begin, "right"), np.searchsorted(ends_room, begin, "right")
    start = begin - (ends_doc - amount)[of] + (whole * capacity)[filler[of]]
    base = np.concatenate([filled[:kept], np.zeros(len(more), np.int64)])
    pieces.append(np.stack([filler[of], start, length, used + into, begin - (ends_room - room)[into] + base[into]], 1))
    return np.concatenate(pieces)


def _packer(tokenizer: str, capacity: int, end: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def packed(held: list[tuple], sequence: int) -> tuple[pd.DataFrame, int]:
        pieces = pack(np.array([len(ids) for _, ids in held]), capacity)
        doc, start, length, into, offset = pieces.T
        frame = pd.DataFrame({"doc_id": pd.array([held[d][0] for d in doc], "Int64"), "start": start, "length": length})
        frame["doc_tokens"] = [len(held[d][1]) for d in doc]
        frame["sequence_id"], frame["offset"] = into + sequence, offset
        frame["ids"] = [held[d][1][s : s + n].tobytes() for d, s, n in pieces[:, :3]]
        return frame, sequence + int(into.max()) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, held, tokens = encoder_for(tokenizer), [], 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = encoder.encode(list(part["text"]), end)
                held += zip((None if pd.isna(d) else int(d) for d in part["doc_id"]), ids)
                tokens += sum(map(len, ids))
                if tokens >= PACKED_TOGETHER:
                    frame, sequence = packed(held, sequence)
                    yield frame
                    held, tokens = [], 0
        if held:
            yield packed(held, sequence)[0]

    return run


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Pieces of the documents' token ids, placed into sequences of at most ``capacity``.

    One row per piece: ``ids`` (little-endian unsigned 32-bit), its ``start``
    and ``length`` in the document's ``doc_tokens`` ids, and its ``offset`` in
    the sequence ``sequence_id``.  Every document, also one with an empty or
    null text, ends with the id ``end``.  Repeated rows are packed each; a
    null ``doc_id`` stays null.  Other columns are ignored.  There is no
    shuffle: the documents of an input partition are packed together.
    """
    ship_package(docs.sparkSession)
    text = tokenizer_text(tokenizer_dir)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(_packer(text, capacity, end), SCHEMA)
