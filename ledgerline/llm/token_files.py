"""Token-id files with bit-plane shuffling.

Ids are cut into blocks of a fixed size.  A block's bytes are transposed into
planes, all lowest bytes first, then all second ones and so on: high bytes
of small ids are nearly constant and compress away.  Each plane is a zstandard
frame of its own.

Layout: the planes of all blocks, then the document index (ids, null marks and
lengths, each one frame), then a JSON footer with the position of every frame,
the footer's length as eight bytes, and the mark ``IDPLANES``.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import files
from ledgerline.llm.components import stored
from ledgerline.llm.tokens import encoder_for, tokenizer_text
from ledgerline.session import new_run_dir, ship_package

MARK = b"IDPLANES"
BLOCK_IDS = 1 << 16
FILE_IDS = 8_000_000
END = 1


def encode_file(doc_ids: list[int | None], ids: list[np.ndarray], block_ids: int = BLOCK_IDS) -> bytes:
    """The file's bytes for documents in order."""
    compress = zstandard.ZstdCompressor(level=3).compress
    flat = np.concatenate(ids).astype("<u4") if ids else np.zeros(0, "<u4")
    out, blocks = bytearray(), []

    def frame(data: bytes) -> list[int]:
        out.extend(packed := compress(data))
        return [len(out) - len(packed), len(packed)]

    for at in range(0, len(flat), block_ids):
        planes = flat[at : at + block_ids].view(np.uint8).reshape(-1, 4).T
        blocks.append([frame(np.ascontiguousarray(p).tobytes()) for p in planes])
    index = {
        "doc_ids": frame(np.array([d or 0 for d in doc_ids], "<i8").tobytes()),
        "nulls": frame(np.array([d is None for d in doc_ids], np.uint8).tobytes()),
        "lengths": frame(np.array([len(i) for i in ids], "<i8").tobytes()),
    }
    footer = json.dumps({"blocks": blocks, "index": index}).encode()
    return bytes(out) + footer + len(footer).to_bytes(8, "little") + MARK


def read_file(file) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """The documents of a seekable file in order, each with its ids in one or more parts."""
    decompress = zstandard.ZstdDecompressor().decompress
    end = file.seek(0, 2)
    file.seek(end - 16)
    tail = file.read(16)
    if tail[8:] != MARK:
        raise ValueError("not a token file")
    size = int.from_bytes(tail[:8], "little")
    file.seek(end - 16 - size)
    footer = json.loads(file.read(size))

    def frame(at: int, n: int) -> bytes:
        file.seek(at)
        return decompress(file.read(n))

    index = {k: frame(*v) for k, v in footer["index"].items()}
    blocks = (np.stack([np.frombuffer(frame(*p), np.uint8) for p in planes], 1).reshape(-1).view("<u4") for planes in footer["blocks"])
    block = np.zeros(0, "<u4")
    for doc, null, n in zip(np.frombuffer(index["doc_ids"], "<i8"), index["nulls"], np.frombuffer(index["lengths"], "<i8")):
        parts = []
        while n:
            if not len(block):
                block = next(blocks)
            parts.append(block[:n])
            block, n = block[n:], n - len(parts[-1])
        yield None if null else int(doc), parts


def _writer(tokenizer: str, folder: str, end: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def written(docs: list, ids: list) -> pd.DataFrame:
        path = files.write_new(folder, ".ids", encode_file(docs, ids))
        return pd.DataFrame({"path": [path], "first": pd.array(docs[:1], "Int64"), "ids": [sum(map(len, ids))]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, docs, ids, n, part = encoder_for(tokenizer), [], [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                ids += encoder.encode(list(rows["text"]), end)
                docs += [None if pd.isna(d) else int(d) for d in rows["doc_id"]]
                n += sum(map(len, ids[len(docs) - len(rows) :]))
                if n >= FILE_IDS:
                    yield written(docs, ids).assign(part=part)
                    docs, ids, n, part = [], [], 0, part + 1
        if docs:
            yield written(docs, ids).assign(part=part)

    return run


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, before in zip(batch["path"], batch["before"]):
            rows = []
            with files.open_for_ranges(path) as file:
                for doc, parts in read_file(file):
                    crc, n = 0, 0
                    for p in parts:
                        crc, n = zlib.crc32(p.tobytes(), crc), n + len(p)
                    rows.append((doc, before, n, crc))
                    before += n
            docs, starts, counts, crcs = zip(*rows)
            yield pd.DataFrame({"doc_id": pd.array(docs, "Int64"), "start": starts, "n_tokens": counts, "ids_crc32": crcs})


def write_token_files(docs: DataFrame, folder: str, tokenizer_dir: str | None = None, end: int = END) -> DataFrame:
    """Write all documents' ids, in ascending ``doc_id`` order, to files in ``folder``.

    Returns one row per file: its ``path``, its number of ``ids``, and how many
    ids lie in the files ``before`` it.  A null text counts as empty, a null
    ``doc_id`` comes first, rows of equal ``doc_id`` follow each other, and
    every document closes with the id ``end``.
    """
    ship_package(docs.sparkSession)
    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInPandas(_writer(tokenizer_text(tokenizer_dir), folder, end), "path string, first long, ids long, part long")
    # A document id never spans two partitions, so its first id and part order the files.
    order = Window.orderBy(F.asc_nulls_first("least"), "partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    listed = stored(written.withColumn("partition", F.spark_partition_id()), "token-files")
    least = F.min(F.struct("part", "first")).over(Window.partitionBy("partition"))["first"]
    return listed.withColumn("least", least).select("path", "ids", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))


def read_token_files(listed: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return files.one_by_one(listed.select("path", "before")).mapInPandas(_reader, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_folder(docs: DataFrame) -> str:
    """A new folder for token files in the session's shared storage."""
    return new_run_dir(docs.sparkSession, "token-files")
