"""Web archives packaged as ZIP files.

A package holds two stored (uncompressed) members: ``archive/pages.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.cdxj``,
one JSON line per record with its offset and length.  A reader finds both
through the ZIP's central directory and fetches records by byte range; nothing
is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import files
from ledgerline.llm.components import stored
from ledgerline.session import new_run_dir, ship_package

LEAST_SHARED_BYTES = 100
PACKAGE_BYTES = 32 << 20
RANGE_BYTES = 4 << 20
RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"


def members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member of a ZIP file, from its (ZIP64) central directory."""

    def at(offset: int, size: int) -> bytes:
        file.seek(offset)
        return file.read(size)

    end = file.seek(0, 2)
    tail = at(max(0, end - 65_557), 65_557)
    mark = tail.rfind(b"PK\x05\x06")
    if mark < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, mark + 10)
    locator = tail[max(0, mark - 20) : mark]
    if locator[:4] == b"PK\x06\x07" and (count == 0xFFFF or 0xFFFFFFFF in (size, start)):
        count, size, start = struct.unpack_from("<QQQ", at(struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, found, p = at(start, size), {}, 0
    for _ in range(count):
        method, packed, full, n, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, p)
        header = struct.unpack_from("<I", directory, p + 42)[0]
        name = directory[p + 46 : p + 46 + n].decode()
        q, stop = p + 46 + n, p + 46 + n + extra
        while q < stop:
            kind, length = struct.unpack_from("<HH", directory, q)
            if kind == 1:  # 64-bit values, only of the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, q + 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            q += 4 + length
        if method == 0:
            n, extra = struct.unpack("<HH", at(header + 26, 4))
            found[name] = header + 30 + n + extra, full
        p = stop + comment
    return found


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI: " + " ".join((url or "").split()),
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's page, payload facts and payload (None for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    page = lambda name: int(v) if (v := fields.get(name, "")[10:-1]) else None
    length = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def package(records: bytes, index: list[dict]) -> bytes:
    """A ZIP file that stores the records and their index."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(zipfile.ZipInfo(RECORDS), records)
        archive.writestr(zipfile.ZipInfo(INDEX), "".join(json.dumps(x) + "\n" for x in index))
    return out.getvalue()


def read_package(file) -> Iterator[dict]:
    """All records of a package, fetched by ranges of neighbouring records."""
    found = members(file)
    (records, _), (at, size) = found[RECORDS], found[INDEX]
    file.seek(at)
    index = [json.loads(line) for line in file.read(size).splitlines()]
    i = 0
    while i < len(index):
        j, first = i + 1, index[i]["offset"]
        while j < len(index) and index[j]["offset"] + index[j]["length"] - first <= RANGE_BYTES:
            j += 1
        file.seek(records + first)
        data = file.read(index[j - 1]["offset"] + index[j - 1]["length"] - first)
        for x in index[i:j]:
            yield parse_record(gzip.decompress(data[x["offset"] - first : x["offset"] - first + x["length"]]))
        i = j


def _writer(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data, index = bytearray(), []
        for batch in batches:
            for page, url, html, digest, first, revisit in batch.itertuples(index=False):
                whole = lambda v: None if pd.isna(v) else int(v)
                packed = gzip.compress(record(whole(page), url, (html or "").encode(), digest, whole(first), revisit), 6, mtime=0)
                index.append({"url": url, "offset": len(data), "length": len(packed)})
                data += packed
                if len(data) >= PACKAGE_BYTES:
                    yield pd.DataFrame({"path": [files.write_new(folder, ".wacz", package(bytes(data), index))], "records": [len(index)]})
                    data, index = bytearray(), []
        if index:
            yield pd.DataFrame({"path": [files.write_new(folder, ".wacz", package(bytes(data), index))], "records": [len(index)]})

    return run


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            with files.open_for_ranges(path) as file:
                rows, held = [], 0
                for x in read_package(file):
                    rows.append(x)
                    held += x["payload_bytes"]
                    if held >= RANGE_BYTES:
                        yield _frame(rows)
                        rows, held = [], 0
                if rows:
                    yield _frame(rows)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to packages; returns their ``path`` and number of ``records``.

    The payload is the HTML in UTF-8, empty for null.  Of pages with equal
    payloads of at least 100 bytes the one with the smallest ``page_id`` is a
    response and the others revisit it; smaller payloads are all responses.
    Rows that repeat the smallest ``page_id`` are responses too.  ``folder``
    defaults to a new one in the session's shared storage.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("n"))
    firsts = pages.where(F.col("n") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1 and first is not null").drop("copies")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    rows = pages.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first", revisit.alias("revisit"))
    return stored(rows.mapInPandas(_writer(folder or new_run_dir(pages.sparkSession, "archives")), "path string, records long"), "archives")


def read_archives(listed: DataFrame) -> DataFrame:
    """The records of the packages at ``path``: page, URL, payload facts, record type, reference and payload."""
    ship_package(listed.sparkSession)
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.one_by_one(listed.select("path")).mapInPandas(_reader, schema)
