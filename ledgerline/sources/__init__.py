"""Readers, decoders and encoders for the three topics."""

from ledgerline.sources.topics import (
    KEYED_SCHEMA,
    RAW_SCHEMA,
    distinct_records,
    read_records,
    record_columns,
    stream_records,
    table_path,
)

__all__ = [
    "KEYED_SCHEMA",
    "RAW_SCHEMA",
    "distinct_records",
    "read_records",
    "record_columns",
    "stream_records",
    "table_path",
]
