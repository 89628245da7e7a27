"""Time expressions: formatting at fixed offsets, local days, parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.json import is_json_number, json_field, json_field_type

MILLIS_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss[.SSS]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_timestamp(ts: Column | str, pattern: str = MILLIS_TEXT) -> Column:
    """Format an instant in the session zone (UTC for every job here)."""
    return F.date_format(_col(ts), pattern)


def format_in_zone(ts: Column | str, pattern: str, zone: str) -> Column:
    """Format an instant as wall-clock text at a zone such as '+07:00'."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), pattern)


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant at a zone."""
    return F.to_date(F.from_utc_timestamp(_col(ts), zone))


def to_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def from_micros(us: Column | str) -> Column:
    return F.timestamp_micros(_col(us))


#: Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def parse_update_ts(obj: Column, name: str = "UPDATE_TS") -> Column:
    """Read an instant written as ISO text in UTC or as epoch milliseconds; NULL outside the years 1 to 9999."""
    kind = json_field_type(obj, name)
    text = json_field(obj, name)
    as_text = F.try_to_timestamp(text, F.lit(ISO_MILLIS))
    millis = F.try_variant_get(obj, "$['" + name + "']", "bigint")
    as_millis = F.timestamp_millis(F.when(millis.between(*_MILLIS), millis))
    return F.when(kind == "STRING", as_text).when(is_json_number(obj, name), as_millis)


def parse_timestamp(text: Column | str) -> Column:
    """ISO-like text written into a timestamp column; NULL when unreadable."""
    return F.try_to_timestamp(_col(text))
