"""Column expressions used by the decoders and jobs."""

from ledgerline.functions.json import (
    json_field,
    json_field_type,
    json_number,
    json_object,
    json_string,
    object_value,
    parse,
    string_value,
)
from ledgerline.functions.text import field_at, mask_keep_left, parse_plain_decimal, split_literal
from ledgerline.functions.time import (
    format_in_zone,
    format_timestamp,
    local_date,
    parse_timestamp,
    parse_update_ts,
    to_micros,
    from_micros,
)

__all__ = [
    "field_at",
    "format_in_zone",
    "format_timestamp",
    "from_micros",
    "json_field",
    "json_field_type",
    "json_number",
    "json_object",
    "json_string",
    "local_date",
    "mask_keep_left",
    "object_value",
    "parse",
    "parse_timestamp",
    "parse_plain_decimal",
    "parse_update_ts",
    "split_literal",
    "string_value",
    "to_micros",
]
