"""String and array expressions: literal split, 1-based access, masking."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits,
# with surrounding white space allowed.  Thousands separators, exponents,
# "NaN" and "1d" are not plain decimals, although Spark's cast accepts some.
PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def split_literal(col: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing fields.

    Spark's ``split`` takes a regular expression, so the delimiter is
    escaped; a NULL input gives NULL and an empty string gives ``[""]``.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, re.escape(delimiter), -1)


def field_at(array: Column | str, position: int) -> Column:
    """Element at a 1-based position, NULL when the array is shorter."""
    if position < 1:
        raise ValueError("positions are 1-based")
    arr = F.col(array) if isinstance(array, str) else array
    return F.try_element_at(arr, F.lit(position))


def parse_plain_decimal(col: Column | str) -> Column:
    """Parse text as a double only when it is a plain decimal number."""
    text = F.col(col) if isinstance(col, str) else col
    number = F.regexp_extract(text, PLAIN_DECIMAL, 1)
    return F.when(text.rlike(PLAIN_DECIMAL), number.cast("double"))


def mask_keep_left(
    col: Column | str,
    keep: int,
    upper: str = "X",
    lower: str = "x",
    digit: str = "n",
    other: str = "-",
) -> Column:
    """Keep the first ``keep`` characters and mask the rest by class.

    Upper-case ASCII letters become ``upper``, lower-case ASCII letters
    ``lower``, digits ``digit`` and anything else ``other``.  The classes are
    ASCII on purpose: accented letters count as "other".
    """
    text = F.col(col) if isinstance(col, str) else col
    tail = F.substring(text, keep + 1, 1 << 30)
    # Classes are marked with private-use characters first, so that no mask is masked again.
    for pattern, mark in (("[^a-zA-Z0-9]", "\ue003"), ("[a-z]", "\ue000"), ("[A-Z]", "\ue001"), ("[0-9]", "\ue002")):
        tail = F.regexp_replace(tail, pattern, mark)
    tail = F.translate(tail, "\ue000\ue001\ue002\ue003", lower + upper + digit + other)
    return F.concat(F.substring(text, 1, keep), tail)
