"""Typed reads of JSON text through Spark's variant type.

``from_json`` turns numbers and strings into the same text, so it cannot
tell a JSON string key from a bare number, or a numeric balance from a
quoted one.  Parsing into a variant keeps the JSON type of every value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One object without inner braces or one string without escapes, and nothing after it.
_PLAIN = r'^[ \t\n\r]*(\{[^{}]*+\}|"[^"\\]*+")[ \t\n\r]*$'
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text as a variant; NULL when the text is not exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows.  Most
    texts end with their only closing brace or quote, so nothing can follow.
    Any other text is read as the first element of an array whose second one
    is the text's own hash, which no text can contain.

    Parse once into a column and derive fields from it: every call of this
    function in an expression parses the text again.
    """
    text = _col(text)
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    whole = F.filter(F.array(pair), lambda p: F.try_variant_get(p, "$[1]", "string") == mark)
    return F.when(text.rlike(_PLAIN), F.try_parse_json(text)).otherwise(F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant"))


# Valid JSON whose first non-blank character is '"' is a string, and '{' an object.
_STRING_START = r'^[ \t\n\r]*"'
_OBJECT_START = r"^[ \t\n\r]*\{"


def string_value(v: Column, text: Column | str) -> Column:
    """The value of a parsed JSON document that is a single string, else NULL.

    ``v`` is ``parse(text)``; the JSON type is read from the first character
    of the text, which is cheaper than asking the variant for its schema.
    """
    return F.when(v.isNotNull() & _col(text).rlike(_STRING_START), F.try_variant_get(v, "$", "string"))


def object_value(v: Column, text: Column | str) -> Column:
    """A parsed JSON document (``v`` is ``parse(text)``) when it is an object, else NULL."""
    return F.when(v.isNotNull() & _col(text).rlike(_OBJECT_START), v)


def json_string(text: Column | str) -> Column:
    """The value of a JSON text that is a single string, else NULL."""
    return string_value(parse(text), text)


def json_object(text: Column | str) -> Column:
    """The text parsed as a variant when it is a JSON object, else NULL."""
    return object_value(parse(text), text)


def json_field_type(obj: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'VOID' for null, NULL if missing."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(name), "variant"))


def json_field(obj: Column, name: str) -> Column:
    """A field's value as text (a JSON null or a missing field gives NULL)."""
    return F.try_variant_get(obj, _path(name), "string")


def json_number(obj: Column, name: str) -> Column:
    """A field's value as a double when it is a JSON number, else NULL."""
    return F.when(
        json_field_type(obj, name).rlike(_NUMERIC),
        F.try_variant_get(obj, _path(name), "double"),
    )


def is_json_number(obj: Column, name: str) -> Column:
    return json_field_type(obj, name).rlike(_NUMERIC)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"
