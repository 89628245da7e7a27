"""Text functions on generated strings, against plain-Python versions.

The strings are made up for the tests: mixtures of letters, digits, signs,
points, commas, pipes, blanks and non-ASCII characters.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.text import mask_keep_left, parse_plain_decimal, split_literal

ALPHABET = st.sampled_from(list("aZz09+-. ,|\t\né日AC") + [" "])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in sorted(df.select("i", expr).collect())]


def python_mask(s: str, keep: int = 4) -> str:
    def cls(c):
        if "A" <= c <= "Z":
            return "X"
        if "a" <= c <= "z":
            return "x"
        if "0" <= c <= "9":
            return "n"
        return "-"

    return s[:keep] + "".join(cls(c) for c in s[keep:])


def python_decimal(s: str):
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+(?:\.[0-9]+)?)[ \t\n\x0b\f\r]*", s)
    return float(m.group(1)) if m else None


@SETTINGS
@given(TEXTS)
def test_mask_matches_python(spark, values):
    assert _column(spark, values, mask_keep_left("s", 4)) == [python_mask(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_plain_decimal_matches_python(spark, values):
    assert _column(spark, values, parse_plain_decimal("s")) == [python_decimal(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_split_matches_python(spark, values):
    assert _column(spark, values, split_literal("s", "|")) == [v.split("|") for v in values]
