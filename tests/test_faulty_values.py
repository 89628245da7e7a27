"""Values that once stopped a job or were read as something else; all are made up for the test."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json import json_object, json_string
from ledgerline.functions.text import mask_keep_left
from ledgerline.functions.time import parse_update_ts


@pytest.mark.parametrize("text", ['{"A":1} junk', '{"A":1}{"A":2}', '{"A":1}] junk', '{"A":1},{"A":2}', ""])
def test_text_after_an_object_is_not_json(spark, text):
    assert spark.range(1).select(json_object(F.lit(text)).isNull()).first()[0]


def test_text_after_a_string_is_not_json(spark):
    row = spark.range(1).select(json_string(F.lit('"ACC1"xyz')), json_string(F.lit(' "ACC1" '))).first()
    assert tuple(row) == (None, "ACC1")


def test_update_time_outside_the_calendar_is_null(spark):
    read = lambda millis: parse_update_ts(json_object(F.lit(f'{{"UPDATE_TS":{millis}}}'))).cast("string")
    row = spark.range(1).select(read(99999999999999999), read(0)).first()
    assert tuple(row) == (None, "1970-01-01 00:00:00")


def test_masks_are_not_masked_again(spark):
    assert spark.range(1).select(mask_keep_left(F.lit("abC1-"), 0, "U", "L", "a", "b")).first()[0] == "LLUab"


def test_text_after_json_is_reported_whatever_it_says(spark):
    from ledgerline.functions.json import parse

    texts = ['{"A":1}', '{"A":{"B":"}"}} ', '"x"', '{"A":1},"end of text"]', '{"A":1} {"B":2}', '"x" "y"', "1,2", '{"A":"}"} x', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse("t").isNotNull().alias("read")).collect()
    assert [r.read for r in rows] == [True, True, True, False, False, False, False, False, False]
