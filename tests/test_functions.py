"""Column expressions on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.json import json_number, json_object, json_string
from ledgerline.functions.text import field_at, mask_keep_left, parse_plain_decimal, split_literal
from ledgerline.functions.time import format_in_zone, format_timestamp, parse_update_ts


def _one(spark, values, schema, expr):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr).collect()]


def test_split_keeps_empty_fields_and_null(spark):
    got = _one(spark, ["a|b||", "", None, "x.y|z"], "s string", split_literal("s", "|"))
    assert got == [["a", "b", "", ""], [""], None, ["x.y", "z"]]


def test_field_at_is_one_based_and_null_when_absent(spark):
    got = _one(spark, ["a|b", None], "s string", field_at(split_literal("s", "|"), 2))
    assert got == ["b", None]
    got = _one(spark, ["a|b"], "s string", field_at(split_literal("s", "|"), 3))
    assert got == [None]


def test_plain_decimal_parsing(spark):
    values = ["5000.00", " -12.5 ", "+3", "100,012.50", "n/a", "", "1e3", "NaN", "1d", "7.", ".5", "993.530", None]
    got = _one(spark, values, "s string", parse_plain_decimal("s"))
    assert got == [5000.0, -12.5, 3.0, None, None, None, None, None, None, None, None, 993.53, None]


def test_mask_keeps_four_and_masks_by_class(spark):
    values = ["ACC999", "AC", "ACC0000000007", "acc0000000007 ", "ACC1é-x", None, ""]
    got = _one(spark, values, "s string", mask_keep_left("s", 4))
    assert got == ["ACC9nn", "AC", "ACC0nnnnnnnnn", "acc0nnnnnnnnn-", "ACC1--x", None, ""]


def test_json_scalar_and_object_reads(spark):
    keys = ['"ACC1"', "ACC1", "123", None, '{"a":1}']
    assert _one(spark, keys, "s string", json_string("s")) == ["ACC1", None, None, None, None]
    values = ['{"B": 12.5}', '{"B": "12.5"}', '{"B": null}', "[1]", '{"B": 1', None]
    obj = json_object("s")
    got = _one(spark, values, "s string", F.struct(obj.isNotNull(), json_number(obj, "B")))
    assert [tuple(g) for g in got] == [(True, 12.5), (True, None), (True, None), (False, None), (False, None), (False, None)]


def test_update_ts_reads_iso_text_or_epoch_millis(spark):
    values = ['{"U": "2024-03-04T00:14:02.115"}', '{"U": 1709511156602}', '{"U": "yesterday"}', '{"U": null}', "{}"]
    got = _one(spark, values, "s string", parse_update_ts(json_object("s"), "U"))
    assert got == [
        dt.datetime(2024, 3, 4, 0, 14, 2, 115000),
        dt.datetime(2024, 3, 4, 0, 12, 36, 602000),
        None,
        None,
        None,
    ]


def test_formatting_in_utc_and_at_utc_plus_7(spark):
    t = dt.datetime(2024, 2, 9, 10, 8, 30, 5000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "t timestamp")
    row = df.select(format_timestamp("t"), format_in_zone("t", "HH:mm:ss", "+07:00")).first()
    assert tuple(row) == ("2024-02-09 10:08:30.005", "17:08:30")


def test_parse_timestamp_reads_iso_text(spark):
    from ledgerline.functions.time import parse_timestamp

    got = _one(spark, ["2024-02-09T10:00:00.000", "2024-02-09 10:00:05", "later"], "s string", parse_timestamp("s"))
    assert got == [dt.datetime(2024, 2, 9, 10, 0), dt.datetime(2024, 2, 9, 10, 0, 5), None]
