"""Texts that are nearly JSON, nearly numbers or nearly dates are not accepted."""

import pytest
from pyspark.sql import functions as F

from txrisk.functions.features import parse_dob, parse_time
from txrisk.functions.json import Fields, parse_fields


def parsed(spark, texts):
    df = parse_fields(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), ["a"])
    f = Fields(["a"])
    return {r.t: r for r in df.select("t", f.is_object().alias("ok"), f.lax_double("a").alias("x"),
                                      f.lax_long("a").alias("n")).collect()}


def test_only_whole_objects_pass(spark):
    good = ['{"a": 1}', ' {"a": 1} ', '{"a": NaN}', '{"a": 1, "a": 2}', "{}"]
    bad = ['{"a": 1} xyz', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', "{'a': 1}", '{"a": 1', "[1]", "7", "",
           '{"a": NaN} xyz', "{'a': NaN}"]
    # texts that close an array around them
    for one in ('{"a": 1}', '{"a": 1, "a": 2}', '{"a": NaN}'):
        bad += [one + tail for tail in ("]", "] xyz", ",0],[1", ',0]', ',"x"', '],"x"]')]
    found = parsed(spark, good + bad)
    assert {t for t, r in found.items() if r.ok} == set(good)


def test_only_number_texts_are_numbers(spark):
    texts = {"12.5": 12.5, "-3e2": -300.0, "12d": None, "12f": None, "0x1p3": None, "": None}
    found = parsed(spark, [f'{{"a": "{t}"}}' for t in texts])
    assert {t: found[f'{{"a": "{t}"}}'].x for t in texts} == texts
    assert parsed(spark, ['{"a": "12\\n"}'])['{"a": "12\\n"}'].n is None


@pytest.mark.parametrize("parse,text", [(parse_time, "2024-02-03 04:05:06"), (parse_dob, "1990-01-02")])
def test_times_do_not_end_in_a_newline(spark, parse, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "t string").select(parse(F.col("t")).alias("v")).collect()
    assert rows[0].v is not None and rows[1].v is None
