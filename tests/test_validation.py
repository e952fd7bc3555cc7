import datetime as dt
import json

import pytest
from records import PURCHASE

from txrisk.operators import validation as va


def check(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id int, body string")
    return [r for _, r in sorted((r["request_id"], r) for r in va.validate_requests(df).collect())]


def body(**changes):
    return json.dumps({**PURCHASE, **changes})


def test_a_valid_request_is_typed(spark):
    row = check(spark, [body()])[0].asDict()
    assert row["errors"] == []
    assert {f: row[f] for f in ("amt", "city_pop", "gender", "dob")} == {
        "amt": 12.5, "city_pop": 800, "gender": "M", "dob": dt.date(1980, 1, 1)}
    assert row["trans_date_trans_time"].hour == 12


def test_each_absent_or_null_field_is_named(spark):
    absent = [json.dumps({k: v for k, v in PURCHASE.items() if k != field}) for field in PURCHASE]
    null = [body(**{field: None}) for field in PURCHASE]
    assert [r["errors"] for r in check(spark, absent + null)] == [[field] for field in PURCHASE] * 2


def test_ranges_include_their_ends(spark):
    inside = [dict(amt=0), dict(lat=90), dict(lat=-90), dict(long=180), dict(merch_lat=-90), dict(merch_long=-180),
              dict(city_pop=0)]
    outside = [dict(amt=-0.01), dict(lat=90.001), dict(lat=-90.001), dict(long=180.001), dict(merch_lat=-90.001),
               dict(merch_long=-180.001), dict(city_pop=-1)]
    got = check(spark, [body(**c) for c in inside + outside])
    assert [r["errors"] for r in got] == [[]] * len(inside) + [list(c) for c in outside]
    assert all(r[name] is None for r in got for name in r["errors"])


def test_wrong_types_and_forms(spark):
    wrong = [dict(category=""), dict(category=8), dict(gender="m"), dict(gender="MF"), dict(city_pop=0.5),
             dict(city_pop="7.0"), dict(amt=False), dict(amt="much"), dict(dob="1980-02-31"), dict(dob="01.01.1980"),
             dict(trans_date_trans_time="noon")]
    assert [r["errors"] for r in check(spark, [body(**c) for c in wrong])] == [list(c) for c in wrong]


def test_all_broken_rules_come_in_field_order(spark):
    assert check(spark, [body(merch_long=999, dob="?", amt=-1)])[0]["errors"] == ["amt", "dob", "merch_long"]


@pytest.mark.parametrize("field,given,value", [("amt", "3.25", 3.25), ("city_pop", 9.0, 9), ("city_pop", "11", 11),
                                               ("merch_lat", "-1.5", -1.5)])
def test_numbers_may_come_as_text(spark, field, given, value):
    row = check(spark, [body(**{field: given}, note="other fields are ignored")])[0]
    assert row["errors"] == [] and row[field] == value


def test_nan_is_no_amount_and_zones_are_applied(spark):
    nan, zoned = check(spark, [body(amt=float("nan")), body(trans_date_trans_time="2020-01-01T01:15:00-05:00")])
    assert nan["errors"] == ["amt"]
    assert zoned["errors"] == [] and zoned["trans_date_trans_time"] == dt.datetime(2020, 1, 1, 6, 15)


def test_a_body_must_be_one_object(spark):
    # these bodies are broken on purpose
    for row in check(spark, [body()[:-9], "[]", "7", "", "null"]):
        assert row["errors"] == ["body"]
        assert all(row[f] is None for f in va.REQUEST_FIELDS)


def test_rejections_by_rule(spark):
    bodies = [body(), body(gender="?"), body(gender="?", lat=-300), "{", body()]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id int, body string")
    out = va.request_rejections_by_rule(va.validate_requests(df)).collect()
    assert {r["rule"]: (r["requests"], r["share"]) for r in out} == {
        "gender": (2, 0.4), "lat": (1, 0.2), "body": (1, 0.2)}
