import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from records import FEATURES, PURCHASE

from txrisk.functions import features as fx
from txrisk.operators.features import build_features
from txrisk.sources.tables import read_transactions

SCHEMA = ("trans_date_trans_time timestamp_ntz, category string, amt double, gender string, city_pop bigint, "
          "lat double, long double, dob date, merch_lat double, merch_long double")
TYPED = {**PURCHASE, "trans_date_trans_time": dt.datetime(2020, 1, 1, 12), "dob": dt.date(1980, 1, 1)}


def test_features_worked_out_by_hand(spark):
    df = spark.createDataFrame([tuple(TYPED.values())], SCHEMA).withColumn("trans_num", F.lit("n1"))
    assert build_features(df, keep_before=["trans_num"]).first().asDict() == pytest.approx({"trans_num": "n1", **FEATURES})


def test_weekday_monday_zero_to_sunday_six(spark):
    days = [dt.datetime(2024, 1, d, 12, 0) for d in range(1, 8)]  # 2024-01-01 is a Monday
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = [r[0] for r in df.select(fx.day_of_week(F.col("ts"))).collect()]
    assert got == [0, 1, 2, 3, 4, 5, 6]


def test_age_is_whole_days_and_may_be_negative(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 59), dt.date(2020, 1, 2))], "ts timestamp_ntz, dob date")
    assert df.select(fx.customer_age(F.col("ts"), F.col("dob"))).collect()[0][0] == pytest.approx(-1 / 365.25)


def test_haversine_edge_cases(spark):
    rows = [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0), (45.0, 7.0, 46.0, 8.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(fx.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None
    back = df.select(fx.haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).collect()[3][0]
    assert got[3] == pytest.approx(back, rel=1e-12)


def test_time_text(spark):
    noon = dt.datetime(2021, 3, 4, 12)
    good = {"2021-03-04 12:00:00": noon, "2021-03-04T12:00:00": noon, "2021-03-04T12:00:00Z": noon,
            "2021-03-04T12:00:00.5": noon.replace(microsecond=500000), "2021-03-04T17:30:00+05:30": noon}
    bad = ["", "2021-03-04", "12:00:00", "2021-02-29 12:00:00", "4 March 2021 12:00", "2021-03-04 12:00:00 or so"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", fx.parse_time(F.col("t")).alias("ts")).collect()}
    assert got == {**good, **dict.fromkeys(bad)}


def test_birth_date_text(spark):
    good, bad = {"2000-02-29": dt.date(2000, 2, 29)}, ["", "2001-02-29", "2000-2-29", "29.02.2000", "2000-02-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", fx.parse_dob(F.col("t")).alias("d")).collect()}
    assert got == {**good, **dict.fromkeys(bad)}


def test_null_inputs_give_null_features(spark):
    df = spark.createDataFrame([(None,) * len(TYPED)], SCHEMA)
    assert set(build_features(df).first().asDict().values()) == {None}


def test_csv_export_is_read_by_column_name(spark, tmp_path):
    # an invented export with a column of personal data, its columns in reverse order
    row = {**PURCHASE, "is_fraud": 1, "trans_num": "n1", "last": "Nobody"}
    lines = [row, {**row, "trans_num": "n2", "amt": "none", "merch_lat": ""}]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([",".join(reversed(row)), *(",".join(str(v) for v in reversed(r.values())) for r in lines)]))
    one, two = read_transactions(spark, str(path), fmt="csv").orderBy("trans_num").collect()
    assert one.asDict() == {**TYPED, "is_fraud": 1, "trans_num": "n1"}
    assert two["amt"] is None and two["merch_lat"] is None and two["merch_long"] == 11.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)),
                min_size=1, max_size=30))
def test_distance_is_symmetric_and_bounded(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    out = df.select(fx.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
                    fx.haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
                    fx.haversine_km(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("aa")).collect()
    for r in out:
        assert r["ab"] == pytest.approx(r["ba"], rel=1e-9, abs=1e-9)
        assert 0.0 <= r["ab"] <= 20015.087 and r["aa"] == 0.0


def test_iso_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-11-02T08:13:58.802792+00:00",)], "t string")
    expr = fx.iso_utc_text(fx.iso_instant(F.col("t")))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = df.select(expr).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == "2026-11-02T08:13:58.802792+00:00"
    assert df.select(expr).collect()[0][0] == "2026-11-02T08:13:58.802792+00:00"
