import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from records import FEATURES, features, messages
from txrisk.operators import validation as va


def test_each_missing_feature_is_named(spark):
    rows = [(features("n", without=[f]), 0, i, 0) for i, f in enumerate(FEATURES)]
    rows += [(features("n", **{f: None}), 1, i, 0) for i, f in enumerate(FEATURES)]
    got = va.require_features(va.decode_feature_messages(messages(spark, rows))).collect()
    assert {(r["partition"], r["offset"]): r["missing_features"] for r in got} == {
        (p, i): [f] for p in (0, 1) for i, f in enumerate(FEATURES)}
    assert not any(r["complete"] for r in got)


def test_feature_messages_are_accepted_or_rejected_with_a_reason(spark):
    values = [features("n1"), features("n2", amt=float("nan"), category=1), features(None), "[", features("n1")]
    decoded = va.decode_feature_messages(messages(spark, [(v, 0, i, 0) for i, v in enumerate(values)]))
    accepted, rejected = va.split_feature_errors(decoded)
    assert sorted(r["offset"] for r in accepted.collect()) == [0, 4]
    assert {r["offset"]: (r["reason"], r["missing_features"]) for r in rejected.collect()} == {
        1: ("missing_features", ["amt", "category"]), 2: ("missing_event_id", []), 3: ("invalid_json", [])}
    counts = {(r["reason"], r["detail"]): r["messages"] for r in va.feature_errors_by_reason(rejected).collect()}
    assert counts == {("missing_features", None): 1, ("missing_features", "amt"): 1, ("missing_features", "category"): 1,
                      ("missing_event_id", None): 1, ("invalid_json", None): 1}


def test_absent_feature_columns_are_named(spark):
    full = spark.createDataFrame([tuple(FEATURES.values())], list(FEATURES))
    assert va.require_feature_columns(full) is full
    for name in FEATURES:
        with pytest.raises(ValueError, match=name):
            va.require_feature_columns(full.drop(name))
