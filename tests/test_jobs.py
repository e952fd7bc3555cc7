"""Laws of whole jobs on the stored tables."""

import json

import pytest


from txrisk.operators import training as tr
from txrisk.operators import validation as va
from txrisk.plans import monitoring_jobs, scoring_jobs, transaction_jobs


def test_prediction_volume_laws(spark, sf0001):
    vol = monitoring_jobs.prediction_volume(spark, sf0001).collect()
    total = spark.read.parquet(f"{sf0001}/prediction_log.parquet").count()
    for label in ("fraud", "legitimate"):
        series = [r["cumulative_predictions"] for r in sorted((r for r in vol if r["prediction_label"] == label),
                                                              key=lambda r: r["window_start"])]
        assert series == sorted(series)
    last = max(r["window_start"] for r in vol)
    assert sum(r["cumulative_predictions"] for r in vol if r["window_start"] == last) == total
    starts = sorted({r["window_start"] for r in vol})
    assert all((b - a).total_seconds() == 5 for a, b in zip(starts, starts[1:]))


def test_published_sample_round_trips(spark, sf0001):
    with pytest.raises(ValueError, match="not enough rows"):
        scoring_jobs.publish_balanced_sample(spark, sf0001, count=8, seed=3)
    msgs = scoring_jobs.publish_balanced_sample(spark, sf0001, count=4, seed=3).collect()
    assert len({m["key"] for m in msgs}) == 4
    holdout = {r["event_id"]: r.asDict() for r in transaction_jobs.transactions_to_events(spark, sf0001).collect()}
    labels = []
    for m in msgs:
        value = json.loads(m["value"])
        assert value["event_id"] == m["key"]
        assert value == holdout[m["key"]]
        labels.append(value["actual_is_fraud"])
    assert sorted(labels) == [0, 0, 1, 1]
    again = scoring_jobs.publish_balanced_sample(spark, sf0001, count=4, seed=3).collect()
    assert sorted(m["key"] for m in again) == sorted(m["key"] for m in msgs)


def test_request_scoring_decides_valid_requests_only(spark, sf0001):
    train = spark.createDataFrame(
        [(f"t{i}", float(10 + 40 * i), "shopping_net", "FM"[i % 2], 1000 * i, i % 24, i % 7, 20.0 + i, 5.0 * i,
          int(i > 10)) for i in range(20)],
        "trans_num string, amt double, category string, gender string, city_pop bigint, transaction_hour int, "
        "day_of_week int, customer_age double, merchant_distance_km double, is_fraud int")
    model = tr.fit_logistic(train)
    entry = {"model_name": "card-fraud-boosted", "alias": "champion", "decision_threshold": 0.5}
    validated = va.validate_requests(spark.read.parquet(f"{sf0001}/scoring_requests.parquet"))
    out = scoring_jobs.score_valid_requests(validated, model, entry).collect()
    assert len(out) == validated.count() == len({r["request_id"] for r in out})
    for r in out:
        if r["errors"]:
            assert r["fraud_score"] is None and r["is_fraud"] is None and r["model_name"] is None
        else:
            assert 0.0 <= r["fraud_score"] <= 1.0
            assert r["is_fraud"] == (r["fraud_score"] >= 0.5) and r["model_alias"] == "champion"
