"""Calibration, explanation, ageing and retraining on small tables. All transactions and scorings here are made up."""

import datetime as dt
import json
import random
import threading

import pytest
from pyspark.sql import functions as F
from txrisk.plans import model_jobs

LOG = ("event_id string, fraud_score double, is_fraud boolean, decision_threshold double, model_name string, model_alias string, "
       "actual_is_fraud int, scored_at string")
TRANSACTIONS = ("trans_num string, trans_date_trans_time timestamp_ntz, category string, amt double, gender string, city_pop bigint, "
                "lat double, long double, dob date, merch_lat double, merch_long double, is_fraud int")
FEATURES = ("event_id string, amt double, category string, gender string, city_pop bigint, transaction_hour int, day_of_week int, "
            "customer_age double, merchant_distance_km double")


def transaction(number, when, amount, fraud):
    return (number, when, "gas_transport", amount, "MF"[int(amount) % 2], 800, 0.0, 10.0, dt.date(1980, 1, 1), 0.0, 11.0, fraud)


def scoring(event, score, label, second=0, model="m", threshold=0.5, alias="champion"):
    return (event, score, score >= threshold, threshold, model, alias, label, f"2026-01-01T00:{second // 60:02}:{second % 60:02}+00:00")


def side_by_side(fit):
    """``fit``, which fails unless a second fit begins while the first one runs."""
    both = threading.Barrier(2)

    def run(*args, **more):
        both.wait(60)
        return fit(*args, **more)

    return run


def test_the_model_of_all_rows_is_fitted_while_the_threshold_is_tuned(spark, tmp_path, monkeypatch):
    start = dt.datetime(2020, 1, 1)
    rows = [transaction(f"t{i}", start + dt.timedelta(hours=i), float(10 + 7 * (i * 31 % 100)), int(i * 31 % 100 > 80)) for i in range(100)]
    for table in ("train_transactions", "holdout_transactions"):
        spark.createDataFrame(rows, TRANSACTIONS).write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(model_jobs, "_fit", side_by_side(model_jobs._fit))
    report = model_jobs.tune_and_train_boosted(spark, str(tmp_path), trees=2).first()
    assert report.n_test == 100 and report.tp + report.fn == 19
