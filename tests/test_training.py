import datetime as dt
import random

import numpy as np
import pytest

from txrisk import config
from txrisk.operators import training as tr
from txrisk.sources import models as store

FEATURE_SCHEMA = ("trans_num string, amt double, category string, gender string, city_pop bigint, "
                  "transaction_hour int, day_of_week int, customer_age double, merchant_distance_km double, "
                  "is_fraud int")


def synthetic(spark, n=400, seed=5):
    """Made-up feature rows: fraud likelier for large amounts at night."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        amt = rng.expovariate(1 / 80)
        hour = rng.randint(0, 23)
        night = hour >= 22 or hour < 4
        p = 1 / (1 + np.exp(-(amt / 60 - 3 + (2 if night else 0))))
        rows.append((f"t{i}", amt, rng.choice(["grocery_pos", "shopping_net", "travel"]), rng.choice("FM"),
                     rng.randint(100, 90000), hour, rng.randint(0, 6), rng.uniform(18, 90), rng.uniform(1, 150),
                     int(rng.random() < p)))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_standardize_uses_population_deviation(spark):
    rows = [(f"t{i}", float(v), "a", "F", 5, 1, 1, 30.0, 10.0, i % 2) for i, v in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    prep = tr.learn_preprocessing(df)
    assert prep.means[0] == 2.0 and prep.stds[0] == pytest.approx(np.std([1, 2, 3]))
    assert prep.scales[1] == 1.0  # constant city_pop is divided by 1
    x = [r["features"][0] for r in tr.design_matrix(df, prep, tr.LINEAR, keep=["trans_num"]).orderBy("trans_num")
         .collect()]
    assert x == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_one_hot_sorted_slots_and_unseen_values(spark):
    fit = spark.createDataFrame([("t0", 1.0, "b", "M", 5, 1, 1, 30.0, 10.0, 0), ("t1", 1.0, "a", "F", 5, 1, 1, 30.0, 10.0, 1),
                                 ("t2", 1.0, "b", "M", 5, 1, 1, 30.0, 10.0, 0)], FEATURE_SCHEMA)
    prep = tr.learn_preprocessing(fit)
    assert prep.vocab == {"category": ("a", "b"), "gender": ("F", "M")}
    apply = spark.createDataFrame([("u0", 1.0, "a", "F", 5, 1, 1, 30.0, 10.0, 0), ("u1", 1.0, "b", "M", 5, 1, 1, 30.0, 10.0, 0),
                                   ("u2", 1.0, "z", "X", 5, 1, 1, 30.0, 10.0, 0)], FEATURE_SCHEMA)
    got = {r["trans_num"]: r["features"][6:] for r in tr.design_matrix(apply, prep, tr.TREE, ["trans_num"]).collect()}
    assert got == {"u0": [1.0, 0.0, 1.0, 0.0], "u1": [0.0, 1.0, 0.0, 1.0], "u2": [0.0, 0.0, 0.0, 0.0]}


def test_vocabulary_keeps_exact_strings(spark):
    rows = [(f"t{i}", 1.0, c, "F", 5, 1, 1, 30.0, 10.0, 0) for i, c in enumerate(["é", "e", "E", "e ", "e"])]
    vocab = tr.vocabulary(spark.createDataFrame(rows, FEATURE_SCHEMA)).collect()
    assert sorted((r["value"], r["slot"]) for r in vocab if r["feature"] == "category") == [
        ("E", 0), ("e", 1), ("e ", 2), ("é", 3)]


def newton(x, y, c=1.0):
    n = len(y)
    s = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    ys = np.where(y == 1, 1.0, -1.0)
    xb = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(xb.shape[1])
    pen = np.r_[0.0, np.ones(x.shape[1]) / c]
    for _ in range(200):
        z = xb @ w
        grad = -(xb.T @ (s * ys / (1 + np.exp(ys * z)))) + pen * w
        sig = 1 / (1 + np.exp(-z))
        hess = xb.T @ (xb * (s * sig * (1 - sig))[:, None]) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_matches_newton_optimum(spark):
    df = synthetic(spark)
    prep = tr.learn_preprocessing(df)
    model = tr.fit_logistic(df, prep)
    rows = tr.design_matrix(df, prep, tr.LINEAR, keep=["is_fraud"]).collect()
    w = newton(np.array([r["features"] for r in rows]), np.array([r["is_fraud"] for r in rows]))
    got = [c for _, c in tr.logistic_terms(model, prep)]
    for a, b in zip(got, w):
        assert abs(a - b) <= max(1e-6, 1e-4 * abs(b))
    scores = [r["fraud_score"] for r in tr.score(model, df).collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)


def test_single_class_fails_clearly(spark):
    df = synthetic(spark).filter("is_fraud = 0")
    with pytest.raises(ValueError, match="single class"):
        tr.fit_logistic(df)
    with pytest.raises(ValueError, match="single class"):
        tr.fit_boosted_trees(df, trees=2)


def test_boosted_trees_rank_and_round_trip(spark, tmp_path):
    df = synthetic(spark, n=600)
    model = tr.fit_boosted_trees(df, trees=8, depth=3)
    scored = tr.score(model, df).select("trans_num", "fraud_score", "is_fraud").collect()
    pos = [r["fraud_score"] for r in scored if r["is_fraud"] == 1]
    neg = [r["fraud_score"] for r in scored if r["is_fraud"] == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc > 0.8
    path = str(tmp_path / "model")
    store.save_model(spark, model, path, config.BOOSTED_MODEL_NAME, "champion", "boosted_trees", 0.9,
                     input_example=df.limit(5))
    loaded, entry = store.load_model(spark, path)
    assert entry["decision_threshold"] == 0.9 and entry["model_alias"] == "champion"
    again = {r["trans_num"]: r["fraud_score"] for r in tr.score(loaded, df).collect()}
    assert all(again[r["trans_num"]] == pytest.approx(r["fraud_score"], abs=1e-12) for r in scored)
    assert spark.read.json(f"{path}/input_example").count() == 5


def test_fits_are_memoized_by_table_files(spark, tmp_path):
    import os

    from txrisk.plans import model_jobs

    data = str(tmp_path / "data")
    rows = [(f"t{i}", dt.datetime(2020, 1, 1 + i % 20, i % 24), "grocery_pos" if i % 3 else "travel", 10.0 + 7 * i,
             "FM"[i % 2], 100 + i, 40.0, -90.0, dt.date(1970, 1, 1), 40.1, -90.2, int(i % 7 == 0)) for i in range(60)]
    schema = ("trans_num string, trans_date_trans_time timestamp_ntz, category string, amt double, gender string, "
              "city_pop bigint, lat double, long double, dob date, merch_lat double, merch_long double, is_fraud int")
    spark.createDataFrame(rows, schema).write.parquet(f"{data}/train_transactions.parquet")
    train = model_jobs.feature_rows(spark, data, "train_transactions")
    first = model_jobs.fitted_model(spark, data, model_jobs.LOGISTIC, train, "all")
    from txrisk.session import store_dir

    store = store_dir(spark, "fits/logistic")
    keys = set(os.listdir(store))
    again = model_jobs.fitted_model(spark, data, model_jobs.LOGISTIC, train, "all")
    assert set(os.listdir(store)) == keys
    assert again.stages[-1].coefficients == first.stages[-1].coefficients
    spark.createDataFrame(rows[:50], schema).write.mode("overwrite").parquet(f"{data}/train_transactions.parquet")
    model_jobs.fitted_model(spark, data, model_jobs.LOGISTIC, model_jobs.feature_rows(spark, data, "train_transactions"),
                            "all")
    assert len(set(os.listdir(store)) - keys) == 1


def test_fits_read_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(1000).repartition(8 * cores)
    assert tr.few_partitions(many, 1000).rdd.getNumPartitions() == cores
    # large partitions are not put together
    assert tr.few_partitions(many, 3 * cores * tr.ROWS_A_TASK).rdd.getNumPartitions() == 3 * cores
    assert tr.few_partitions(many, 1000).count() == 1000


def test_a_logistic_fit_needs_few_passes(spark, monkeypatch):
    passes, sums = [], tr.logistic_sums
    monkeypatch.setattr(tr, "logistic_sums", lambda blocks, w: passes.append(1) or sums(blocks, w))
    model = tr.fit_logistic(synthetic(spark))
    assert 3 <= len(passes) <= 15
    assert model.stages[-1].numFeatures == 6 + 3 + 2


def test_a_logistic_fit_over_many_rows_begins_at_a_good_start(spark, monkeypatch):
    passes, sums, packed, blocks = [], tr.logistic_sums, tr.packed, []
    monkeypatch.setattr(tr, "packed", lambda design: blocks.append(packed(design.repartition(20))) or blocks[-1])
    monkeypatch.setattr(tr, "logistic_sums", lambda rows, w: passes.append(rows is blocks[-1]) or sums(rows, w))
    df = synthetic(spark, 4000).persist()
    whole = tr.fit_logistic(df).stages[-1]
    from_zero = sum(passes)
    passes.clear()
    monkeypatch.setattr(tr, "START_ROWS", 1000)
    begun = tr.fit_logistic(df).stages[-1]
    assert False in passes and sum(passes) < from_zero
    assert begun.coefficients.toArray() == pytest.approx(whole.coefficients.toArray(), rel=1e-5, abs=1e-7)
    assert begun.intercept == pytest.approx(whole.intercept, rel=1e-5)
    # one-hot columns are not stored as numbers
    stored = blocks[-1].selectExpr("sum(length(numbers) + length(flags))").first()[0]
    assert stored < 4000 * 8 * (1 + whole.numFeatures) / 1.5
    df.unpersist()


def test_every_pass_of_a_logistic_fit_reads_kept_rows(spark, monkeypatch):
    kept, sums = [], tr.logistic_sums
    monkeypatch.setattr(tr, "START_ROWS", 1000)
    monkeypatch.setattr(tr, "logistic_sums", lambda blocks, w: kept.append(blocks.is_cached) or sums(blocks, w))
    tr.fit_logistic(synthetic(spark, 3000).repartition(8))
    assert kept and all(kept)
