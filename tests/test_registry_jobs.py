"""Promotion and rescoring over a small registry. All scorings here are made up."""

import datetime as dt

import pytest
from records import features, messages

from txrisk.plans import model_jobs, registry_jobs
from txrisk.sources import models as store

LOG = ("event_id string, fraud_score double, is_fraud boolean, decision_threshold double, model_name string, model_alias string, "
       "actual_is_fraud int, scored_at string, scorer_id string, latency_seconds double")
VERSIONS = "model_uri string, model_name string, version bigint, alias string, kind string, decision_threshold double, registered_at timestamp, params string"
AT = dt.datetime(2026, 1, 1)


def scoring(event, model, score, label, second=0, threshold=0.5):
    return (event, score, score >= threshold, threshold, model, "any", label, f"2026-01-01T00:00:{second:02}+00:00", "s", 0.1)


def save(spark, folder, log, aliases=("champion", "challenger", None)):
    rows = [(f"models:/{m}/{v}", m, v, a, "logistic", t, AT, '{"C": 1.0, "max_iter": 50}')
            for (m, v, t), a in zip([("old", 2, 0.5), ("new", 1, 0.5), ("old", 1, 0.4)], aliases)]
    spark.createDataFrame(rows, VERSIONS).write.parquet(f"{folder}/model_versions.parquet")
    spark.createDataFrame(log, LOG).write.parquet(f"{folder}/prediction_log.parquet")
    return str(folder)


def test_a_better_challenger_takes_over(spark, tmp_path):
    log = [scoring("a", "old", 0.9, 0), scoring("a", "new", 0.1, 0), scoring("b", "old", 0.9, 1), scoring("b", "new", 0.8, 1),
           scoring("b", "new", 0.1, 1, 9),  # scored again later
           scoring("c", "old", 0.1, 1), scoring("d", "new", 0.9, 0), scoring("e", "old", 0.2, None), scoring("e", "new", 0.9, 0),
           scoring("f", "new", 0.9, 0), scoring("f", "old", 0.1, 0, threshold=0.4)]  # another version's threshold
    data = save(spark, tmp_path, log)
    found = {r.model_uri: r for r in registry_jobs.promote_challenger(spark, data, f"{data}/after").collect()}
    old, new = found["models:/old/2"], found["models:/new/1"]
    assert (old.events, old.tn, old.fp, old.fn, old.tp) == (2, 0, 1, 0, 1) and (new.events, new.tn, new.tp, new.f1) == (2, 1, 1, 1.0)
    assert (old.average_precision, new.average_precision) == (0.5, 1.0)
    assert (old.alias_before, old.alias_after, new.alias_after) == ("champion", "challenger", "champion")
    after = {r.model_uri: r.alias for r in spark.read.parquet(f"{data}/after").collect()}
    assert after == {"models:/old/2": "challenger", "models:/new/1": "champion", "models:/old/1": None}
    assert spark.read.parquet(f"{data}/model_versions.parquet").filter("alias = 'champion'").first().model_name == "old"


def test_nothing_changes_without_common_events(spark, tmp_path):
    data = save(spark, tmp_path, [scoring("a", "old", 0.9, 0), scoring("b", "new", 0.9, 1)])
    rows = registry_jobs.promote_challenger(spark, data).collect()
    assert len(rows) == 2 and all(r.events == 0 and r.f1 == 0 and r.average_precision is None for r in rows)
    assert all(r.alias_before == r.alias_after for r in rows)


@pytest.mark.parametrize("aliases", [("champion", None, None), ("champion", "challenger", "champion")])
def test_aliases_must_be_held_once(spark, tmp_path, aliases):
    with pytest.raises(LookupError):
        registry_jobs.promote_challenger(spark, save(spark, tmp_path, [], aliases))


def test_a_boosted_version_keeps_its_own_hyperparameters(spark):
    rows = [(float(10 + i), "gas_transport", "M", 800, i % 24, i % 7, 40.0, 111.0, int(i > 70)) for i in range(100)]
    train = spark.createDataFrame(rows, (
        "amt double, category string, gender string, city_pop bigint, transaction_hour int, day_of_week int, customer_age double, "
        "merchant_distance_km double, is_fraud int"))
    params = {"n_estimators": 3, "max_depth": 2, "learning_rate": 0.3, "scale_pos_weight": 2.5, "random_state": 7, "tree_method": "hist"}
    trees = model_jobs.fit_version(train, model_jobs.BOOSTED, params).stages[-1]
    assert trees.getNumTrees == 3 and all(t.depth <= 2 for t in trees.trees)
