"""Tuning and training, checked against the scores that the jobs keep."""

import json

import pytest

from txrisk import config
from txrisk.plans import model_jobs
from txrisk.session import store_dir

TREES = 3


def counts(scores, threshold):
    """True positives, false positives and false negatives at a threshold."""
    return (sum(s >= threshold and y == 1 for s, y in scores), sum(s >= threshold and y == 0 for s, y in scores),
            sum(s < threshold and y == 1 for s, y in scores))


def f1(scores, threshold):
    tp, fp, fn = counts(scores, threshold)
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def logged(spark, kind):
    """The last entry of a log, and the scores it names."""
    row = spark.read.json(store_dir(spark, f"{kind}/{config.BOOSTED_MODEL_NAME}")).orderBy("logged_at").collect()[-1]
    scores = spark.read.parquet(json.loads(row["params"])["scores"])
    return row, [(r["fraud_score"], r["actual_is_fraud"]) for r in scores.collect()]


@pytest.fixture(scope="module")
def report(spark, sf001):
    return model_jobs.tune_and_train_boosted(spark, sf001, trees=TREES).first()


def test_the_tuned_threshold_is_the_best_of_the_validation_scores(spark, report):
    row, scores = logged(spark, "tuning")
    assert row["n_validation"] == len(scores) and row["validation_fraud"] == sum(y for _, y in scores)
    assert row["n_fit"] == int(0.8 * (row["n_fit"] + row["n_validation"]))
    best = max(f1(scores, threshold) for threshold in {s for s, _ in scores})
    assert f1(scores, report["decision_threshold"]) == pytest.approx(best) == pytest.approx(report["tuned_f1"])


def test_the_champion_is_the_registered_version(spark, sf0001):
    model, entry = model_jobs.champion(spark, sf0001, trees=TREES)
    registered = spark.read.parquet(f"{sf0001}/model_versions.parquet").filter("alias = 'champion'").collect()
    assert (entry["version"], entry["decision_threshold"]) in [(r["version"], r["decision_threshold"]) for r in registered]
    assert model.stages
