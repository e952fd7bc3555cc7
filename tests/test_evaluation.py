import random

import numpy as np
import pytest

from txrisk.operators import evaluation as ev
from txrisk.operators.ordering import running_sums

SCHEMA = "event_id string, fraud_score double, actual_is_fraud int"


def frame(spark, pairs):
    return spark.createDataFrame([(f"e{i}", float(s), int(y)) for i, (s, y) in enumerate(pairs)], SCHEMA)


def brute(pairs):
    """Pair counting and step-wise average precision, straight from the definitions."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    auc = None
    if pos and neg:
        auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap = None
    if pos:
        ap, prev = 0.0, 0.0
        for t in sorted({s for s, _ in pairs}, reverse=True):
            tp = sum(1 for s, y in pairs if s >= t and y == 1)
            fp = sum(1 for s, y in pairs if s >= t and y == 0)
            ap += (tp / len(pos) - prev) * tp / (tp + fp)
            prev = tp / len(pos)
    return auc, ap


def test_threshold_is_inclusive(spark):
    df = frame(spark, [(0.5, 1), (0.49, 0), (0.5, 0)])
    c = ev.confusion_counts(df, 0.5).collect()[0]
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 0, 1)


def test_running_sums_do_not_depend_on_buckets_or_partitions(spark):
    rng = random.Random(7)
    rows = [(float(i), rng.randint(0, 5), g) for i in range(500) for g in ("a", "b") if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "k double, v int, g string")
    expect = {}
    for g in ("a", "b"):
        acc = 0
        for k, v, gg in sorted((r for r in rows if r[2] == g), key=lambda r: -r[0]):
            acc += v
            expect[(g, k)] = acc
    for buckets in (1, 3, 17):
        out = running_sums(df.repartition(buckets + 2), "k", ["v"], groups=["g"], buckets=buckets).collect()
        assert {(r["g"], r["k"]): r["cum_v"] for r in out} == expect


def test_threshold_grid_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = np.concatenate([rng.random(300), np.array([0.29, 0.57, 0.01, 0.99, 0.0, 1.0])])
    labels = rng.integers(0, 2, len(scores))
    df = frame(spark, list(zip(scores.tolist(), labels.tolist())))
    out = {round(r["threshold"], 2): r for r in ev.threshold_grid(df).collect()}
    assert len(out) == 99
    for k in range(1, 100):
        t = k / 100
        tp = int(((scores >= t) & (labels == 1)).sum())
        fp = int(((scores >= t) & (labels == 0)).sum())
        assert (out[t]["tp"], out[t]["fp"]) == (tp, fp)
        assert out[t]["tn"] + out[t]["fp"] + out[t]["fn"] + out[t]["tp"] == len(scores)


def test_first_scoring_per_event(spark):
    log = spark.createDataFrame([
        ("e1", 0.9, True, 0.5, "m", "champion", 1, "2026-11-02T08:00:01+00:00"),
        ("e1", 0.1, False, 0.5, "m", "champion", 1, "2026-11-02T08:00:00.5+00:00"),
        ("e2", 0.7, True, 0.5, "m", "champion", None, "2026-11-02T08:00:00+00:00"),
        ("e3", 0.6, True, 0.5, "m", "champion", 0, "2026-11-02T08:00:00+00:00"),
        ("e3", 0.4, False, 0.5, "m", "champion", 0, "2026-11-02T08:00:00+00:00"),
        ("e1", 0.3, False, 0.5, "other", "challenger", 1, "2026-11-02T07:00:00+00:00"),
    ], "event_id string, fraud_score double, is_fraud boolean, decision_threshold double, model_name string, "
       "model_alias string, actual_is_fraud int, scored_at string")
    first = {r["event_id"]: r["fraud_score"] for r in ev.first_labelled_scorings(log, model="m").collect()}
    assert first == {"e1": 0.1, "e3": 0.4}
    by_model = ev.quality_by_model(ev.first_labelled_scorings(log, groups=("model_name", "model_alias"))).collect()
    assert {(r["model_name"], r["events"]) for r in by_model} == {("m", 2), ("other", 1)}
