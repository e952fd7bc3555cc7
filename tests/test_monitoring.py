import math

import pytest

from txrisk import config
from txrisk.operators import monitoring as mon

LOG = ("event_id string, fraud_score double, is_fraud boolean, decision_threshold double, model_name string, "
       "model_alias string, actual_is_fraud int, scored_at string, scorer_id string, latency_seconds double")


def log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def row(i, score, decided, actual, at="2026-11-02T08:00:00+00:00", scorer="s1", latency=0.01, model="m"):
    return (f"e{i}", score, decided, 0.5, model, "champion", actual, at, scorer, latency)


def test_score_equal_to_bound_counts_in_it(spark):
    out = {r["le"]: r for r in mon.score_histogram(log(spark, [row(0, 0.5, True, 1)])).collect()}
    assert out[0.25]["bucket_count"] == 0
    assert all(out[le]["bucket_count"] == 1 for le in config.SCORE_BUCKETS if le >= 0.5)
    assert out[math.inf]["score_count"] == 1 and out[math.inf]["score_sum"] == 0.5


def test_empty_log_panels(spark):
    empty = log(spark, [])
    assert mon.prediction_total(empty).collect()[0][0] == 0
    assert {r[0]: r[1] for r in mon.predictions_by_class(empty).collect()} == {"fraud": 0, "legitimate": 0}
    assert mon.average_score(empty).collect()[0][0] is None
    hist = mon.score_histogram(empty).collect()
    assert len(hist) == 12 and all(r["bucket_count"] == 0 and r["score_sum"] == 0 for r in hist)
    assert mon.latency_p95(empty).collect()[0]["latency_seconds"] is None
    assert mon.prediction_volume(empty).count() == 0
    rejected = empty.sparkSession.createDataFrame([], "partition int")
    d = mon.dashboard(empty, rejected).collect()[0]
    assert d["predictions"] == 0 and d["errors"] == 0 and d["active_models"] == 0 and d["average_score"] is None


def test_histogram_quantile_worked_example(spark):
    hist = spark.createDataFrame([(0.1, 50), (0.25, 90), (0.5, 100), (math.inf, 100)], "le double, bucket_count bigint")
    assert mon.histogram_quantile(hist, 0.95).collect()[0]["latency_seconds"] == pytest.approx(0.375)


def test_quantile_in_infinite_bucket_is_top_finite_bound(spark):
    rows = [row(i, 0.1, False, 0, latency=20.0) for i in range(10)] + [row(99, 0.1, False, 0, latency=0.001)]
    assert mon.latency_p95(log(spark, rows)).collect()[0]["latency_seconds"] == 10.0


def test_outcomes_and_classes(spark):
    rows = [row(0, 0.9, True, 0), row(1, 0.2, False, 1), row(2, 0.9, True, 1), row(3, 0.1, False, None),
            row(4, 0.1, False, 0)]
    o = mon.outcome_counts(log(spark, rows)).collect()[0]
    assert (o["true_negatives"], o["false_positives"], o["false_negatives"], o["true_positives"]) == (1, 1, 1, 1)
    assert {r[0]: r[1] for r in mon.predictions_by_class(log(spark, rows)).collect()} == {"fraud": 2, "legitimate": 3}


def test_prediction_volume_fills_gaps(spark):
    rows = [row(0, 0.9, True, 1, at="2026-11-02T08:00:01+00:00"),
            row(1, 0.1, False, 0, at="2026-11-02T08:00:04.999+00:00"),
            row(2, 0.1, False, 0, at="2026-11-02T08:00:17+00:00")]
    out = sorted((r["window_start"].second, r["prediction_label"], r["cumulative_predictions"])
                 for r in mon.prediction_volume(log(spark, rows)).collect())
    assert out == [(0, "fraud", 1), (0, "legitimate", 1), (5, "fraud", 1), (5, "legitimate", 1),
                   (10, "fraud", 1), (10, "legitimate", 1), (15, "fraud", 1), (15, "legitimate", 2)]


def test_latency_quantiles_are_near_exact_ranks(spark):
    rows = [row(i, 0.1, False, 0, scorer=f"s{i % 3}", latency=(i * 37 % 1000) / 1000) for i in range(3000)]
    out = {r["scorer_id"]: r for r in mon.latency_quantiles_approx(log(spark, rows)).collect()}
    assert set(out) == {"s0", "s1", "s2", "all"} and out["all"]["rows"] == 3000
    values = sorted(r[-1] for r in rows)
    for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        exact_rank = math.ceil(q * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == out["all"][col]]
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(values)


def test_quantile_from_buckets_matches_the_table_form(spark):
    from pyspark.sql import functions as F

    bounds = (0.1, 0.25, 0.5, math.inf)
    df = spark.createDataFrame([(50, 90, 100, 100), (0, 0, 0, 0), (0, 0, 1, 10)], "a bigint, b bigint, c bigint, d bigint")
    got = [r[0] for r in df.select(mon.quantile_from_buckets(bounds, [F.col(c) for c in "abcd"], 0.95)).collect()]
    assert got[0] == pytest.approx(0.375) and got[1] is None and got[2] == 0.5


def test_latency_quantiles_keep_the_overall_row_on_empty_input(spark):
    out = mon.latency_quantiles_approx(log(spark, [])).collect()
    assert [(r["scorer_id"], r["rows"], r["p95"]) for r in out] == [("all", 0, None)]
