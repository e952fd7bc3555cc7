"""Monitoring panels from the stored predictions and rejected feature messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import config
from txrisk.operators import monitoring as mon
from txrisk.operators.validation import decode_feature_messages, split_feature_errors
from txrisk.session import use_utc
from txrisk.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "prediction_log")


def rejected_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "feature_messages")
    _, rejected = split_feature_errors(decode_feature_messages(messages))
    return rejected


def prediction_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total Predictions panel."""
    return mon.prediction_total(_log(spark, data_dir))


def predictions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud Detected and Legitimate Transactions panels."""
    return mon.predictions_by_class(_log(spark, data_dir))


def prediction_volume(spark: SparkSession, data_dir: str, step_seconds: int = 5) -> DataFrame:
    """Prediction Volume by Class panel."""
    return mon.prediction_volume(_log(spark, data_dir), step_seconds)


def error_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction Errors panel: rejected feature messages."""
    from pyspark.sql import functions as F
    use_utc(spark)
    return rejected_feature_messages(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("errors"))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """False Positives / False Negatives panels with the other two outcomes."""
    return mon.outcome_counts(_log(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-score histogram over the fixed bucket bounds."""
    return mon.score_histogram(_log(spark, data_dir), config.SCORE_BUCKETS)


def average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average Fraud Score panel."""
    return mon.average_score(_log(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency histogram per scorer replica."""
    return mon.latency_histogram(_log(spark, data_dir), config.LATENCY_BUCKETS)


def latency_p95(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """P95 Scoring Latency panel, interpolated from the buckets."""
    return mon.latency_p95(_log(spark, data_dir), q)


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model info gauge."""
    return mon.model_info(_log(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per scorer and overall."""
    return mon.latency_quantiles_approx(_log(spark, data_dir))


def latency_by_model(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Scorings, mean and bucket-interpolated p95 latency of each model."""
    return mon.latency_by_model(_log(spark, data_dir), q)


def quality_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live quality of each model under each decision threshold it used."""
    return mon.quality_by_threshold(_log(spark, data_dir))


def monitoring_dashboard(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Every panel number in one snapshot."""
    log = _log(spark, data_dir)
    return mon.dashboard(log, rejected_feature_messages(spark, data_dir), q)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

PREDICTION_TOTAL_SQL = "SELECT CAST(count(*) AS BIGINT) AS predictions FROM prediction_log"

PREDICTIONS_BY_CLASS_SQL = """
SELECT l.prediction_label, CAST(count(p.event_id) AS BIGINT) AS predictions
FROM (VALUES ('fraud', true), ('legitimate', false)) l(prediction_label, flag)
LEFT JOIN prediction_log p ON p.is_fraud = l.flag
GROUP BY l.prediction_label
"""

OUTCOME_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE actual_is_fraud = 0 AND NOT is_fraud) AS BIGINT) AS true_negatives,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 0 AND is_fraud) AS BIGINT) AS false_positives,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 1 AND NOT is_fraud) AS BIGINT) AS false_negatives,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 1 AND is_fraud) AS BIGINT) AS true_positives
FROM prediction_log
"""

AVERAGE_SCORE_SQL = "SELECT avg(fraud_score) AS average_score FROM prediction_log"

MODEL_INFO_SQL = "SELECT DISTINCT model_name, model_alias, 1 AS value FROM prediction_log"

SCORE_HISTOGRAM_SQL = """
WITH bounds(le) AS (VALUES (0.01::DOUBLE), (0.05), (0.1), (0.25), (0.5), (0.75), (0.9), (0.95), (0.97),
                           (0.99), (1.0), ('Infinity'::DOUBLE))
SELECT b.le,
       CAST((SELECT count(*) FROM prediction_log WHERE fraud_score <= b.le) AS BIGINT) AS bucket_count,
       (SELECT coalesce(sum(fraud_score), 0.0) FROM prediction_log) AS score_sum,
       CAST((SELECT count(*) FROM prediction_log) AS BIGINT) AS score_count
FROM bounds b
"""

LATENCY_BOUNDS_SQL = """
bounds(le) AS (VALUES (0.005::DOUBLE), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0),
                      (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE))
"""

LATENCY_HISTOGRAM_SQL = "WITH " + LATENCY_BOUNDS_SQL + """,
scorers AS (SELECT scorer_id, sum(latency_seconds) AS latency_sum, count(latency_seconds) AS latency_count
            FROM prediction_log GROUP BY scorer_id)
SELECT s.scorer_id, b.le,
       CAST((SELECT count(*) FROM prediction_log p WHERE p.scorer_id = s.scorer_id AND p.latency_seconds <= b.le)
            AS BIGINT) AS bucket_count,
       s.latency_sum, CAST(s.latency_count AS BIGINT) AS latency_count
FROM scorers s, bounds b
"""

LATENCY_P95_SQL = "WITH " + LATENCY_BOUNDS_SQL + """,
cum AS (SELECT b.le, (SELECT count(*) FROM prediction_log WHERE latency_seconds <= b.le) AS c FROM bounds b),
steps AS (SELECT le, c, coalesce(lag(le) OVER (ORDER BY le), 0.0) AS lower,
                 coalesce(lag(c) OVER (ORDER BY le), 0) AS c_prev,
                 max(c) OVER () AS total, 0.95 * max(c) OVER () AS rank
          FROM cum),
hit AS (SELECT * FROM steps WHERE c >= rank ORDER BY le LIMIT 1)
SELECT 0.95::DOUBLE AS quantile,
       (SELECT CASE WHEN total = 0 THEN NULL
                    WHEN le = 'Infinity'::DOUBLE THEN 10.0
                    ELSE lower + (le - lower) * (rank - c_prev) / (c - c_prev) END FROM hit) AS latency_seconds
"""

PREDICTION_VOLUME_SQL = """
WITH b AS (SELECT CAST(floor(epoch_us(CAST(scored_at AS TIMESTAMPTZ)) / 5000000) AS BIGINT) AS step, is_fraud
           FROM prediction_log),
r AS (SELECT min(step) AS lo, max(step) AS hi FROM b),
steps AS (SELECT unnest(range(lo, hi + 1)) AS step FROM r),
labels(prediction_label, flag) AS (VALUES ('fraud', true), ('legitimate', false)),
c AS (SELECT step, is_fraud, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT s.step, l.prediction_label, coalesce(c.n, 0) AS n
         FROM steps s CROSS JOIN labels l LEFT JOIN c ON c.step = s.step AND c.is_fraud = l.flag)
SELECT make_timestamp(step * 5000000) AS window_start, prediction_label,
       CAST(sum(n) OVER (PARTITION BY prediction_label ORDER BY step) AS BIGINT) AS cumulative_predictions
FROM grid
"""

def _error_total_sql() -> str:
    from txrisk.plans.message_jobs import ERROR_TOTAL_SQL
    return ERROR_TOTAL_SQL


def _dashboard_sql() -> str:
    from txrisk.plans.message_jobs import FEATURE_MESSAGES_SQL
    return FEATURE_MESSAGES_SQL + """,
panel AS (
    SELECT CAST(count(*) AS BIGINT) AS predictions,
           CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_detected,
           CAST(count(*) FILTER (WHERE NOT is_fraud) AS BIGINT) AS legitimate,
           CAST(count(*) FILTER (WHERE actual_is_fraud = 0 AND is_fraud) AS BIGINT) AS false_positives,
           CAST(count(*) FILTER (WHERE actual_is_fraud = 1 AND NOT is_fraud) AS BIGINT) AS false_negatives,
           avg(fraud_score) AS average_score,
           CAST(count(DISTINCT (model_name, model_alias)) AS BIGINT) AS active_models
    FROM prediction_log),
p95 AS (""" + LATENCY_P95_SQL + """)
SELECT predictions, fraud_detected, legitimate, false_positives, false_negatives, average_score,
       (SELECT CAST(count(*) AS BIGINT) FROM rejected) AS errors,
       (SELECT latency_seconds FROM p95) AS p95_latency_seconds, active_models
FROM panel
"""


QUALITY_BY_THRESHOLD_SQL = """
SELECT model_name, decision_threshold,
       min(CAST(scored_at AS TIMESTAMPTZ)) AS first_scored, max(CAST(scored_at AS TIMESTAMPTZ)) AS last_scored,
       CAST(count(*) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 0 AND NOT is_fraud) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 0 AND is_fraud) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 1 AND NOT is_fraud) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE actual_is_fraud = 1 AND is_fraud) AS BIGINT) AS tp,
       CASE WHEN count(*) FILTER (WHERE is_fraud) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE actual_is_fraud = 1 AND is_fraud) / count(*) FILTER (WHERE is_fraud) END
           AS precision,
       CASE WHEN count(*) FILTER (WHERE actual_is_fraud = 1) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE actual_is_fraud = 1 AND is_fraud) / count(*) FILTER (WHERE actual_is_fraud = 1)
       END AS recall
FROM prediction_log WHERE actual_is_fraud IN (0, 1)
GROUP BY model_name, decision_threshold
"""

LATENCY_BY_MODEL_SQL = "WITH " + LATENCY_BOUNDS_SQL + """,
models AS (SELECT model_name, model_alias, count(*) AS n, avg(latency_seconds) AS mean_latency
           FROM prediction_log GROUP BY ALL),
cum AS (SELECT m.model_name, m.model_alias, b.le,
               (SELECT count(*) FROM prediction_log p WHERE p.model_name = m.model_name
                  AND p.model_alias = m.model_alias AND p.latency_seconds <= b.le) AS c
        FROM models m, bounds b),
steps AS (SELECT *, coalesce(lag(le) OVER w, 0.0) AS lower, coalesce(lag(c) OVER w, 0) AS c_prev,
                 max(c) OVER (PARTITION BY model_name, model_alias) AS total,
                 0.95 * max(c) OVER (PARTITION BY model_name, model_alias) AS rank
          FROM cum WINDOW w AS (PARTITION BY model_name, model_alias ORDER BY le)),
hit AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, model_alias ORDER BY le) AS k
                       FROM steps WHERE c >= rank) WHERE k = 1)
SELECT m.model_name, m.model_alias, CAST(m.n AS BIGINT) AS predictions, m.mean_latency AS mean_latency_seconds,
       CASE WHEN h.total = 0 THEN NULL WHEN h.le = 'Infinity'::DOUBLE THEN 10.0
            ELSE h.lower + (h.le - h.lower) * (h.rank - h.c_prev) / (h.c - h.c_prev) END AS p95_latency_seconds
FROM models m LEFT JOIN hit h ON h.model_name = m.model_name AND h.model_alias = m.model_alias
"""

ORACLES = {
    "quality_by_threshold": QUALITY_BY_THRESHOLD_SQL,
    "latency_by_model": LATENCY_BY_MODEL_SQL,
    "monitoring_dashboard": _dashboard_sql(),
    "error_total": _error_total_sql(),
    "prediction_total": PREDICTION_TOTAL_SQL,
    "predictions_by_class": PREDICTIONS_BY_CLASS_SQL,
    "outcome_counts": OUTCOME_COUNTS_SQL,
    "average_score": AVERAGE_SCORE_SQL,
    "model_info": MODEL_INFO_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "latency_histogram": LATENCY_HISTOGRAM_SQL,
    "latency_p95": LATENCY_P95_SQL,
    "prediction_volume": PREDICTION_VOLUME_SQL,
}
