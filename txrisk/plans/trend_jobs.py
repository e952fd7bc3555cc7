"""How data, decisions and panels change over time: drift, segments, panel history and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import drift, evaluation, history
from txrisk.operators.features import build_features
from txrisk.operators.validation import decode_feature_messages, with_rejection_reason
from txrisk.plans.message_jobs import FEATURE_MESSAGES_SQL
from txrisk.plans.monitoring_jobs import LATENCY_BOUNDS_SQL, rejected_feature_messages
from txrisk.session import use_utc
from txrisk.sources.tables import read_table


def dashboard_history(spark: SparkSession, data_dir: str, end: dt.datetime | None = None,
                      span: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Every monitoring panel over the dashboard's time range, in five-second steps."""
    use_utc(spark)
    return history.panel_history(read_table(spark, data_dir, "prediction_log"),
                                 rejected_feature_messages(spark, data_dir), end, span)


def monitoring_alerts(spark: SparkSession, data_dir: str, limits: dict[str, float] | None = None) -> DataFrame:
    """The hourly alert rules for rejected messages, scoring latency and fraud volume."""
    use_utc(spark)
    tagged = with_rejection_reason(decode_feature_messages(read_table(spark, data_dir, "feature_messages")))
    return history.hourly_alerts(read_table(spark, data_dir, "prediction_log"), tagged, limits)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's scores have moved from its first day."""
    use_utc(spark)
    return drift.prediction_drift(read_table(spark, data_dir, "prediction_log"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature scored live has moved from the training history."""
    use_utc(spark)
    baseline = build_features(read_table(spark, data_dir, "train_transactions").dropDuplicates(["trans_num"]))
    live = read_table(spark, data_dir, "scored_features").dropDuplicates(["event_id"])
    return drift.feature_drift(baseline, live.withColumn("day", F.to_date("received_at")))


def quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each model's decisions per category, gender, hour and weekday."""
    use_utc(spark)
    first = evaluation.first_labelled_scorings(read_table(spark, data_dir, "prediction_log"), ("model_name", "model_alias"))
    features = read_table(spark, data_dir, "scored_features").dropDuplicates(["event_id"])
    return evaluation.quality_by_segment(first, features)


# Reference SQL (DuckDB, tables as views) stating what the jobs above return
# with their default parameters; the tests compare each job with its query.

PANEL_SQL = """
CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_detected,
CAST(count(*) FILTER (WHERE NOT is_fraud) AS BIGINT) AS legitimate,
CAST(count(*) FILTER (WHERE actual_is_fraud = 0 AND is_fraud) AS BIGINT) AS false_positives,
CAST(count(*) FILTER (WHERE actual_is_fraud = 1 AND NOT is_fraud) AS BIGINT) AS false_negatives,
avg(fraud_score) AS average_score
"""

# The p95 of (key, latency_seconds) rows named ``latencies``, as ``p95 (key, value)``.
P95_SQL = LATENCY_BOUNDS_SQL + """,
buckets AS (SELECT key, le, count(*) FILTER (WHERE latency_seconds <= le) AS c FROM latencies, bounds GROUP BY key, le),
ranked AS (SELECT *, coalesce(lag(le) OVER w, 0) AS lower, coalesce(lag(c) OVER w, 0) AS c_prev,
                  0.95 * max(c) OVER (PARTITION BY key) AS rank FROM buckets WINDOW w AS (PARTITION BY key ORDER BY le)),
p95 AS (SELECT key, CASE WHEN le = 'Infinity' THEN 10.0 ELSE lower + (le - lower) * (rank - c_prev) / (c - c_prev) END AS value
        FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY le) AS k FROM ranked WHERE c >= rank) WHERE k = 1)
"""

DASHBOARD_HISTORY_SQL = FEATURE_MESSAGES_SQL + """,
log AS (SELECT *, epoch_us(CAST(scored_at AS TIMESTAMPTZ)) // 5000000 AS step FROM prediction_log),
last AS (SELECT max(epoch_us(CAST(scored_at AS TIMESTAMPTZ))) AS us FROM prediction_log),
steps AS (SELECT unnest(range((us - 21600000000) // 5000000, us // 5000000 + 1)) AS key FROM last),
panels AS (SELECT key, """ + PANEL_SQL + """ FROM steps JOIN log ON step <= key GROUP BY key),
failed AS (SELECT key, count(*) AS n FROM steps JOIN rejected ON epoch_us(broker_time) // 5000000 <= key GROUP BY key),
latencies AS (SELECT key, latency_seconds FROM steps JOIN log ON step <= key),
""" + P95_SQL + """
SELECT make_timestamp(s.key * 5000000) AS window_start, coalesce(fraud_detected, 0) AS fraud_detected,
       coalesce(legitimate, 0) AS legitimate, coalesce(false_positives, 0) AS false_positives,
       coalesce(false_negatives, 0) AS false_negatives, average_score, CAST(coalesce(f.n, 0) AS BIGINT) AS errors,
       p95.value AS p95_latency_seconds
FROM steps s LEFT JOIN panels p ON p.key = s.key LEFT JOIN failed f ON f.key = s.key LEFT JOIN p95 ON p95.key = s.key
"""

MONITORING_ALERTS_SQL = FEATURE_MESSAGES_SQL + """,
log AS (SELECT *, epoch_us(CAST(scored_at AS TIMESTAMPTZ)) // 3600000000 AS h FROM prediction_log),
sent AS (SELECT epoch_us(broker_time) // 3600000000 AS h, reason FROM tagged),
ends AS (SELECT min(h) AS lo, max(h) AS hi FROM (SELECT h FROM log UNION ALL SELECT h FROM sent)),
hours AS (SELECT unnest(range(lo, hi + 1)) AS h, lo FROM ends),
latencies AS (SELECT h AS key, latency_seconds FROM log),
""" + P95_SQL + """,
rules AS (
    SELECT h, 'errors' AS rule, (SELECT count(reason) / nullif(count(*), 0) FROM sent s WHERE s.h = hours.h) AS value,
           0.05 AS limit_value FROM hours
    UNION ALL SELECT h, 'latency', (SELECT value FROM p95 WHERE key = h), 0.15 FROM hours
    UNION ALL SELECT h, 'fraud_volume', CASE WHEN h >= lo + 24 THEN
        24 * (SELECT count(*) FROM log l WHERE is_fraud AND l.h = hours.h)
        / nullif((SELECT count(*) FROM log l WHERE is_fraud AND l.h BETWEEN hours.h - 24 AND hours.h - 1), 0) END, 3 FROM hours)
SELECT make_timestamp(h * 3600000000) AS hour, rule, CAST(value AS DOUBLE) AS value, CAST(limit_value AS DOUBLE) AS limit_value,
       coalesce(value > limit_value, false) AS firing
FROM rules
"""

PREDICTION_DRIFT_SQL = """
WITH first AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM (
        SELECT *, CAST(scored_at AS TIMESTAMPTZ) AS ts, row_number() OVER (
            PARTITION BY model_name, model_alias, event_id ORDER BY CAST(scored_at AS TIMESTAMPTZ), fraud_score, is_fraud) AS k
        FROM prediction_log) WHERE k = 1),
bins(lower, upper) AS (VALUES ('-Infinity'::DOUBLE, 0.01::DOUBLE), (0.01, 0.05), (0.05, 0.1), (0.1, 0.25), (0.25, 0.5),
    (0.5, 0.75), (0.75, 0.9), (0.9, 0.95), (0.95, 0.97), (0.97, 0.99), (0.99, 1.0), (1.0, 'Infinity')),
shares AS (SELECT model_name, model_alias, day, upper,
                  greatest(count(*) FILTER (WHERE fraud_score > lower AND fraud_score <= upper) / count(*), 0.0001) AS q
           FROM first, bins GROUP BY ALL),
compared AS (SELECT *, first_value(q) OVER (PARTITION BY model_name, model_alias, upper ORDER BY day) AS p FROM shares),
moved AS (SELECT model_name, model_alias, day, sum((q - p) * ln(q / p)) AS psi FROM compared GROUP BY ALL),
daily AS (SELECT day, model_name, model_alias, count(*) AS events, avg(fraud_score) AS average_score,
                 avg(CAST(is_fraud AS INTEGER)) AS fraud_share FROM first GROUP BY ALL)
SELECT day, model_name, model_alias, events, average_score, fraud_share, psi
FROM daily JOIN moved USING (day, model_name, model_alias)
"""


def _stacked_sql(keep: str, source: str) -> str:
    """One row per feature and value: decile features as ``x``, the others as ``bin``."""
    return " UNION ALL ".join(
        f"SELECT {keep} '{f}' AS feature, " + (f"CAST({f} AS DOUBLE) AS x, NULL AS bin" if f in config.DECILE_FEATURES
                                              else f"NULL AS x, CAST({f} AS VARCHAR) AS bin") +
        f" FROM {source} WHERE {f} IS NOT NULL" + (f" AND NOT isnan(CAST({f} AS DOUBLE))" if f in config.DECILE_FEATURES else "")
        for f in config.FEATURES)


FEATURE_DRIFT_SQL = """
WITH train AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS merchant_distance_km FROM (
        SELECT DISTINCT ON (trans_num) trans_num, amt, category, gender, city_pop, hour(trans_date_trans_time) AS transaction_hour,
               isodow(trans_date_trans_time) - 1 AS day_of_week, (CAST(trans_date_trans_time AS DATE) - dob) / 365.25 AS customer_age,
               sin(radians(merch_lat - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(merch_lat))
               * sin(radians(merch_long - long) / 2) ^ 2 AS a
        FROM train_transactions)),
live AS (SELECT DISTINCT ON (event_id) *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM scored_features),
old AS (""" + _stacked_sql("", "train") + """),
new AS (""" + _stacked_sql("day,", "live") + """),
sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM old WHERE x IS NOT NULL GROUP BY feature),
cuts AS (SELECT DISTINCT feature, xs[(k * len(xs) + 9) // 10] AS cut FROM sorted, range(1, 10) t(k)),
cut_lists AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature),
old_bins AS (SELECT o.feature, coalesce(bin, CAST(len(list_filter(cuts, lambda c: c < x)) AS VARCHAR)) AS bin, count(*) AS n
             FROM old o LEFT JOIN cut_lists c ON c.feature = o.feature GROUP BY ALL),
new_bins AS (SELECT day, o.feature, coalesce(bin, CAST(len(list_filter(cuts, lambda c: c < x)) AS VARCHAR)) AS bin, count(*) AS n
             FROM new o LEFT JOIN cut_lists c ON c.feature = o.feature GROUP BY ALL),
days AS (SELECT day, feature, sum(n) AS total FROM new_bins GROUP BY ALL),
totals AS (SELECT feature, sum(n) AS total FROM old_bins GROUP BY ALL),
every AS (SELECT day, feature, bin FROM days JOIN old_bins USING (feature) UNION SELECT day, feature, bin FROM new_bins),
bins AS (SELECT e.day, e.feature, coalesce(w.n, 0) AS live, coalesce(o.n, 0) AS trained,
                greatest(coalesce(o.n, 0) / t.total, 0.0001) AS p, greatest(coalesce(w.n, 0) / d.total, 0.0001) AS q
         FROM every e JOIN days d ON d.day = e.day AND d.feature = e.feature JOIN totals t ON t.feature = e.feature
         LEFT JOIN old_bins o ON o.feature = e.feature AND o.bin = e.bin
         LEFT JOIN new_bins w ON w.day = e.day AND w.feature = e.feature AND w.bin = e.bin)
SELECT day, feature, CAST(sum(live) AS BIGINT) AS events, CAST(coalesce(sum(live) FILTER (WHERE trained = 0), 0) AS BIGINT) AS unseen_events,
       sum((q - p) * ln(q / p)) AS psi
FROM bins GROUP BY day, feature
"""
QUALITY_BY_SEGMENT_SQL = """
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, model_alias, event_id
                                     ORDER BY CAST(scored_at AS TIMESTAMPTZ), fraud_score, is_fraud) AS k
        FROM prediction_log WHERE actual_is_fraud IS NOT NULL) WHERE k = 1),
known AS (SELECT DISTINCT ON (event_id) * FROM scored_features),
stacked AS (""" + " UNION ALL ".join(
    f"SELECT model_name, model_alias, '{f}' AS feature, CAST({f} AS VARCHAR) AS value, is_fraud, actual_is_fraud "
    "FROM first LEFT JOIN known USING (event_id)" for f in config.SEGMENT_FEATURES) + """),
counts AS (SELECT model_name, model_alias, feature, value, count(*) AS events,
                  count(*) FILTER (WHERE actual_is_fraud = 0 AND NOT is_fraud) AS tn,
                  count(*) FILTER (WHERE actual_is_fraud = 0 AND is_fraud) AS fp,
                  count(*) FILTER (WHERE actual_is_fraud = 1 AND NOT is_fraud) AS fn,
                  count(*) FILTER (WHERE actual_is_fraud = 1 AND is_fraud) AS tp FROM stacked GROUP BY ALL)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM counts
"""

ORACLES = {
    "dashboard_history": DASHBOARD_HISTORY_SQL,
    "monitoring_alerts": MONITORING_ALERTS_SQL,
    "prediction_drift": PREDICTION_DRIFT_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "quality_by_segment": QUALITY_BY_SEGMENT_SQL,
}
