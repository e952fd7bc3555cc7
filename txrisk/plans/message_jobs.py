"""Jobs over stored copies of the topics (``transaction_messages``,
``feature_messages``) and the scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import events as ev
from txrisk.operators import validation as va
from txrisk.operators.features import feature_columns
from txrisk.session import stored, use_utc
from txrisk.sources.tables import read_table


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction message decoded into typed fields, with its position."""
    use_utc(spark)
    return ev.decode_transaction_messages(read_table(spark, data_dir, "transaction_messages"))


def dedup_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered copy of each event id, with the number of copies."""
    use_utc(spark)
    return ev.dedup_transaction_messages(read_table(spark, data_dir, "transaction_messages"))


def feature_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the feature stream."""
    use_utc(spark)
    return ev.feature_events_batch(read_table(spark, data_dir, "transaction_messages"))


def replay_topic_head(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The first messages of the transactions topic in partition/offset order."""
    use_utc(spark)
    return ev.replay_topic_head(read_table(spark, data_dir, "transaction_messages"), limit)


def _feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return va.decode_feature_messages(read_table(spark, data_dir, "feature_messages"))


def require_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing model features of each feature message, in feature order."""
    return va.require_features(_feature_messages(spark, data_dir))


def split_feature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feature messages with position and reason.

    Both parts are written as tables under the shared work folder: the
    accepted messages, ready to be scored, and the rejects, which are returned.
    """
    accepted, rejected = va.split_feature_errors(_feature_messages(spark, data_dir))
    stored(accepted, "feature_messages_accepted")
    return stored(rejected, "feature_messages_rejected")


def feature_errors_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feature messages per reason and per missing feature."""
    _, rejected = va.split_feature_errors(_feature_messages(spark, data_dir))
    return va.feature_errors_by_reason(rejected)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request fields and every broken rule of each scoring request."""
    use_utc(spark)
    return va.validate_requests(read_table(spark, data_dir, "scoring_requests"))


def request_rejections_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per broken rule."""
    use_utc(spark)
    return va.request_rejections_by_rule(va.validate_requests(read_table(spark, data_dir, "scoring_requests")))


def valid_request_features(validated: DataFrame) -> DataFrame:
    """The eight features of every request without errors."""
    ok = validated.filter(F.size("errors") == 0)
    return ok.select("request_id", *feature_columns(F.col("trans_date_trans_time"), F.col("dob")))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every valid scoring request."""
    use_utc(spark)
    return valid_request_features(va.validate_requests(read_table(spark, data_dir, "scoring_requests")))




# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

DECODED_TRANSACTION_MESSAGES_SQL = """
WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS v FROM transaction_messages),
parsed AS (SELECT *, TRY_CAST(v AS JSON) AS pj FROM raw),
obj AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS is_object FROM parsed),
j AS (SELECT *, CASE WHEN is_object THEN pj END AS j FROM obj),
decoded AS (
    SELECT "partition", "offset", broker_time, NOT is_object AS corrupt,
           CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
           CASE WHEN json_type(j, '$.trans_date_trans_time') = 'VARCHAR' THEN j->>'$.trans_date_trans_time' END
               AS trans_date_trans_time,
           CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN j->>'$.category' END AS category,
           CASE WHEN json_type(j, '$.amt') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.amt' AS DOUBLE) END
               AS amt,
           CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN j->>'$.gender' END AS gender,
           CASE WHEN json_type(j, '$.city_pop') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.city_pop' AS BIGINT) END
               AS city_pop,
           CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.lat' AS DOUBLE) END
               AS lat,
           CASE WHEN json_type(j, '$.long') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'$.long' AS DOUBLE) END
               AS long,
           CASE WHEN json_type(j, '$.dob') = 'VARCHAR' THEN j->>'$.dob' END AS dob,
           CASE WHEN json_type(j, '$.merch_lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(j->>'$.merch_lat' AS DOUBLE) END AS merch_lat,
           CASE WHEN json_type(j, '$.merch_long') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(j->>'$.merch_long' AS DOUBLE) END AS merch_long,
           CASE WHEN json_type(j, '$.actual_is_fraud') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(j->>'$.actual_is_fraud' AS INTEGER) END AS actual_is_fraud
    FROM j)
"""

DECODE_TRANSACTION_MESSAGES_SQL = DECODED_TRANSACTION_MESSAGES_SQL + "SELECT * FROM decoded"

DEDUP_TRANSACTION_MESSAGES_SQL = DECODED_TRANSACTION_MESSAGES_SQL + """,
usable AS (SELECT * FROM decoded WHERE NOT corrupt AND event_id IS NOT NULL AND event_id <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") AS rn,
                  count(*) OVER (PARTITION BY event_id) AS copies FROM usable)
SELECT event_id, "partition", "offset", broker_time, CAST(copies AS BIGINT) AS copies FROM ranked WHERE rn = 1
"""

FEATURE_EVENTS_BATCH_SQL = DECODED_TRANSACTION_MESSAGES_SQL + """,
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trans_date_trans_time,
                     '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?')
                THEN TRY_CAST(trans_date_trans_time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(dob AS DATE) END AS dob_date
    FROM decoded WHERE NOT corrupt AND event_id IS NOT NULL AND event_id <> ''),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") AS rn
        FROM timed WHERE ts IS NOT NULL AND dob_date IS NOT NULL) WHERE rn = 1),
geo AS (
    SELECT *, sin(radians(merch_lat - lat) / 2) ^ 2
              + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2 AS a,
           timezone('UTC', ts) AS wall
    FROM firsts)
SELECT event_id, amt, category, gender, city_pop,
       CAST(hour(wall) AS INTEGER) AS transaction_hour,
       CAST(isodow(wall) - 1 AS INTEGER) AS day_of_week,
       (CAST(wall AS DATE) - dob_date) / 365.25 AS customer_age,
       2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS merchant_distance_km,
       actual_is_fraud, "partition", "offset"
FROM geo
"""

REPLAY_TOPIC_HEAD_SQL = DECODED_TRANSACTION_MESSAGES_SQL + """
SELECT event_id, amt, category, actual_is_fraud, "partition", "offset"
FROM decoded ORDER BY "partition", "offset" LIMIT 10
"""

FEATURE_MESSAGES_SQL = """
WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS v FROM feature_messages),
parsed AS (SELECT *, TRY_CAST(v AS JSON) AS pj FROM raw),
obj AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS is_object FROM parsed),
j AS (SELECT *, CASE WHEN is_object THEN pj END AS j FROM obj),
checked AS (
    SELECT "partition", "offset", broker_time, is_object,
           CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
           list_filter([
               CASE WHEN NOT coalesce(json_type(j, '$.amt') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                      AND NOT isnan(CAST(j->>'$.amt' AS DOUBLE)), false) THEN 'amt' END,
               CASE WHEN coalesce(json_type(j, '$.category'), '') <> 'VARCHAR' THEN 'category' END,
               CASE WHEN coalesce(json_type(j, '$.gender'), '') <> 'VARCHAR' THEN 'gender' END,
               CASE WHEN NOT coalesce(json_type(j, '$.city_pop') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                      AND NOT isnan(CAST(j->>'$.city_pop' AS DOUBLE)), false) THEN 'city_pop' END,
               CASE WHEN NOT coalesce(json_type(j, '$.transaction_hour') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                      AND NOT isnan(CAST(j->>'$.transaction_hour' AS DOUBLE)), false)
                    THEN 'transaction_hour' END,
               CASE WHEN NOT coalesce(json_type(j, '$.day_of_week') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                      AND NOT isnan(CAST(j->>'$.day_of_week' AS DOUBLE)), false)
                    THEN 'day_of_week' END,
               CASE WHEN NOT coalesce(json_type(j, '$.customer_age') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                      AND NOT isnan(CAST(j->>'$.customer_age' AS DOUBLE)), false)
                    THEN 'customer_age' END,
               CASE WHEN NOT coalesce(json_type(j, '$.merchant_distance_km') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                      AND NOT isnan(CAST(j->>'$.merchant_distance_km' AS DOUBLE)), false)
                    THEN 'merchant_distance_km' END], lambda x: x IS NOT NULL) AS missing_features
    FROM j),
tagged AS (
    SELECT *, CASE WHEN NOT is_object THEN 'invalid_json'
                   WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id'
                   WHEN len(missing_features) > 0 THEN 'missing_features' END AS reason
    FROM checked),
rejected AS (
    SELECT "partition", "offset", broker_time, CASE WHEN is_object THEN event_id END AS event_id, reason,
           CASE WHEN reason = 'missing_features' THEN missing_features ELSE CAST([] AS VARCHAR[]) END
               AS missing_features
    FROM tagged WHERE reason IS NOT NULL)
"""

REQUIRE_FEATURES_SQL = FEATURE_MESSAGES_SQL + """
SELECT "partition", "offset", event_id, missing_features, len(missing_features) = 0 AS complete
FROM tagged WHERE is_object
"""

SPLIT_FEATURE_ERRORS_SQL = FEATURE_MESSAGES_SQL + "SELECT * FROM rejected"

FEATURE_ERRORS_BY_REASON_SQL = FEATURE_MESSAGES_SQL + """
SELECT reason, CAST(NULL AS VARCHAR) AS detail, CAST(count(*) AS BIGINT) AS messages FROM rejected GROUP BY reason
UNION ALL
SELECT 'missing_features' AS reason, f AS detail, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT unnest(missing_features) AS f FROM rejected) GROUP BY f
"""

ERROR_TOTAL_SQL = FEATURE_MESSAGES_SQL + "SELECT CAST(count(*) AS BIGINT) AS errors FROM rejected"

VALIDATED_REQUESTS_SQL = """
WITH parsed AS (SELECT request_id, TRY_CAST(body AS JSON) AS pj FROM scoring_requests),
obj AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS is_object FROM parsed),
j AS (SELECT request_id, is_object, CASE WHEN is_object THEN pj END AS j FROM obj),
typed AS (
    SELECT request_id, is_object,
           CASE WHEN json_type(j, '$.trans_date_trans_time') = 'VARCHAR'
                 AND regexp_full_match(j->>'$.trans_date_trans_time',
                     '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?')
                THEN TRY_CAST(j->>'$.trans_date_trans_time' AS TIMESTAMPTZ) END AS ts,
           CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN j->>'$.category' END AS category,
           CASE WHEN json_type(j, '$.amt') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
                THEN TRY_CAST(j->>'$.amt' AS DOUBLE) END AS amt,
           CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN j->>'$.gender' END AS gender,
           CASE WHEN json_type(j, '$.city_pop') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.city_pop' AS BIGINT)
                WHEN json_type(j, '$.city_pop') = 'DOUBLE'
                     AND CAST(j->>'$.city_pop' AS DOUBLE) = floor(CAST(j->>'$.city_pop' AS DOUBLE))
                THEN TRY_CAST(CAST(j->>'$.city_pop' AS DOUBLE) AS BIGINT)
                WHEN json_type(j, '$.city_pop') = 'VARCHAR' AND regexp_full_match(j->>'$.city_pop', '[+-]?[0-9]+')
                THEN TRY_CAST(j->>'$.city_pop' AS BIGINT) END AS city_pop,
           CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
                THEN TRY_CAST(j->>'$.lat' AS DOUBLE) END AS lat,
           CASE WHEN json_type(j, '$.long') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
                THEN TRY_CAST(j->>'$.long' AS DOUBLE) END AS long,
           CASE WHEN json_type(j, '$.dob') = 'VARCHAR' AND regexp_full_match(j->>'$.dob', '\\d{4}-\\d{2}-\\d{2}')
                THEN TRY_CAST(j->>'$.dob' AS DATE) END AS dob,
           CASE WHEN json_type(j, '$.merch_lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
                THEN TRY_CAST(j->>'$.merch_lat' AS DOUBLE) END AS merch_lat,
           CASE WHEN json_type(j, '$.merch_long') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')
                THEN TRY_CAST(j->>'$.merch_long' AS DOUBLE) END AS merch_long
    FROM j),
checks AS (
    SELECT *,
           coalesce(ts IS NOT NULL, false) AS ok_ts,
           coalesce(length(category) >= 1, false) AS ok_category,
           coalesce(isfinite(amt) AND amt >= 0, false) AS ok_amt,
           coalesce(gender IN ('M', 'F'), false) AS ok_gender,
           coalesce(city_pop >= 0, false) AS ok_city_pop,
           coalesce(isfinite(lat) AND lat BETWEEN -90 AND 90, false) AS ok_lat,
           coalesce(isfinite(long) AND long BETWEEN -180 AND 180, false) AS ok_long,
           coalesce(dob IS NOT NULL, false) AS ok_dob,
           coalesce(isfinite(merch_lat) AND merch_lat BETWEEN -90 AND 90, false) AS ok_merch_lat,
           coalesce(isfinite(merch_long) AND merch_long BETWEEN -180 AND 180, false) AS ok_merch_long
    FROM typed),
validated AS (
    SELECT request_id,
           CASE WHEN NOT is_object THEN ['body']
                ELSE list_filter([CASE WHEN NOT ok_ts THEN 'trans_date_trans_time' END,
                                  CASE WHEN NOT ok_category THEN 'category' END,
                                  CASE WHEN NOT ok_amt THEN 'amt' END,
                                  CASE WHEN NOT ok_gender THEN 'gender' END,
                                  CASE WHEN NOT ok_city_pop THEN 'city_pop' END,
                                  CASE WHEN NOT ok_lat THEN 'lat' END,
                                  CASE WHEN NOT ok_long THEN 'long' END,
                                  CASE WHEN NOT ok_dob THEN 'dob' END,
                                  CASE WHEN NOT ok_merch_lat THEN 'merch_lat' END,
                                  CASE WHEN NOT ok_merch_long THEN 'merch_long' END], lambda x: x IS NOT NULL) END
               AS errors,
           CASE WHEN ok_ts THEN ts END AS trans_date_trans_time,
           CASE WHEN ok_category THEN category END AS category,
           CASE WHEN ok_amt THEN amt END AS amt,
           CASE WHEN ok_gender THEN gender END AS gender,
           CASE WHEN ok_city_pop THEN city_pop END AS city_pop,
           CASE WHEN ok_lat THEN lat END AS lat,
           CASE WHEN ok_long THEN long END AS long,
           CASE WHEN ok_dob THEN dob END AS dob,
           CASE WHEN ok_merch_lat THEN merch_lat END AS merch_lat,
           CASE WHEN ok_merch_long THEN merch_long END AS merch_long
    FROM checks)
"""

VALIDATE_REQUESTS_SQL = VALIDATED_REQUESTS_SQL + "SELECT * FROM validated"

REQUEST_REJECTIONS_BY_RULE_SQL = VALIDATED_REQUESTS_SQL + """
SELECT rule, CAST(count(*) AS BIGINT) AS requests, count(*) / (SELECT count(*) FROM scoring_requests) AS share
FROM (SELECT unnest(errors) AS rule FROM validated) GROUP BY rule
"""

REQUEST_FEATURES_SQL = VALIDATED_REQUESTS_SQL + """,
geo AS (
    SELECT *, sin(radians(merch_lat - lat) / 2) ^ 2
              + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2 AS a,
           timezone('UTC', trans_date_trans_time) AS wall
    FROM validated WHERE len(errors) = 0)
SELECT request_id, amt, category, gender, city_pop,
       CAST(hour(wall) AS INTEGER) AS transaction_hour,
       CAST(isodow(wall) - 1 AS INTEGER) AS day_of_week,
       (CAST(wall AS DATE) - dob) / 365.25 AS customer_age,
       2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS merchant_distance_km
FROM geo
"""

ORACLES = {
    "decode_transaction_messages": DECODE_TRANSACTION_MESSAGES_SQL,
    "dedup_transaction_messages": DEDUP_TRANSACTION_MESSAGES_SQL,
    "feature_events_batch": FEATURE_EVENTS_BATCH_SQL,
    "replay_topic_head": REPLAY_TOPIC_HEAD_SQL,
    "require_features": REQUIRE_FEATURES_SQL,
    "split_feature_errors": SPLIT_FEATURE_ERRORS_SQL,
    "feature_errors_by_reason": FEATURE_ERRORS_BY_REASON_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "request_rejections_by_rule": REQUEST_REJECTIONS_BY_RULE_SQL,
    "request_features": REQUEST_FEATURES_SQL,
}
