"""Jobs over the labelled transaction history (``train_transactions``,
``holdout_transactions``): loading, features, events and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import config
from txrisk.operators import events as ev
from txrisk.operators import sampling
from txrisk.operators.features import build_features as derive_features
from txrisk.session import use_utc
from txrisk.sources.tables import load_transactions as to_raw_schema
from txrisk.sources.tables import read_table


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training history in the raw transaction schema, personal columns dropped."""
    use_utc(spark)
    return to_raw_schema(read_table(spark, data_dir, "train_transactions"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features of every training transaction, copies kept."""
    use_utc(spark)
    return derive_features(read_table(spark, data_dir, "train_transactions"),
                           keep_before=["trans_num"], keep_after=["is_fraud"])


def transactions_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout transactions as twelve-field transaction events."""
    use_utc(spark)
    return ev.to_events(read_table(spark, data_dir, "holdout_transactions"))


def encode_feature_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout feature events as keyed JSON messages (nulls written as null)."""
    use_utc(spark)
    feats = derive_features(read_table(spark, data_dir, "holdout_transactions"),
                            keep_before=["trans_num"],
                            keep_after=["is_fraud"])
    feats = feats.withColumnRenamed("trans_num", "event_id").withColumnRenamed("is_fraud", "actual_is_fraud")
    return ev.encode_events(feats, ["event_id", *config.FEATURES, "actual_is_fraud"])


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = config.FIT_FRACTION) -> DataFrame:
    """Each distinct training transaction with its time position and part."""
    use_utc(spark)
    return sampling.chronological_split(read_table(spark, data_dir, "train_transactions"), fraction)


def split_class_balance(spark: SparkSession, data_dir: str, fraction: float = config.FIT_FRACTION) -> DataFrame:
    """Class counts and positive-class weight of the fit and validation parts."""
    use_utc(spark)
    split = sampling.chronological_split(read_table(spark, data_dir, "train_transactions"), fraction,
                                         keep=["is_fraud"])
    return sampling.class_balance(split, groups=["split"]).select(
        "split", "rows", "fraud", "legitimate", "scale_pos_weight")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and legitimate counts of the history and the positive-class weight."""
    use_utc(spark)
    txns = read_table(spark, data_dir, "train_transactions").select("trans_num", "is_fraud").dropDuplicates(
        ["trans_num"])
    return sampling.class_balance(txns).select("fraud", "legitimate", "scale_pos_weight")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-class training weights of every transaction."""
    use_utc(spark)
    txns = read_table(spark, data_dir, "train_transactions").select("trans_num", "is_fraud").dropDuplicates(
        ["trans_num"])
    return sampling.with_class_weights(txns).select("trans_num", "is_fraud", "balanced_weight", "pos_weight")


def balanced_sample(spark: SparkSession, data_dir: str, count: int = 10, seed: int | str | None = None
                    ) -> DataFrame:
    """An exact class-balanced random sample of holdout transactions."""
    use_utc(spark)
    txns = read_table(spark, data_dir, "holdout_transactions").dropDuplicates(["trans_num"])
    return sampling.balanced_sample(txns, count, seed).select("trans_num", "is_fraud")


# Reference SQL (DuckDB, tables as views) stating what the jobs above return.

LOAD_TRANSACTIONS_SQL = """
SELECT trans_num AS event_id, trans_date_trans_time, category, amt, gender, city_pop, lat, long, dob,
       merch_lat, merch_long, is_fraud AS actual_is_fraud
FROM train_transactions
"""

BUILD_FEATURES_SQL = """
WITH t AS (
    SELECT *, sin(radians(merch_lat - lat) / 2) ^ 2
              + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2 AS a
    FROM train_transactions)
SELECT trans_num, amt, category, gender, city_pop,
       CAST(hour(trans_date_trans_time) AS INTEGER) AS transaction_hour,
       CAST(isodow(trans_date_trans_time) - 1 AS INTEGER) AS day_of_week,
       (CAST(trans_date_trans_time AS DATE) - dob) / 365.25 AS customer_age,
       2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS merchant_distance_km,
       is_fraud
FROM t
"""

TRANSACTIONS_TO_EVENTS_SQL = """
SELECT trans_num AS event_id, strftime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS trans_date_trans_time,
       category, amt, gender, city_pop, lat, long, strftime(dob, '%Y-%m-%d') AS dob, merch_lat, merch_long,
       is_fraud AS actual_is_fraud
FROM holdout_transactions
"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT trans_num, trans_date_trans_time FROM train_transactions),
p AS (SELECT trans_num, trans_date_trans_time,
             CAST(row_number() OVER (ORDER BY trans_date_trans_time, trans_num) AS BIGINT) AS position,
             count(*) OVER () AS n
      FROM d)
SELECT trans_num, trans_date_trans_time, position,
       CASE WHEN position <= floor(n * 0.8) THEN 'fit' ELSE 'validation' END AS split
FROM p
"""

SPLIT_CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT trans_num, trans_date_trans_time, is_fraud FROM train_transactions),
p AS (SELECT *, row_number() OVER (ORDER BY trans_date_trans_time, trans_num) AS position, count(*) OVER () AS n
      FROM d),
s AS (SELECT CASE WHEN position <= floor(n * 0.8) THEN 'fit' ELSE 'validation' END AS split, is_fraud FROM p)
SELECT split, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud,
       CAST(count(*) FILTER (WHERE is_fraud = 0) AS BIGINT) AS legitimate,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE is_fraud = 0) / count(*) FILTER (WHERE is_fraud = 1) END
           AS scale_pos_weight
FROM s GROUP BY split
"""

CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT trans_num, is_fraud FROM train_transactions)
SELECT CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud,
       CAST(count(*) FILTER (WHERE is_fraud = 0) AS BIGINT) AS legitimate,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE is_fraud = 0) / count(*) FILTER (WHERE is_fraud = 1) END
           AS scale_pos_weight
FROM d
"""

CLASS_WEIGHTS_SQL = """
WITH d AS (SELECT DISTINCT trans_num, is_fraud FROM train_transactions),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f,
             count(*) FILTER (WHERE is_fraud = 0) AS l FROM d)
SELECT trans_num, is_fraud,
       n / (2.0 * CASE WHEN is_fraud = 1 THEN f ELSE l END) AS balanced_weight,
       CASE WHEN is_fraud = 1 THEN l / f ELSE 1.0 END AS pos_weight
FROM d, t
"""

ORACLES = {
    "load_transactions": LOAD_TRANSACTIONS_SQL,
    "build_features": BUILD_FEATURES_SQL,
    "transactions_to_events": TRANSACTIONS_TO_EVENTS_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "split_class_balance": SPLIT_CLASS_BALANCE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
}
