"""Batch scoring of raw requests and replay publishing."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import events as ev
from txrisk.operators import sampling
from txrisk.operators import training as tr
from txrisk.operators import validation as va
from txrisk.operators.features import feature_columns
from txrisk.plans.message_jobs import valid_request_features
from txrisk.plans.model_jobs import champion
from txrisk.plans.stream_jobs import outputs, read_output
from txrisk.session import use_utc, work_dir
from txrisk.sources.tables import read_table, table_path
from txrisk.sources.topics import Topic, read_topic_stream, write_messages
from txrisk.streaming import pipelines as sp

RESPONSE_COLUMNS = ("request_id", "fraud_score", "is_fraud", "decision_threshold", "model_name", "model_alias",
                    "errors")


def score_valid_requests(validated: DataFrame, model, entry: dict) -> DataFrame:
    """Responses for requests without errors, nulls beside rejected ones.

    The plan is a filter, a projection and the model's row-wise transform on
    each side of a union: no shuffle.
    """
    ok = validated.filter(F.size("errors") == 0)
    feats = ok.select("request_id", "errors", *feature_columns(F.col("trans_date_trans_time"), F.col("dob")))
    scored = tr.score(model, feats)
    threshold = F.lit(float(entry["decision_threshold"]))
    responses = scored.select(
        "request_id", F.col("fraud_score").cast("double").alias("fraud_score"),
        (F.col("fraud_score") >= threshold).alias("is_fraud"), threshold.alias("decision_threshold"),
        F.lit(entry["model_name"]).alias("model_name"), F.lit(entry["alias"]).alias("model_alias"), "errors")
    rejected = validated.filter(F.size("errors") > 0).select(
        "request_id", F.lit(None).cast("double").alias("fraud_score"), F.lit(None).cast("boolean").alias("is_fraud"),
        F.lit(None).cast("double").alias("decision_threshold"), F.lit(None).cast("string").alias("model_name"),
        F.lit(None).cast("string").alias("model_alias"), "errors")
    return responses.unionByName(rejected)


def score_requests(spark: SparkSession, data_dir: str, saved_model: str | None = None) -> DataFrame:
    """Validate and score a batch of raw requests with the champion model, or the one in folder ``saved_model``.

    Rejected requests are also written, with their errors, as their own table
    under the job's work folder.
    """
    use_utc(spark)
    model, entry = champion(spark, data_dir, saved=saved_model)
    validated = va.validate_requests(read_table(spark, data_dir, "scoring_requests")).persist()
    validated.filter(F.size("errors") > 0).select("request_id", "errors").write.mode("overwrite").parquet(
        f"{work_dir(spark, 'score_requests')}/rejected")
    return score_valid_requests(validated, model, entry)


def baseline_formula() -> Column:
    """A fraud score from the amount and the hour alone: large amounts at night look like fraud."""
    night = F.when((F.col("transaction_hour") >= 22) | (F.col("transaction_hour") < 4), 2.5).otherwise(0.0)
    return 1 / (1 + F.exp(6 - 0.03 * F.col("amt") - night))


def score_with_formula(spark: SparkSession, data_dir: str, formula: Column | None = None,
                       threshold: float = config.BOOSTED_THRESHOLD) -> DataFrame:
    """Feature messages, read as a stream, and valid requests, scored by a ``formula`` over the eight features.

    No model and no registry is needed. Each formula and threshold keeps its own place in the topic.
    """
    use_utc(spark)
    formula = baseline_formula() if formula is None else formula
    key = hashlib.sha1(f"{formula}|{threshold!r}".encode()).hexdigest()[:12]
    topic = table_path(data_dir, "feature_messages")
    out = outputs(spark, f"formula_{key}", topic)
    entry = {"decision_threshold": threshold, "model_name": "formula", "alias": None}
    sp.run_to_end([sp.start_scoring_stream(spark, read_topic_stream(spark, Topic.files(topic)), formula, entry, out)])
    messages = read_output(spark, out.table("predictions"), "event_id string, partition int, offset bigint, fraud_score double")
    requests = tr.score(formula, valid_request_features(va.validate_requests(read_table(spark, data_dir, "scoring_requests"))))
    both = messages.select(F.lit("message").alias("source"), F.col("event_id").alias("id"), "partition", "offset", "fraud_score").union(
        requests.select(F.lit("request"), "request_id", F.lit(None).cast("int"), F.lit(None).cast("bigint"), "fraud_score"))
    limit = F.lit(float(threshold))
    return both.withColumns({"is_fraud": F.col("fraud_score") >= limit, "decision_threshold": limit})


def publish_balanced_sample(spark: SparkSession, data_dir: str, count: int = 10, seed: int | str | None = None,
                            topic: Topic | None = None) -> DataFrame:
    """Draw an exact class-balanced sample of holdout transactions, shuffle it
    and publish it as keyed JSON transaction events; returns the messages.

    The write fails the job if any message is not delivered.
    """
    use_utc(spark)
    seed = random.randrange(2**31) if seed is None else seed
    txns = read_table(spark, data_dir, "holdout_transactions").dropDuplicates(["trans_num"])
    sample = sampling.balanced_sample(txns, count, seed)
    shuffled = sampling.union_shuffle([sample], seed)
    events = ev.to_events(shuffled)
    names = [n for n, _ in ev.EVENT_FIELDS]
    messages = ev.encode_events(events, names).persist()
    topic = topic or Topic.files(f"{work_dir(spark, 'publish_balanced_sample')}/transactions")
    write_messages(messages, topic)
    return messages


