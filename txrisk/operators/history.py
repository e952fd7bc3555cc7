"""Monitoring figures over time: the panels at each step of a range, and hourly alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions import features as fx
from txrisk.operators.monitoring import quantile_from_buckets
from txrisk.operators.ordering import running_sums

HOUR = 3600
PANELS = ("window_start timestamp, fraud_detected bigint, legitimate bigint, false_positives bigint, "
          "false_negatives bigint, average_score double, errors bigint, p95_latency_seconds double")


def step_of(instant: Column, seconds: int) -> Column:
    """The number of whole steps of ``seconds`` between the Unix epoch and ``instant``."""
    return F.floor(F.unix_micros(instant) / F.lit(seconds * 1_000_000)).cast("bigint")


def latency_counts() -> list[Column]:
    """Aggregates: cumulative latency buckets."""
    return [F.count_if(F.col("latency_seconds") <= F.lit(float(b))).alias(f"_l{i}")
            for i, b in enumerate(config.LATENCY_BUCKETS)]


def panel_history(log: DataFrame, rejected: DataFrame, end: dt.datetime | None = None,
                  span: dt.timedelta = dt.timedelta(hours=6), step_seconds: int = 5) -> DataFrame:
    """Every panel as it stood at the end of each step, from the step that holds
    ``end - span`` to the one that holds ``end`` (a time in UTC; by default the
    latest scoring).

    Rows are first counted per step, all earlier ones in the first step, so
    what is summed up in order has a row per step, however large the log is. No
    rows come back if the log is empty and no end is given.
    """
    spark = log.sparkSession
    timed = log.withColumn("_at", fx.iso_instant(F.col("scored_at")))
    if end is None:
        last = timed.agg(F.unix_micros(F.max("_at"))).first()[0]
    else:
        last = int(end.replace(tzinfo=end.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    if last is None:
        return spark.createDataFrame([], PANELS)
    size = step_seconds * 1_000_000
    first_step, last_step = (last - span // dt.timedelta(microseconds=1)) // size, last // size

    def per_step(rows: DataFrame, at: str, aggregates: list[Column]) -> DataFrame:
        placed = rows.withColumn("step", step_of(F.col(at), step_seconds)).filter(F.col("step") <= last_step)
        return placed.groupBy(F.greatest("step", F.lit(first_step)).alias("step")).agg(*aggregates)

    actual, fraud = F.col("actual_is_fraud"), F.col("is_fraud")
    scored = per_step(timed, "_at", [
        F.count_if(fraud).alias("fraud_detected"), F.count_if(~fraud).alias("legitimate"),
        F.count_if((actual == 0) & fraud).alias("false_positives"), F.count_if((actual == 1) & ~fraud).alias("false_negatives"),
        F.sum("fraud_score").alias("_score"), F.count("fraud_score").alias("_scores"), *latency_counts()])
    errors = per_step(rejected, "broker_time", [F.count(F.lit(1)).alias("errors")])
    steps = spark.range(first_step, last_step + 1).select(F.col("id").alias("step"))
    full = steps.join(scored, "step", "left").join(errors, "step", "left").fillna(0)
    sums = running_sums(full, "step", full.columns[1:], descending=False, prefix="sum_")
    p95 = quantile_from_buckets(config.LATENCY_BUCKETS, [F.col(f"sum__l{i}") for i in range(len(config.LATENCY_BUCKETS))], 0.95)
    return sums.select(
        F.timestamp_micros(F.col("step") * size).alias("window_start"),
        *[F.col(f"sum_{c}").alias(c) for c in ("fraud_detected", "legitimate", "false_positives", "false_negatives")],
        F.try_divide("sum__score", "sum__scores").alias("average_score"), F.col("sum_errors").alias("errors"),
        p95.alias("p95_latency_seconds"))


def hourly_alerts(log: DataFrame, tagged: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """The three alert rules for every hour from the first to the last message or scoring.

    ``tagged`` has all feature messages with ``reason``, null for those that could
    be scored. ``errors`` is the share of rejected messages, ``latency`` the p95 of
    the scoring latency, ``fraud_volume`` the fraud decisions of the hour against
    the hourly mean of the 24 hours before. A value is null where there is
    nothing to divide by, and the last one also in the first 24 hours.

    Each hour hands its fraud decisions on to the 24 hours after it, so that they
    can be summed by hour like everything else.
    """
    limits = {**config.ALERT_LIMITS, **(limits or {})}
    spark = log.sparkSession
    scored = log.groupBy(step_of(fx.iso_instant(F.col("scored_at")), HOUR).alias("hour")).agg(
        F.count_if("is_fraud").alias("fraud"), *latency_counts())
    sent = tagged.groupBy(step_of(F.col("broker_time"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("reason").alias("rejected"))
    ends = scored.select("hour").union(sent.select("hour")).agg(F.min("hour"), F.max("hour")).first()
    first, last = (0, -1) if ends[0] is None else ends
    before = scored.select("fraud", F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + 24)).alias("hour")).groupBy(
        "hour").agg(F.sum("fraud").alias("before"))
    hours = spark.range(first, last + 1).select(F.col("id").alias("hour"))
    full = hours.join(scored, "hour", "left").join(sent, "hour", "left").join(before, "hour", "left")
    buckets = [F.coalesce(F.col(f"_l{i}"), F.lit(0)) for i in range(len(config.LATENCY_BUCKETS))]
    values = {"errors": F.try_divide("rejected", "messages"), "latency": quantile_from_buckets(config.LATENCY_BUCKETS, buckets, 0.95),
              "fraud_volume": F.when(F.col("hour") >= first + 24, F.try_divide(24 * F.coalesce("fraud", F.lit(0)), F.col("before")))}
    rules = full.select(F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value"), F.lit(float(limits[rule])).alias("limit_value"))
        for rule, value in values.items()])).alias("r")).select("hour", "r.*")
    return rules.withColumn("firing", F.coalesce(F.col("value") > F.col("limit_value"), F.lit(False)))
