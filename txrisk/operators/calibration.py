"""Fraud probabilities from uncalibrated scores, by isotonic regression.

The probability is the non-decreasing function of the score that fits the labels
best. It is found by pooling neighbours: as long as a step is not higher than the
one before, the two become one with their common share of fraud. Steps pooled
within a range of scores can be pooled further with those of other ranges, so the
labelled events are pooled where they lie, and only the steps left meet in one
task per model version. As all labels are 0 or 1, n events leave at most
about n^(2/3) steps of rising share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import features as fx
from txrisk.operators.ordering import default_buckets

VERSION = ("model_name", "decision_threshold")
STEPS = "model_name string, decision_threshold double, from_score double, fraud bigint, events bigint"
GRID = 1024


def pool(steps: Iterable[tuple]) -> list[tuple]:
    """Pools ``(from_score, fraud, events)`` in order of score until the share of fraud rises from step to step."""
    out: list[tuple] = []
    for start, fraud, events in steps:
        while out and out[-1][1] * events >= fraud * out[-1][2]:
            start, before, n = out.pop()
            fraud, events = before + fraud, n + events
        out.append((start, fraud, events))
    return out


def pool_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools each version's steps within a task whose rows are sorted by version and score."""
    version, left = None, []
    for batch in batches:
        for key, part in batch.groupby(list(VERSION), sort=False):
            if key != version and left:
                yield frame(version, left)
                left = []
            version = key
            left = pool([*left, *zip(part["from_score"].tolist(), part["fraud"].tolist(), part["events"].tolist())])
    if left:
        yield frame(version, left)


def frame(version: tuple, steps: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame([(*version, *s) for s in steps], columns=[*VERSION, "from_score", "fraud", "events"])


def pool_version(version: tuple, steps: pd.DataFrame) -> pd.DataFrame:
    rows = steps.sort_values("from_score")
    return frame(version, pool(zip(rows["from_score"].tolist(), rows["fraud"].tolist(), rows["events"].tolist())))


def fit_calibration(log: DataFrame) -> DataFrame:
    """The steps of each model version's calibration: ``from_score, fraud, events, fraud_probability``.

    A version is a model name with a decision threshold. Each labelled event counts
    once per version, at its earliest scoring; ties go to the lowest score and label.
    """
    first = log.filter(F.col("actual_is_fraud").isin(0, 1)).groupBy(*VERSION, "event_id").agg(F.min(F.struct(
        fx.iso_instant(F.col("scored_at")).alias("at"), "fraud_score", "actual_is_fraud")).alias("first"))
    counts = first.groupBy(*VERSION, F.col("first.fraud_score").alias("from_score")).agg(
        F.sum("first.actual_is_fraud").alias("fraud"), F.count(F.lit(1)).alias("events"))
    order = (*VERSION, "from_score")
    ranges = counts.repartitionByRange(default_buckets(log), *order).sortWithinPartitions(*order)
    steps = ranges.mapInPandas(pool_sorted, STEPS).groupBy(*VERSION).applyInPandas(pool_version, STEPS)
    return steps.withColumn("fraud_probability", F.col("fraud") / F.col("events"))


def calibrate(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Adds ``fraud_probability``: that of the highest step not above the score, or of the lowest step.

    It is null for versions without a calibration. Steps and scores meet by cells of a grid
    over the scores, so a version with many events is spread over many tasks.
    """
    def cell(score: Column) -> Column:
        return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)) * GRID).cast("int")

    by_score = Window.partitionBy(*VERSION).orderBy("from_score")
    first = F.row_number().over(by_score) == 1
    steps = calibration.select(
        *VERSION, F.when(first, float("-inf")).otherwise(F.col("from_score")).alias("low"),
        F.lead("from_score", 1).over(by_score).alias("high"), "fraud_probability")
    steps = steps.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    s, c = scores.withColumn("cell", cell(F.col("fraud_score"))).alias("s"), steps.alias("c")
    met = [F.col(f"s.{k}") == F.col(f"c.{k}") for k in (*VERSION, "cell")]
    inside = (F.col("s.fraud_score") >= F.col("c.low")) & (F.col("c.high").isNull() | (F.col("s.fraud_score") < F.col("c.high")))
    return s.join(c, [*met, inside], "left").select(*[F.col(f"s.`{k}`") for k in scores.columns], "c.fraud_probability")
