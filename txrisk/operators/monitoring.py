"""Monitoring panel numbers computed from the stored predictions.

Each panel is an aggregation over the prediction rows (or the rejected
feature messages); all run as partial + final hash aggregations, and the
same functions run on a stream in ``complete`` mode where Spark allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions import features as fx
from txrisk.operators.ordering import running_sums


def prediction_total(log: DataFrame) -> DataFrame:
    """Number of scorings, every row counting."""
    return log.agg(F.count(F.lit(1)).cast("bigint").alias("predictions"))


def predictions_by_class(log: DataFrame) -> DataFrame:
    """Predictions per stored class; both labels always present."""
    counts = log.agg(F.count_if(F.col("is_fraud")).alias("fraud"),
                     F.count_if(~F.col("is_fraud")).alias("legitimate"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("fraud").alias("prediction_label"),
                 F.coalesce(F.col("fraud"), F.lit(0)).cast("bigint").alias("predictions")),
        F.struct(F.lit("legitimate").alias("prediction_label"),
                 F.coalesce(F.col("legitimate"), F.lit(0)).cast("bigint").alias("predictions")),
    )).alias("x")).select("x.*")


def outcome_counts(log: DataFrame) -> DataFrame:
    """Labelled scorings by actual and stored predicted class."""
    a, p = F.col("actual_is_fraud"), F.col("is_fraud")
    out = log.agg(
        F.count_if((a == 0) & ~p).alias("true_negatives"),
        F.count_if((a == 0) & p).alias("false_positives"),
        F.count_if((a == 1) & ~p).alias("false_negatives"),
        F.count_if((a == 1) & p).alias("true_positives"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns])


def average_score(log: DataFrame) -> DataFrame:
    """Mean fraud score; null without rows."""
    return log.agg(F.avg("fraud_score").alias("average_score"))


def model_info(log: DataFrame) -> DataFrame:
    """Distinct (model_name, model_alias) pairs, each with value 1."""
    return log.select("model_name", "model_alias").distinct().withColumn("value", F.lit(1))


def cumulative_histogram(df: DataFrame, value: str, bounds: Sequence[float], groups: Sequence[str] = (),
                         prefix: str = "score") -> DataFrame:
    """Cumulative bucket counts (value <= le) per bound, with sum and count.

    One aggregation computes every bucket as a ``count_if``; the buckets are
    then stacked into rows. Not ``width_bucket``: bounds are uneven and a
    value equal to a bound belongs to it.
    """
    aggs = [F.count_if(F.col(value) <= F.lit(float(b))).alias(f"_b{i}") for i, b in enumerate(bounds)]
    aggs += [F.coalesce(F.sum(value), F.lit(0.0)).alias(f"{prefix}_sum"),
             F.count(F.col(value)).alias(f"{prefix}_count")]
    counts = df.groupBy(*groups).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(b)).alias("le"),
                              F.coalesce(F.col(f"_b{i}"), F.lit(0)).cast("bigint").alias("bucket_count"))
                     for i, b in enumerate(bounds)])
    return counts.select(*groups, F.explode(rows).alias("x"), f"{prefix}_sum",
                         F.coalesce(F.col(f"{prefix}_count"), F.lit(0)).cast("bigint").alias(f"{prefix}_count")
                         ).select(*groups, "x.le", "x.bucket_count", f"{prefix}_sum", f"{prefix}_count")


def score_histogram(log: DataFrame, bounds: Sequence[float] = config.SCORE_BUCKETS,
                    groups: Sequence[str] = ()) -> DataFrame:
    return cumulative_histogram(log, "fraud_score", bounds, groups, "score")


def latency_histogram(log: DataFrame, bounds: Sequence[float] = config.LATENCY_BUCKETS,
                      groups: Sequence[str] = ("scorer_id",)) -> DataFrame:
    return cumulative_histogram(log, "latency_seconds", bounds, groups, "latency")


def histogram_quantile(hist: DataFrame, q: float = 0.95, groups: Sequence[str] = ()) -> DataFrame:
    """Quantile interpolated from cumulative buckets, summed over everything
    but ``groups``.

    rank = q * total; in the first bucket reaching it the result is
    lower + (upper - lower) * (rank - below) / (in bucket); in the +Infinity
    bucket it is the highest finite bound. Null without observations. The
    input has one row per (group, bound): its size is fixed by the bounds and
    the number of groups, never by the data.
    """
    summed = hist.groupBy(*groups, "le").agg(F.sum("bucket_count").alias("c"))
    by_le = Window.partitionBy(*groups).orderBy("le")
    whole = Window.partitionBy(*groups)
    steps = summed.select(
        *groups, "le", "c",
        F.coalesce(F.lag("le").over(by_le), F.lit(0.0)).alias("lower"),
        F.coalesce(F.lag("c").over(by_le), F.lit(0)).alias("c_prev"),
        F.max("c").over(whole).alias("total"),
        F.max(F.when(F.col("le") != F.lit(float("inf")), F.col("le"))).over(whole).alias("top_finite"),
    ).withColumn("rank", F.lit(float(q)) * F.col("total"))
    first_hit = Window.partitionBy(*groups).orderBy("le")
    hit = (steps.filter(F.col("c") >= F.col("rank"))
           .withColumn("_n", F.row_number().over(first_hit)).filter(F.col("_n") == 1))
    value = (F.when(F.col("total") <= 0, F.lit(None).cast("double"))
             .when(F.col("le") == F.lit(float("inf")), F.col("top_finite"))
             .otherwise(F.col("lower") + (F.col("le") - F.col("lower"))
                        * F.try_divide(F.col("rank") - F.col("c_prev"), (F.col("c") - F.col("c_prev")).cast("double"))))
    result = hit.select(*groups, value.alias("latency_seconds"))
    if groups:
        return result.select(*groups, F.lit(float(q)).alias("quantile"), "latency_seconds")
    one = hist.sparkSession.range(1).select(F.lit(float(q)).alias("quantile"))
    return one.join(result, how="left")


def quantile_from_buckets(bounds: Sequence[float], counts: Sequence[Column], q: float) -> Column:
    """The bucket-interpolated ``q`` quantile (see :func:`histogram_quantile`)
    from cumulative bucket counts given as columns of one row, ``bounds``
    ascending with +Infinity last."""
    les = F.array(*[F.lit(float(b)) for b in bounds])
    cums = F.array(*[c.cast("double") for c in counts])
    total = counts[-1].cast("double")
    rank = F.lit(float(q)) * total
    idx = F.array_position(F.transform(cums, lambda c: c >= rank), True).cast("int")
    le_i, c_i = F.element_at(les, idx), F.element_at(cums, idx)
    lower = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(les, F.greatest(idx - 1, F.lit(1))))
    c_prev = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(cums, F.greatest(idx - 1, F.lit(1))))
    top_finite = max(b for b in bounds if b != float("inf"))
    return (F.when(total <= 0, F.lit(None).cast("double"))
            .when(le_i == F.lit(float("inf")), F.lit(float(top_finite)))
            .otherwise(lower + (le_i - lower) * F.try_divide(rank - c_prev, c_i - c_prev)))


def latency_p95(log: DataFrame, q: float = 0.95, bounds: Sequence[float] = config.LATENCY_BUCKETS) -> DataFrame:
    """The P95 Scoring Latency panel: buckets of all scorers summed, then
    interpolated. One aggregation: summing per-scorer cumulative counts is
    counting all rows per bound."""
    counts = log.agg(*[F.count_if(F.col("latency_seconds") <= F.lit(float(b))).alias(f"_l{i}")
                       for i, b in enumerate(bounds)])
    value = quantile_from_buckets(bounds, [F.coalesce(F.col(f"_l{i}"), F.lit(0)) for i in range(len(bounds))], q)
    return counts.select(F.lit(float(q)).alias("quantile"), value.alias("latency_seconds"))


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per scorer and over all rows.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1 / accuracy), merged across tasks. The overall row comes from a
    global aggregation, so it exists (with 0 rows) even on empty input.
    """
    def summary(df: DataFrame) -> list:
        pct = F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy)
        return [F.count(F.lit(1)).cast("bigint").alias("rows"), pct.alias("p")]

    per_scorer = log.groupBy("scorer_id").agg(*summary(log))
    overall = log.agg(*summary(log)).select(F.lit("all").alias("scorer_id"), "rows", "p")
    both = per_scorer.unionByName(overall)
    return both.select("scorer_id", "rows", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                       F.col("p")[2].alias("p99"))


def prediction_volume(log: DataFrame, step_seconds: int = 5) -> DataFrame:
    """Cumulative predictions per class at every epoch-aligned step from the
    first to the last scoring, empty steps included.

    The step grid is generated with ``spark.range`` (distributed), counts per
    (step, class) come from one aggregation, and cumulative sums use the
    bucketed running sum, so no step is a single-task window over all steps.
    """
    spark = log.sparkSession
    micros = F.unix_micros(fx.iso_instant(F.col("scored_at")))
    step_us = step_seconds * 1_000_000
    counted = log.select(F.floor(micros / F.lit(step_us)).cast("bigint").alias("step"),
                         F.col("is_fraud")).filter(F.col("step").isNotNull())
    per_step = counted.groupBy("step").agg(F.count_if(F.col("is_fraud")).alias("fraud"),
                                           F.count_if(~F.col("is_fraud")).alias("legitimate"))
    span = per_step.agg(F.min("step").alias("lo"), F.max("step").alias("hi")).collect()[0]
    if span["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp, prediction_label string, "
                                         "cumulative_predictions bigint")
    lo, hi = int(span["lo"]), int(span["hi"])
    steps = spark.range(lo, hi + 1).select(F.col("id").alias("step"))
    full = steps.join(per_step, "step", "left").fillna(0, ["fraud", "legitimate"])
    cum = running_sums(full, "step", ["fraud", "legitimate"], descending=False)
    start = F.timestamp_micros(F.col("step") * F.lit(step_us))
    return cum.select(start.alias("window_start"), F.explode(F.array(
        F.struct(F.lit("fraud").alias("prediction_label"), F.col("cum_fraud").alias("cumulative_predictions")),
        F.struct(F.lit("legitimate").alias("prediction_label"),
                 F.col("cum_legitimate").alias("cumulative_predictions")),
    )).alias("x")).select("window_start", "x.prediction_label",
                          F.col("x.cumulative_predictions").cast("bigint").alias("cumulative_predictions"))


def dashboard(log: DataFrame, rejected: DataFrame, q: float = 0.95) -> DataFrame:
    """Every panel number in one row, from one pass over the predictions
    (counts, average, active models and the latency buckets of the p95
    together) plus one over the rejected messages."""
    a, p = F.col("actual_is_fraud"), F.col("is_fraud")
    bounds = config.LATENCY_BUCKETS
    panel = log.agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(p).alias("fraud_detected"),
        F.count_if(~p).alias("legitimate"),
        F.count_if((a == 0) & p).alias("false_positives"),
        F.count_if((a == 1) & ~p).alias("false_negatives"),
        F.avg("fraud_score").alias("average_score"),
        F.count_distinct(F.struct("model_name", "model_alias")).alias("active_models"),
        *[F.count_if(F.col("latency_seconds") <= F.lit(float(b))).alias(f"_l{i}") for i, b in enumerate(bounds)],
    )
    panel = panel.withColumn("p95_latency_seconds", quantile_from_buckets(
        bounds, [F.coalesce(F.col(f"_l{i}"), F.lit(0)) for i in range(len(bounds))], q))
    errors = rejected.agg(F.count(F.lit(1)).alias("errors"))
    out = panel.crossJoin(errors)
    counts = ("predictions", "fraud_detected", "legitimate", "false_positives", "false_negatives")
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "average_score", F.col("errors").cast("bigint").alias("errors"),
                      "p95_latency_seconds", F.col("active_models").cast("bigint").alias("active_models"))


def latency_by_model(log: DataFrame, q: float = 0.95, bounds: Sequence[float] = config.LATENCY_BUCKETS
                     ) -> DataFrame:
    """Per (model, alias): scorings, mean latency and the bucket-interpolated
    ``q`` latency over all its replicas, to compare serving cost of models."""
    groups = ("model_name", "model_alias")
    hist = cumulative_histogram(log, "latency_seconds", bounds, groups, "latency")
    pq = histogram_quantile(hist, q, groups).select(*groups, F.col("latency_seconds").alias("p95_latency_seconds"))
    stats = log.groupBy(*groups).agg(F.count(F.lit(1)).alias("predictions"),
                                     F.avg("latency_seconds").alias("mean_latency_seconds"))
    return stats.join(pq, list(groups), "left").select(
        *groups, F.col("predictions").cast("bigint").alias("predictions"), "mean_latency_seconds",
        "p95_latency_seconds")


def quality_by_threshold(log: DataFrame) -> DataFrame:
    """Per (model, threshold in force): labelled scorings, confusion counts of
    the stored decisions, precision and recall - how each threshold change
    moved live quality. Every labelled row counts, repeats included."""
    a, p = F.col("actual_is_fraud"), F.col("is_fraud")
    counts = log.filter(a.isin(0, 1)).groupBy("model_name", "decision_threshold").agg(
        F.min(fx.iso_instant(F.col("scored_at"))).alias("first_scored"),
        F.max(fx.iso_instant(F.col("scored_at"))).alias("last_scored"),
        F.count(F.lit(1)).alias("labelled"),
        F.count_if((a == 0) & ~p).alias("tn"), F.count_if((a == 0) & p).alias("fp"),
        F.count_if((a == 1) & ~p).alias("fn"), F.count_if((a == 1) & p).alias("tp"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "model_name", "decision_threshold", "first_scored", "last_scored",
        *[F.col(c).cast("bigint").alias(c) for c in ("labelled", "tn", "fp", "fn", "tp")],
        F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp)).alias("precision"),
        F.when(tp + fn == 0, F.lit(0.0)).otherwise(tp / (tp + fn)).alias("recall"))


def prediction_counts(log: DataFrame, groups: Sequence[str] = ("model_name", "model_alias")) -> DataFrame:
    """Running counters per model: predictions, classes, false positives and
    negatives, score and latency sums. Works on a stream in complete mode."""
    a, p = F.col("actual_is_fraud"), F.col("is_fraud")
    return log.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(p).alias("fraud_detected"),
        F.count_if(~p).alias("legitimate"),
        F.count_if((a == 0) & p).alias("false_positives"),
        F.count_if((a == 1) & ~p).alias("false_negatives"),
        F.sum("fraud_score").alias("score_sum"),
        F.sum("latency_seconds").alias("latency_sum"),
    )


