"""Exact classification metrics over (score, label) tables.

Everything is derived from one table of per-score class counts: grouping by
score collapses ties (and a hot score) map-side, :func:`running_sums` turns
it into the cumulative counts of ``score >= t`` for every distinct t, and a
single aggregation over that yields confusion counts, ROC-AUC and average
precision together. No metric bins scores or samples rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions import features as fx
from txrisk.operators.ordering import running_sums

SCORE = "fraud_score"
LABEL = "actual_is_fraud"


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def first_scorings(log: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """One scoring per (groups, event_id): the earliest by scored_at (ISO text
    read as an instant), ties to the lower fraud_score.

    ``min(struct)`` in a hash aggregation keeps this skew-safe: repeated
    scorings of a hot event collapse in the partial aggregation before the
    shuffle.
    """
    first = F.min(F.struct(fx.iso_instant(F.col("scored_at")).alias("scored_ts"), F.col(SCORE),
                           F.col("is_fraud"), F.col(LABEL))).alias("first")
    return log.groupBy(*groups, "event_id").agg(first).select(*groups, "event_id", "first.*")


def first_labelled_scorings(log: DataFrame, groups: Sequence[str] = ("model_name",),
                            model: str | None = None) -> DataFrame:
    """:func:`first_scorings` of the labelled rows, of one ``model`` if it is named."""
    rows = log.filter(F.col(LABEL).isNotNull())
    if model is not None:
        rows = rows.filter(F.col("model_name") == F.lit(model))
    return first_scorings(rows, groups)


def confusion_counts(df: DataFrame, threshold: float | None = None, decision: str | None = None,
                     groups: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp of labelled rows; predicted fraud is ``score >= threshold``
    or, with ``decision``, that stored boolean column. Zeros when nothing matches."""
    pred = F.col(decision) if decision else F.col(SCORE) >= F.lit(float(threshold))
    actual = F.col(LABEL)
    aggs = [
        F.count_if((actual == 0) & ~pred).alias("tn"),
        F.count_if((actual == 0) & pred).alias("fp"),
        F.count_if((actual == 1) & ~pred).alias("fn"),
        F.count_if((actual == 1) & pred).alias("tp"),
    ]
    out = df.groupBy(*groups).agg(*aggs)
    return out.select(*groups, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("tn", "fp", "fn", "tp")])


def precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Adds precision, recall and F1 of the positive class; 0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns({
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    })


def score_counts(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row per (groups, distinct score): positives and negatives at that score."""
    return (df.filter(F.col(SCORE).isNotNull() & F.col(LABEL).isin(0, 1))
            .groupBy(*groups, SCORE)
            .agg(F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")))


def cumulative_counts(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per distinct score t: pos, neg, tp and fp (counts with score >= t) and
    the group totals P and N."""
    counts = score_counts(df, groups)
    cum = running_sums(counts, SCORE, ["pos", "neg"], groups=groups)
    cum = cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
    if not groups:
        totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                            F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
        return cum.crossJoin(F.broadcast(totals))
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals), list(groups))


def precision_recall_curve(df: DataFrame, groups: Sequence[str] = (), epsilon: float = config.F1_EPSILON
                           ) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` at every distinct score t.

    recall is tp / P (0 when P is 0) and f1 = 2pr / (p + r + epsilon). There is
    no row for the end point without a threshold.
    """
    cum = cumulative_counts(df, groups)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("P"))
    out = cum.select(*groups, F.col(SCORE).alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
                     F.col("fp").cast("bigint").alias("fp"), precision.alias("precision"),
                     recall.alias("recall"))
    return out.withColumn("f1", F.lit(2.0) * F.col("precision") * F.col("recall")
                          / (F.col("precision") + F.col("recall") + F.lit(epsilon)))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The curve point with the highest F1, ties to the lowest threshold.

    ``orderBy(...).limit(1)`` plans as a top-1 per task plus a merge; the
    curve is never sorted as a whole.
    """
    return curve.orderBy(F.desc("f1"), F.asc("threshold")).limit(1).select(
        "threshold", "precision", "recall", "f1")


def ranking_metrics(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """roc_auc (ties count half; null if a class is absent), average_precision
    (step-wise recall gain times precision; null without positives), positives
    and negatives, per group."""
    cum = cumulative_counts(df, groups)
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc_pairs"),
        F.sum(F.col("pos") * precision).alias("_ap_sum"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    return finish_ranking(agg, groups)


def finish_ranking(agg: DataFrame, groups: Sequence[str]) -> DataFrame:
    P = F.coalesce(F.col("P"), F.lit(0)).cast("bigint")
    N = F.coalesce(F.col("N"), F.lit(0)).cast("bigint")
    auc = F.when((P > 0) & (N > 0), F.col("_auc_pairs") / (P.cast("double") * N.cast("double")))
    ap = F.when(P > 0, F.col("_ap_sum") / P.cast("double"))
    return agg.select(*groups, auc.alias("roc_auc"), ap.alias("average_precision"),
                      P.alias("positives"), N.alias("negatives"))


def _global_agg(df: DataFrame, threshold: float | None = None) -> DataFrame:
    """One aggregation over the cumulative per-score table: the ranking sums,
    the class totals and, with a threshold, the confusion counts at it."""
    cum = cumulative_counts(df)
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    aggs = [
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc_pairs"),
        F.sum(F.col("pos") * precision).alias("_ap_sum"),
        F.max("P").alias("P"), F.max("N").alias("N"),
    ]
    if threshold is not None:
        above = F.col(SCORE) >= F.lit(float(threshold))
        aggs += [F.sum(F.when(above, F.col("pos"))).alias("_tp"), F.sum(F.when(above, F.col("neg"))).alias("_fp")]
    return cum.agg(*aggs)


def ranking_metrics_global(df: DataFrame) -> DataFrame:
    """:func:`ranking_metrics` without groups; always one row, also on empty input."""
    return finish_ranking(_global_agg(df), ())


def evaluate(df: DataFrame, threshold: float) -> DataFrame:
    """The evaluation report: threshold, precision, recall, f1, roc_auc,
    average_precision and confusion_matrix [[tn, fp], [fn, tp]].

    Confusion counts and ranking metrics come from one aggregation over the
    same per-score table, so the input is read and shuffled once and all
    figures describe the same rows.
    """
    agg = _global_agg(df, threshold)
    P = F.coalesce(F.col("P"), F.lit(0))
    N = F.coalesce(F.col("N"), F.lit(0))
    tp = F.coalesce(F.col("_tp"), F.lit(0))
    fp = F.coalesce(F.col("_fp"), F.lit(0))
    counts = agg.select("*", (N - fp).cast("bigint").alias("tn"), fp.cast("bigint").alias("fp"),
                        (P - tp).cast("bigint").alias("fn"), tp.cast("bigint").alias("tp"))
    return precision_recall_f1(finish_ranking(counts, ("tn", "fp", "fn", "tp"))).select(
        F.lit(float(threshold)).alias("decision_threshold"),
        "precision", "recall", "f1", "roc_auc", "average_precision",
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        "tn", "fp", "fn", "tp",
    )


def confusion_matrix(df: DataFrame, threshold: float) -> DataFrame:
    """tn, fp, fn, tp of ``fraud_score >= threshold`` against ``actual_is_fraud``."""
    return confusion_counts(df, threshold)


def roc_auc(df: DataFrame) -> DataFrame:
    """Exact ROC-AUC with ties counting half, null if a class is absent."""
    return ranking_metrics_global(df).select("roc_auc", "positives", "negatives")


def average_precision(df: DataFrame) -> DataFrame:
    """Step-wise average precision (not a trapezoidal area), null without positives."""
    return ranking_metrics_global(df).select("average_precision", "positives")


def grid_index(score: Column, steps: int) -> Column:
    """Largest k in [0, steps] with k / steps <= score (exact at the grid points)."""
    g = F.floor(score * steps).cast("int")
    g = F.when((g + 1).cast("double") / steps <= score, g + 1).otherwise(g)
    g = F.when(g.cast("double") / steps > score, g - 1).otherwise(g)
    return F.greatest(F.lit(0), F.least(F.lit(steps), g))


def threshold_grid(df: DataFrame, steps: int = 100) -> DataFrame:
    """Confusion counts and metrics at thresholds k / steps, k = 1 .. steps - 1.

    Rows are counted once into grid cells (at most steps + 1 groups, combined
    map-side); the cumulative counts are then taken over that fixed, tiny
    table, so the data is read once whatever the grid size.
    """
    spark = df.sparkSession
    labelled = df.filter(F.col(LABEL).isin(0, 1) & F.col(SCORE).isNotNull())
    cells = labelled.groupBy(grid_index(F.col(SCORE), steps).alias("k")).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    full = grid.join(F.broadcast(cells), "k", "left").fillna(0, ["pos", "neg"])
    from_top = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    cum = full.select(
        "k", F.sum("pos").over(from_top).alias("tp"), F.sum("neg").over(from_top).alias("fp"),
        F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"))
    counts = cum.filter((F.col("k") >= 1) & (F.col("k") < steps)).select(
        (F.col("k").cast("double") / steps).alias("threshold"),
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("P") - F.col("tp")).cast("bigint").alias("fn"), F.col("tp").cast("bigint").alias("tp"))
    return precision_recall_f1(counts)


def quality_by_model(first: DataFrame, groups: Sequence[str] = ("model_name", "model_alias")) -> DataFrame:
    """Per model: counts from the stored decisions, precision, recall, f1, and
    roc_auc / average_precision from the scores."""
    counts = first.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((F.col(LABEL) == 0) & ~F.col("is_fraud")).alias("tn"),
        F.count_if((F.col(LABEL) == 0) & F.col("is_fraud")).alias("fp"),
        F.count_if((F.col(LABEL) == 1) & ~F.col("is_fraud")).alias("fn"),
        F.count_if((F.col(LABEL) == 1) & F.col("is_fraud")).alias("tp"),
    )
    ranking = ranking_metrics(first, groups).drop("positives", "negatives")
    joined = counts.join(ranking, list(groups), "left")
    return precision_recall_f1(joined).select(
        *groups, "events", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "roc_auc",
        "average_precision")


def stored_decisions() -> list[Column]:
    """Aggregates: events and confusion counts of the decisions that were taken."""
    actual, fraud = F.col(LABEL), F.col("is_fraud")
    return [F.count(F.lit(1)).alias("events"),
            F.count_if((actual == 0) & ~fraud).alias("tn"), F.count_if((actual == 0) & fraud).alias("fp"),
            F.count_if((actual == 1) & ~fraud).alias("fn"), F.count_if((actual == 1) & fraud).alias("tp")]


def quality_by_segment(first: DataFrame, features: DataFrame, segments: Sequence[str] = config.SEGMENT_FEATURES,
                       groups: Sequence[str] = ("model_name", "model_alias")) -> DataFrame:
    """Per model and value of each segment feature: events, confusion counts of
    the stored decisions, precision and recall.

    ``features`` has one row per event; an event without one has null values.
    All features are counted in one pass: each event gives a row per feature,
    and these collapse before the shuffle.
    """
    known = features.select(F.col("event_id").alias("_event"), *[F.col(c).cast("string").alias(f"_{c}") for c in segments])
    joined = first.join(known, F.col("event_id") == F.col("_event"), "left")
    stacked = joined.select(*groups, LABEL, "is_fraud", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_{c}").alias("value")) for c in segments])).alias("s"))
    counts = stacked.groupBy(*groups, "s.feature", "s.value").agg(*stored_decisions())
    return precision_recall_f1(counts).drop("f1")


def compare_versions(log: DataFrame, versions: dict[str, tuple[str, float]]) -> DataFrame:
    """The quality of model versions on the labelled events that all of them have scored.

    ``versions`` gives the model name and decision threshold by which the log
    knows each version. One row per version, also without common events.
    """
    score = F.struct(fx.iso_instant(F.col("scored_at")).alias("scored_ts"), F.col(SCORE), F.col("is_fraud"), F.col(LABEL))
    firsts = [F.min(F.when((F.col("model_name") == name) & (F.col("decision_threshold") == float(threshold)), score)).alias(f"v{i}")
              for i, (name, threshold) in enumerate(versions.values())]
    common = log.filter(F.col(LABEL).isin(0, 1)).groupBy("event_id").agg(*firsts).dropna()
    rows = common.select(F.explode(F.array(*[F.struct(F.lit(uri).alias("model_uri"), F.col(f"v{i}").alias("s"))
                                             for i, uri in enumerate(versions)])).alias("v")).select("v.model_uri", "v.s.*")
    quality = quality_by_model(rows, ("model_uri",)).drop("roc_auc")
    every = log.sparkSession.createDataFrame([(uri,) for uri in versions], "model_uri string")
    return every.join(quality, "model_uri", "left").fillna(
        0, ["events", "tn", "fp", "fn", "tp", "precision", "recall", "f1"])


def daily_quality(first: DataFrame) -> DataFrame:
    """Per (UTC day of scoring, model): events, confusion counts of the stored
    decisions, precision and recall."""
    counts = first.groupBy(F.to_date("scored_ts").alias("day"), "model_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((F.col(LABEL) == 0) & ~F.col("is_fraud")).alias("tn"),
        F.count_if((F.col(LABEL) == 0) & F.col("is_fraud")).alias("fp"),
        F.count_if((F.col(LABEL) == 1) & ~F.col("is_fraud")).alias("fn"),
        F.count_if((F.col(LABEL) == 1) & F.col("is_fraud")).alias("tp"),
    )
    return precision_recall_f1(counts).select(
        "day", "model_name", "events", "tn", "fp", "fn", "tp", "precision", "recall")
