"""Fraud labels that arrive days after the decision, joined to the stream of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions import features as fx
from txrisk.streaming.pipelines import Outputs

LABELLED_COLUMNS = ("event_id", "model_name", "model_alias", "fraud_score", "decision_threshold", "is_fraud", "scored_at",
                    "actual_is_fraud", "labelled_at")


def with_late_labels(predictions: DataFrame, labels: DataFrame, days: int = 7, delay: str = "1 day") -> DataFrame:
    """Each prediction with the label of its event, if one is given within ``days`` before or after the scoring.

    ``labels`` has ``event_id, actual_is_fraud, labelled_at``. Repeated predictions all
    get the label, those without one are left out. Both streams may be out of order by
    ``delay``; rows are kept until no partner can come any more, so the state holds some
    ``days`` of both streams, spread by event.
    """
    scored = predictions.drop("actual_is_fraud").withColumn("scored_ts", fx.iso_instant(F.col("scored_at")))
    known = labels.select(F.col("event_id").alias("label_id"), F.col("actual_is_fraud").cast("int").alias("actual_is_fraud"), "labelled_at")
    limit = F.expr(f"INTERVAL {int(days)} DAYS")
    return scored.withWatermark("scored_ts", delay).join(
        known.withWatermark("labelled_at", delay),
        (F.col("event_id") == F.col("label_id")) & (F.col("labelled_at") >= F.col("scored_ts") - limit)
        & (F.col("labelled_at") <= F.col("scored_ts") + limit)).select(*LABELLED_COLUMNS)


def start_late_labels(predictions: DataFrame, labels: DataFrame, out: Outputs, days: int = 7,
                      trigger: dict | None = None) -> StreamingQuery:
    """Store labelled predictions (``labelled/``) as their labels come in; a restart goes on where the last run stopped."""
    return (with_late_labels(predictions, labels, days).writeStream.format("parquet").option("path", out.table("labelled"))
            .option("checkpointLocation", out.checkpoint("late_labels")).trigger(**(trigger or {"availableNow": True})).start())
