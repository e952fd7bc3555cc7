"""Accounts for every message of a topic after a stream has read it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSETS = 100_000


def seconds_behind(messages: DataFrame, offsets: int = OFFSETS) -> DataFrame:
    """Adds how far each message's ``broker_time`` lies behind the latest one at a lower offset of its partition.

    A partition is cut into ranges of ``offsets``. The latest time before a
    message is looked for in its own range, and taken for the ranges before it
    from a table with one row per range, so no task reads a whole partition.
    """
    ranged = messages.withColumn("_range", F.floor(F.col("offset") / offsets))
    before = Window.partitionBy("partition", "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("partition", "_range").agg(F.max("broker_time").alias("_latest")).withColumn(
        "_earlier", F.max("_latest").over(Window.partitionBy("partition").orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1))).drop("_latest")
    latest = F.greatest(F.max("broker_time").over(before), F.col("_earlier"))
    behind = (F.unix_micros(latest) - F.unix_micros("broker_time")) / 1e6
    return ranged.join(ranges, ["partition", "_range"]).withColumn(
        "seconds_behind", F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0))).drop("_range", "_earlier")


def outcome(rejected: Column, came_out: Column, event_came_out: Column) -> Column:
    """``rejected``, ``emitted``, ``copy`` (another message with its event came out) or ``lost``."""
    return F.when(rejected, "rejected").when(came_out, "emitted").when(event_came_out, "copy").otherwise("lost")


def message_outcomes(tagged: DataFrame, emitted: DataFrame) -> DataFrame:
    """``partition, offset, event_id, outcome, seconds_behind`` of every message.

    ``tagged`` has all messages with ``reason``, null for those that were accepted;
    ``emitted`` has the ``event_id``, ``partition`` and ``offset`` of what came out.
    """
    timed = seconds_behind(tagged.select("partition", "offset", "event_id", "broker_time", "reason"))
    rows = emitted.select("partition", "offset", F.lit(True).alias("_row")).distinct()
    events = emitted.select("event_id", F.lit(True).alias("_event")).distinct()
    return timed.join(rows, ["partition", "offset"], "left").join(events, "event_id", "left").select(
        "partition", "offset", "event_id", outcome(
            F.col("reason").isNotNull(), F.col("_row").isNotNull(), F.col("_event").isNotNull()).alias("outcome"), "seconds_behind")
