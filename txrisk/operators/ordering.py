"""Exact global order without a single-task window.

``Window.orderBy(...)`` with no partition key moves the whole input into one
task. The two helpers here keep the result exact but spread the work:

* :func:`running_sums` - cumulative sums along a key whose values are unique
  within each group (e.g. after grouping by score). Bucket bounds come from
  ``approxQuantile``; each bucket is summed by a window partitioned by
  (group, bucket), and the totals of all earlier buckets are added from a
  small per-bucket table. Bounds only affect balance, never the result.
* :func:`global_positions` - 1-based row positions along a total order.
  ``repartitionByRange`` samples the composite key, so even a key value that
  holds a third of all rows is split across tasks by the tie-breaking
  columns; positions inside a task come from the sorted iteration order, and
  each task's offset from a table with one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """Number of buckets/tasks: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(F.broadcast(renamed), cond, "inner").drop(*[f"_r_{k}" for k in keys])


def running_sums(df: DataFrame, order_col: str, value_cols: Sequence[str], groups: Sequence[str] = (),
                 descending: bool = True, buckets: int | None = None,
                 prefix: str = "cum_") -> DataFrame:
    """Adds ``{prefix}{v}`` = sum of ``v`` over rows of the same group whose
    ``order_col`` comes at or before this row's (descending by default).

    ``order_col`` must be numeric, non-null and unique within a group. The
    per-(group, bucket) table has at most groups x buckets rows and is
    broadcast; its size is bounded by the bucket count, not by the data.
    """
    k = buckets or default_buckets(df)
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    probs = [i / k for i in range(1, k)]
    bounds = sorted(set(float(b) for b in base.approxQuantile(order_col, probs, 1.0 / (4 * k)))) if probs else []
    finite = [b for b in bounds if b not in (float("-inf"), float("inf"))] or [0.0]
    splits = [float("-inf")] + finite + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket",
                          handleInvalid="keep").transform(
        base.withColumn("_order_d", F.col(order_col).cast("double"))).drop("_order_d")
    order = F.desc(order_col) if descending else F.asc(order_col)
    bucket_order = F.desc("_bucket") if descending else F.asc("_bucket")
    within = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_bucket = bucketed.select("*", *[F.sum(v).over(within).alias(f"_in_{v}") for v in value_cols])
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    joined = _null_safe_join(in_bucket, offsets, [*groups, "_bucket"])
    out = joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_in_{v}")).alias(f"{prefix}{v}")
                                       for v in value_cols])
    return out


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                     partitions: int | None = None, total_col: str | None = None,
                     distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Adds a 1-based ``position`` along ``order``, which must be a total order.

    With ``distinct_on`` (the columns of ``order``), rows equal in them are
    kept once; the range partitioning already puts them in one task, so this
    needs no second shuffle. The range-partitioned, locally sorted data is
    persisted once so that the per-task counts and the numbering read the
    same rows in the same order.
    """
    k = partitions or default_buckets(df)
    ranged = df.repartitionByRange(k, *order)
    if distinct_on:
        ranged = ranged.dropDuplicates(list(distinct_on))
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    joined = ranged.join(F.broadcast(offsets), "_pid")
    index_in_task = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    extra = [F.col("_total").cast("bigint").alias(total_col)] if total_col else []
    return joined.select(*df.columns, (F.col("_off") + index_in_task + 1).cast("bigint").alias(position_col),
                         *extra)
