"""Splitting, class balance, weights and exact-size samples."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators.ordering import global_positions


def chronological_split(df: DataFrame, fraction: float = config.FIT_FRACTION, keep: Sequence[str] = (),
                        time_col: str = "trans_date_trans_time", key: str = "trans_num") -> DataFrame:
    """Positions along (time, key) and the part: 'fit' for the first
    floor(n * fraction) distinct transactions, 'validation' for the rest.

    Copies of a key count once: rows sharing a key are whole-row copies, so
    they are dropped on (time, key) inside the range partitioning, with one
    shuffle in all. Export order does not matter: late rows take their place
    by time. The position is exact and computed without a single-task window
    (see :func:`global_positions`).
    """
    rows = df.select(key, time_col, *keep)
    positioned = global_positions(rows, [F.col(time_col).asc(), F.col(key).asc()], total_col="_n",
                                  distinct_on=[time_col, key])
    cut = F.floor(F.col("_n").cast("double") * F.lit(float(fraction)))
    return positioned.select(
        key, time_col, "position",
        F.when(F.col("position") <= cut, F.lit("fit")).otherwise(F.lit("validation")).alias("split"),
        *keep)


def class_balance(df: DataFrame, label: str = "is_fraud", groups: Sequence[str] = ()) -> DataFrame:
    """rows, fraud, legitimate and scale_pos_weight = legitimate / fraud (null
    when there is no fraud), per group."""
    out = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("fraud"),
        F.count_if(F.col(label) == 0).alias("legitimate"),
    )
    return out.select(*groups, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("rows", "fraud", "legitimate")]).withColumn(
        "scale_pos_weight", F.try_divide(F.col("legitimate").cast("double"), F.col("fraud").cast("double")))


def with_class_weights(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Adds ``balanced_weight`` = n / (2 n_class) and ``pos_weight`` =
    legitimate / fraud for fraud rows, 1 otherwise.

    The class totals are one row, broadcast to every task.
    """
    totals = class_balance(df, label)
    joined = df.crossJoin(F.broadcast(totals.select("rows", "fraud", "legitimate", "scale_pos_weight")))
    n_class = F.when(F.col(label) == 1, F.col("fraud")).otherwise(F.col("legitimate"))
    return joined.withColumns({
        "balanced_weight": F.col("rows").cast("double") / (F.lit(2.0) * n_class.cast("double")),
        "pos_weight": F.when(F.col(label) == 1, F.col("scale_pos_weight")).otherwise(F.lit(1.0)),
    }).drop("rows", "fraud", "legitimate", "scale_pos_weight")


def seeded_order(seed: int | str, key: str, salt: str = "") -> Column:
    """A pseudo-random order from the seed: md5 of seed, salt and key."""
    return F.md5(F.concat(F.lit(f"{seed}{salt}:"), F.col(key).cast("string")))


def balanced_sample(df: DataFrame, count: int = 10, seed: int | str | None = None,
                    label: str = "is_fraud", key: str = "trans_num") -> DataFrame:
    """Exactly count // 2 fraud rows and count - count // 2 legitimate rows,
    without replacement, each class drawn uniformly from the seed.

    ``df`` must hold one row per key. Rows are ranked by a seeded hash of the
    key; the rank comes from :func:`global_positions`, which never gathers a class in one
    place. ``sampleBy`` is not used: it cannot give exact counts.
    """
    if count < 2:
        raise ValueError(f"count must be at least 2, got {count}")
    seed = random.randrange(2**31) if seed is None else seed
    n_fraud = count // 2
    n_legit = count - n_fraud
    sizes = df.agg(F.count_if(F.col(label) == 1).alias("f"), F.count_if(F.col(label) == 0).alias("l")).collect()[0]
    if (sizes["f"] or 0) < n_fraud or (sizes["l"] or 0) < n_legit:
        raise ValueError(f"not enough rows: need {n_fraud} fraud and {n_legit} legitimate, "
                         f"have {sizes['f'] or 0} and {sizes['l'] or 0}")
    order = seeded_order(seed, key)
    labelled = df.filter(F.col(label).isin(0, 1)).withColumn("_rank", order)
    ranked = global_positions(labelled, [F.col(label).asc(), F.col("_rank").asc(), F.col(key).asc()],
                              position_col="_pos")
    legit_rows = int(sizes["l"])
    keep = (((F.col(label) == 0) & (F.col("_pos") <= n_legit))
            | ((F.col(label) == 1) & (F.col("_pos") - legit_rows <= n_fraud)))
    return ranked.filter(keep).drop("_rank", "_pos")


def union_shuffle(parts: Sequence[DataFrame], seed: int | str | None = None, key: str = "trans_num") -> DataFrame:
    """Bag union of ``parts`` in a seeded random order (a second, differently
    salted hash, so the order is independent of how rows were drawn)."""
    seed = random.randrange(2**31) if seed is None else seed
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(seeded_order(seed, key, salt="/shuffle"), F.col(key))
