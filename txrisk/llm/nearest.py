"""Approximate nearest neighbours by counting hash collisions.

Every vector is projected onto many random lines, which are at right angles to
each other so that none repeats what another tells. On each line the vectors of
a block lie in a sorted array, and a query opens a window around its own
place. The windows widen by a fixed factor, round after round, which is what
hashing anew with wider buckets would do, but without new tables. Vectors that
lie in the windows of enough lines are verified by their exact cosine.

Vectors and queries are dealt into blocks, and every block of queries meets
every block of vectors in a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import stored

LINES = 64
WIDTH = 0.6
GROWTH = 1.25
COLLISIONS = 0.75
VERIFIED = 0.08
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component, and not all zero."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def directions(size: int, seed: int) -> np.ndarray:
    """``LINES`` random lines, one per column; each group of ``size`` is orthogonal."""
    rng = np.random.default_rng(seed)
    groups = [np.linalg.qr(rng.standard_normal((size, min(size, LINES))))[0] for _ in range(math.ceil(LINES / size))]
    return math.sqrt(size) * np.hstack(groups)[:, :LINES]


def candidates(base: np.ndarray, queries: np.ndarray, k: int, seed: int = 0) -> Iterator[np.ndarray]:
    """For each query the places in ``base`` that collide with it on enough lines.

    The windows widen until ``VERIFIED`` of the block, and 50 ``k`` vectors at
    least, have collided on ``COLLISIONS`` of the lines.
    """
    lines = directions(base.shape[1], seed)
    places = (base @ lines).T
    order = np.argsort(places, axis=1, kind="stable").astype(np.int32)
    places = np.take_along_axis(places, order, axis=1)
    own = (queries @ lines).T
    enough = min(len(base), max(50 * k, math.ceil(VERIFIED * len(base))))
    need = math.ceil(COLLISIONS * LINES)
    counts = np.zeros((len(queries), len(base)), np.uint8)
    lo = hi = np.array([np.searchsorted(p, x) for p, x in zip(places, own)])
    open_, width = np.arange(len(queries)), WIDTH
    found: dict[int, np.ndarray] = {}
    while len(open_):
        wider_lo = np.array([np.searchsorted(p, x - width) for p, x in zip(places, own)])
        wider_hi = np.array([np.searchsorted(p, x + width, side="right") for p, x in zip(places, own)])
        for q in open_:
            entered = [o[a:b] for o, a, b in zip(order, wider_lo[:, q], lo[:, q])]
            entered += [o[a:b] for o, a, b in zip(order, hi[:, q], wider_hi[:, q])]
            counts[q] += np.bincount(np.concatenate(entered), minlength=len(base)).astype(np.uint8)
            met = np.flatnonzero(counts[q] >= need)
            if len(met) >= enough:
                found[q] = met
        open_ = np.array([q for q in open_ if q not in found], dtype=int)
        lo, hi, width = wider_lo, wider_hi, width * GROWTH
    return (found[q] for q in range(len(queries)))


def search_block(k: int):
    """Finds the ``k`` nearest of a block of vectors for each query of a block."""
    def search(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            ids, base, asked = vectors["id"].to_numpy(), unit(vectors["vector"]), unit(queries["vector"])
            for query, own, found in zip(queries["id"], asked, candidates(base, asked, k)):
                found = found[ids[found] != query]
                score = base[found] @ own
                best = np.lexsort((ids[found], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by cosine: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. A query is never its own
    neighbour. Vectors that are null, zero or not finite, or whose length is
    not the commonest one, take no part; rows that repeat an id count once.
    Ties go to the smaller id.
    """
    def rows(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").alias("id"), vector.alias("vector")).filter(
            F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))

    base = stored(rows(vectors), "nearest")
    sizes = base.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size, n = (sizes[0]["n"], sizes[0]["count"]) if sizes else (0, 0)
    base, asked = (df.filter(F.size("vector") == size) for df in (base, rows(queries)))
    blocks = max(1, math.ceil(n / block))
    place = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # every block of vectors meets every block of queries
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    query_blocks = max(1, math.ceil(blocks / 16))
    query_place = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")
    left = base.withColumn("b", place).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = asked.withColumn("q", query_place).withColumn("b", everywhere)
    found = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInPandas(
        search_block(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
