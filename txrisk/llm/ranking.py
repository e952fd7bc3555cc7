"""Text quality by Bradley-Terry ranking of document pairs.

In every preference pair a good document beats a poor one, with a probability
that is the logistic function of the difference of their scores. Scores are
linear in simple counts of a text, so the model is a logistic regression on
feature differences. A quantile of the scores then parts good from poor.

Every labelled document is learnt from. The documents are dealt into blocks by a
hash of their id, and each meets some of the other label in its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.language import text_slices
from txrisk.llm.words import hashed_words
from txrisk.operators.ordering import global_positions
from txrisk.session import stored

BLOCK = 4000  # documents, or more where one label is rare
OPPONENTS = 5
CUT = 0.3


def features(texts: list[str]) -> np.ndarray:
    """A row for each text: shares of its ASCII characters, length, size and variety of words, repeated lines."""
    arrow = pa.array([t.encode("utf-8", "surrogatepass") for t in texts], pa.large_binary())
    sizes = np.array([len(t) for t in arrow.to_pylist()])
    data = np.frombuffer(b"".join(arrow.to_pylist()), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    shares = np.bincount(owner * 129 + np.minimum(data, 128), minlength=len(texts) * 129).reshape(-1, 129)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    hashes, start, end, first = hashed_words(arrow)
    n_words = np.diff(first)
    of = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((hashes, of))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order][new], minlength=len(texts))
    lines = [[x for x in t.split("\n") if x] for t in texts]
    repeated = [1 - len(set(x)) / len(x) if x else 0.0 for x in lines]
    return np.column_stack([
        shares, np.log1p(n_words) / 10, np.bincount(of, end - start, len(texts)) / np.maximum(n_words, 1) / 10,
        distinct / np.maximum(n_words, 1), repeated])


@dataclass
class Ranking:
    """Linear scores and the score that parts good from poor."""

    weights: np.ndarray
    threshold: float

    def score(self, texts: pd.Series) -> pd.Series:
        """From 0 to 1; ``CUT`` at the threshold."""
        parts = [features(part) @ self.weights for part in text_slices(texts)]
        z = np.concatenate(parts) - self.threshold + np.log(CUT / (1 - CUT)) if parts else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def pair_sums(good: np.ndarray, poor: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number of pairs of a block, and gradient and second derivatives of their logistic loss, in one row.

    Each document meets ``OPPONENTS`` of the other label, the same ones at every call.
    """
    total = np.zeros(1 + len(w) + len(w) ** 2)
    if not len(good) or not len(poor):
        return total
    rng = np.random.default_rng(0)
    for _ in range(OPPONENTS):
        for d in (good - poor[rng.integers(0, len(poor), len(good))], good[rng.integers(0, len(good), len(poor))] - poor):
            p = 1 / (1 + np.exp(-np.clip(d @ w, -40, 40)))
            total += np.concatenate([[len(d)], d.T @ (p - 1), ((d * (p * (1 - p))[:, None]).T @ d).ravel()])
    return total


def fit_pairs(blocks: DataFrame, size: int, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights that make good documents beat poor ones, by Newton steps on the logistic loss of differences."""
    w = np.zeros(size)
    for _ in range(steps):
        def sums(batches: Iterator[pd.DataFrame], w: np.ndarray = w) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + size + size ** 2)
            for batch in batches:
                for good, poor in zip(batch["good"], batch["poor"]):
                    total += pair_sums(matrix(good, size), matrix(poor, size), w)
            yield pd.DataFrame({"sums": [total.tobytes()]})

        total = np.zeros(1 + size + size ** 2)
        for row in blocks.mapInPandas(sums, "sums binary").toLocalIterator():  # a small row from each task
            total += np.frombuffer(row["sums"])
        n, gradient, hessian = total[0], total[1:size + 1], total[size + 1:].reshape(size, size)
        step = np.linalg.solve(hessian / n + penalty * np.eye(size), gradient / n + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def matrix(data: bytes, size: int) -> np.ndarray:
    """Rows of features from their bytes."""
    return np.frombuffer(data, np.float32).reshape(-1, size).astype(float)


def fit(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from the texts of ``docs`` and the rows ``(doc_id, quality)`` of ``labels``, 1 good and 0 poor.

    The threshold is the quantile of the labelled scores below which the share
    of poor labels lies. With one label only, every text scores the same.
    """
    size = features([""]).shape[1]
    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)").distinct()

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row.tobytes() for part in text_slices(batch["text"]) for row in features(part).astype(np.float32)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": rows})

    # the features are joined, as they are smaller than the texts
    rows = stored(docs.select("doc_id", "text").mapInPandas(vectors, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x binary")
                  .join(labels, "doc_id"), "ranking")
    sizes = dict(rows.groupBy("quality").count().collect())
    if len(sizes) < 2:
        return Ranking(np.zeros(size), 0.0 if 1 in sizes else 1.0)
    n_blocks = max(1, min(sum(sizes.values()) // BLOCK, min(sizes.values()) // 40))

    def block(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "x"])
        return pd.DataFrame({name: [b"".join(part["x"][part["quality"] == label])] for name, label in (("good", 1), ("poor", 0))})

    blocks = stored(rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))).applyInPandas(block, "good binary, poor binary"), "ranking")
    weights = fit_pairs(blocks, size)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"score": matrix(b"".join(batch["x"]), size) @ weights})

    ranked = global_positions(rows.select("x").mapInPandas(scores, "score double"), [F.col("score").asc()])
    near = ranked.filter(F.col("position").isin(sizes[0], sizes[0] + 1)).agg(F.avg("score")).first()[0]
    return Ranking(weights, float(near))


def score(text: Column, model: Ranking) -> Column:
    """The quality of a text column; a null text counts as empty."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield model.score(batch)

    return F.pandas_udf(apply, "double")(text)
