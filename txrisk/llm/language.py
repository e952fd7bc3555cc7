"""The language of a text, by a sparse linear model over character n-grams.

Runs of one to three letters are hashed into ``BUCKETS`` buckets and weighted
by TF-IDF. A multinomial logistic regression learns from them with
follow-the-regularised-leader steps, whose elastic-net penalty leaves most
weights at zero. A temperature, fitted on documents set aside, makes its
probabilities honest.

Document frequencies come from every text that may be learnt from; the weights
from at most ``PER_LANGUAGE`` different texts of each language, those with the
smallest hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
PER_LANGUAGE = 600
UNKNOWN = "und"

# The lower case of each code point, and 0 for what is no letter.
_TABLE = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], dtype=np.uint32)


def text_slices(texts: pd.Series, limit: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order in lists of about ``limit`` characters, one text at least; nulls are empty."""
    part, size = [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter n-grams, a row for each text; a gap counts as one end mark."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    letters = _TABLE[np.frombuffer(joined, dtype=np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) + 1 for t in texts]) * BUCKETS
    counts = np.zeros(len(texts) * BUCKETS, dtype=np.int64)
    code = letters * np.uint32(2654435761)
    for n in range(3):
        if n:  # take in the next letter; n-grams end at gaps
            code = (code[:-1] ^ (letters[n:] + np.uint32(n))) * np.uint32(2246822519)
        real = letters[: len(code)] > 0
        if n == 2:
            real &= letters[1:-1] > 0
        counts += np.bincount(owner[: len(code)][real] + (code[real] >> np.uint32(20)), minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times inverse document frequency."""
    x = np.log1p(counts).astype(np.float32) * idf.astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit_ftrl(x: np.ndarray, y: np.ndarray, n_classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
             l2: float = 0.02, epochs: int = 12, batch: int = 32) -> np.ndarray:
    """Weights (with a last row for the constant) of a multinomial logistic regression, by FTRL-proximal."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    z, n = np.zeros((x.shape[1], n_classes)), np.zeros((x.shape[1], n_classes))
    order = np.random.default_rng(0)

    def weights() -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
            w = weights()
            error = softmax(x[rows] @ w)
            error[np.arange(len(rows)), y[rows]] -= 1
            g = x[rows].T @ error
            z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
            n += g * g
    return weights()


@dataclass
class LanguageModel:
    """Languages in order, IDF, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return tf_idf(counts, self.idf) @ self.weights[:-1].astype(np.float32) + self.weights[-1]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The likeliest language of each text and its probability."""
        out = []
        for part in text_slices(texts):
            counts = ngram_counts(part)
            p = softmax(self.logits(counts) / self.temperature)
            known = counts.any(axis=1) & bool(self.languages)
            best = p.argmax(axis=1)
            out.append(pd.DataFrame({
                "language": [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                "score": np.where(known, p.max(axis=1), 0.0)}))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"language": [], "score": []})


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``texts`` each bucket occurs, and how many texts there are."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for part in text_slices(batch["text"]):
                df[:BUCKETS] += (ngram_counts(part) > 0).sum(axis=0)
                n += len(part)
        df[BUCKETS] = n
        yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "n": df})

    rows = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    df = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows.collect():  # as many rows as buckets
        df[bucket] = n
    return df[:BUCKETS], int(df[BUCKETS])


def sampled(labelled: DataFrame, sizes: dict[str, int], per_language: int) -> DataFrame:
    """The ``per_language`` different texts of each language with the smallest hashes; ``sizes`` counts different texts."""
    place = F.xxhash64("text") / 2.0**64 + 0.5
    # about twice as many as needed, so that only few are put in order
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.1, (2 * per_language + 100) / n))])
    few = labelled.filter(place < share[F.col("lang")]).dropDuplicates(["lang", "text"])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    return few.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).drop("place")


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from rows ``(text, lang)``; those with a null text or language are left out."""
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = dict(labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect())
    languages = sorted(sizes)
    df, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + df)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS + 1, 1)))
    sample = sampled(labelled, sizes, per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [row for part in text_slices(batch["text"]) for row in ngram_counts(part).astype(np.int32)]
            yield pd.DataFrame({"lang": batch["lang"], "counts": [c.tobytes() for c in counts]})

    rows = sample.mapInPandas(count, "lang string, counts binary").orderBy(F.xxhash64("counts"), "lang").collect()
    counts = np.array([np.frombuffer(r["counts"], np.int32) for r in rows])
    y = np.array([languages.index(r["lang"]) for r in rows])
    held = np.arange(len(y)) % 5 == 0
    if len(y) < 10 * len(languages):
        held[:] = False
    model = LanguageModel(languages, idf, fit_ftrl(tf_idf(counts[~held], idf), y[~held], len(languages)))
    if held.any():
        z, own = model.logits(counts[held]), y[held]
        grid = np.geomspace(0.05, 20, 61)
        loss = [-np.log(np.maximum(softmax(z / t)[np.arange(len(own)), own], 1e-12)).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """``(language, score)`` of a text column; ``und`` with score 0 where there is no letter or no text."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model.predict(batch)

    return F.pandas_udf(apply, "language string, score double")(text)
