"""Near-duplicate documents by weighted MinHash.

A text is a weighted set of shingles of five words. The weight of a shingle is
how often it occurs times the mean inverse document frequency of its words:
so the weight of a passage does not fall because the passage has many copies.
Improved consistent weighted sampling draws ``BANDS * ROWS`` shingles of each
text; two texts draw the same one with a probability equal to their weighted
Jaccard similarity. Texts that agree in a whole band are candidates, and
candidates are verified by that similarity, computed exactly.

Equal texts are one text from the start. First each text is compared to the
most central of the texts it shares a band with. Then all candidates that are
still in different components are compared, in crowded bands block by block, so
no pair is left open. Classes are the connected components of verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import components
from txrisk.llm.repeats import keyed
from txrisk.llm.words import hashed_words, mix, rolling, slices
from txrisk.session import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 3
SMALL = 8
BLOCK = 1 << 16
WORD_BUCKETS = 1 << 18

_DRAWS = np.random.default_rng(7)
_RATE = _DRAWS.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_COST = np.log(_DRAWS.gamma(2, 1, 1 << 16)).astype(np.float32)
_SHIFT = _DRAWS.random(1 << 16, np.float32)
_SEEDS = _DRAWS.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64)


def word_weights(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket of word hashes, over all ``texts``."""
    part = 1024

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n = np.zeros(WORD_BUCKETS, np.int64), 0
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                hashes, _, _, first = hashed_words(batch["text"][lo:hi])
                text = np.repeat(np.arange(hi - lo), np.diff(first))
                seen = np.unique(text * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
                df += np.bincount(seen % WORD_BUCKETS, minlength=WORD_BUCKETS)
                n += hi - lo
        rows = df.reshape(-1, part)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(len(rows)), pa.int32()), "df": [r.tobytes() for r in rows],
            "n": pa.array([n] * len(rows), pa.int64())})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.int64) for x in rows["df"]], axis=0)
        return pd.DataFrame({"part": [key[0]], "df": [total.tobytes()], "n": [rows["n"].sum()]})

    form = "part int, df binary, n long"
    rows = texts.select("text").mapInArrow(count, form).groupBy("part").applyInPandas(add, form).collect()
    df, n = np.zeros(WORD_BUCKETS), 0
    for row in rows:  # WORD_BUCKETS numbers, whatever the corpus
        df[row["part"] * part: (row["part"] + 1) * part] = np.frombuffer(row["df"], np.int64)
        n = row["n"]
    return (1 + np.log((1 + n) / (1 + df))).astype(np.float32)


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes by text, their weights, and where each text begins.

    A text of fewer than five words is one shingle; one without words has none.
    """
    hashes, _, _, first = hashed_words(texts)
    n_words, value = np.diff(first), idf[(hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)].astype(np.float64)
    text = np.repeat(np.arange(len(texts)), n_words)
    found = rolling(hashes, SHINGLE)
    inside = text[: len(found)] == text[SHINGLE - 1:] if len(found) else np.zeros(0, bool)
    sums = np.concatenate([[0], np.cumsum(value)])
    found, owner = found[inside], text[: len(found)][inside]
    weight = ((sums[SHINGLE:] - sums[:-SHINGLE]) / SHINGLE)[: len(inside)][inside] if len(inside) else np.zeros(0)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    if len(short):
        found = np.concatenate([found, [rolling(hashes[first[i]: first[i + 1]], int(n_words[i]))[0] for i in short]])
        weight = np.concatenate([weight, [value[first[i]: first[i + 1]].mean() for i in short]])
        owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner, weight = found[order].astype(np.uint64), owner[order], weight[order]
    if len(found) == 0:
        return found, weight, np.zeros(len(texts) + 1, np.int64)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.add.reduceat(weight, np.flatnonzero(new)), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sample(found: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: a row of ``BANDS * ROWS`` hashes for each text; 0 without shingles."""
    out = np.zeros((len(first) - 1, len(_SEEDS)), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full) == 0:
        return out
    start, log_weight = first[full], np.log(weight).astype(np.float32)
    sizes = np.diff(np.append(start, len(found)))
    for k, seed in enumerate(_SEEDS):
        draw = (found ^ seed) * np.uint64(0xD6E8FEB86659FD93)
        draw ^= draw >> np.uint64(32)
        rate = _RATE[(draw & np.uint64(0xFFFF)).astype(np.int32)]
        shift = _SHIFT[(draw >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.int32)]
        step = np.floor(log_weight / rate + shift)
        cost = _LOG_COST[(draw >> np.uint64(48)).astype(np.int32)] - rate * (step - shift + 1)
        least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, start), sizes))
        least = least[np.searchsorted(least, start)]
        out[full, k] = mix(found[least] ^ (step[least].astype(np.int64).astype(np.uint64) << np.uint64(40)))
    return out


def signatures(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id, key, bands``: one hash for each band; no bands for a text without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 2_000_000):
                drawn = sample(*weighted_shingles(batch["text"][lo:hi], idf))
                bands = drawn[:, ::ROWS].copy()
                for r in range(1, ROWS):
                    bands = mix(bands * np.uint64(31) + drawn[:, r::ROWS])
                empty = ~drawn.any(axis=1)
                rows = [None if e else b for e, b in zip(empty, bands.view(np.int64).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo:hi], batch["key"][lo:hi], pa.array(rows, pa.list_(pa.int64()))],
                    ["doc_id", "key", "bands"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "key", "text").mapInArrow(sign, f"doc_id {kind}, key binary, bands array<long>")


def vectors(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``key, hashes, weights``: the weighted shingles of each text, in order of hash."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                found, weight, first = weighted_shingles(batch["text"][lo:hi], idf)
                weight, cut = weight.astype(np.float32), list(zip(first[:-1], first[1:]))
                yield pa.RecordBatch.from_arrays([
                    batch["key"][lo:hi], pa.array([found[a:b].tobytes() for a, b in cut], pa.binary()),
                    pa.array([weight[a:b].tobytes() for a, b in cut], pa.binary())], ["key", "hashes", "weights"])

    return texts.select("key", "text").mapInArrow(weigh, "key binary, hashes binary, weights binary")


def weighted_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """The sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(wa[i], wb[j]).sum(dtype=np.float64)
    return float(shared / (wa.sum(dtype=np.float64) + wb.sum(dtype=np.float64) - shared))


def verified(pairs: DataFrame, weighed: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs (a, b)`` of keys whose texts are at least ``similarity`` alike."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [weighted_jaccard(np.frombuffer(r.ha, np.uint64), np.frombuffer(r.wa, np.float32),
                                     np.frombuffer(r.hb, np.uint64), np.frombuffer(r.wb, np.float32)) >= similarity
                    for r in batch.itertuples()]
            yield batch.loc[keep, ["a", "b"]]

    one = weighed.select(F.col("key").alias("a"), F.col("hashes").alias("ha"), F.col("weights").alias("wa"))
    two = weighed.select(F.col("key").alias("b"), F.col("hashes").alias("hb"), F.col("weights").alias("wb"))
    return pairs.join(one, "a").join(two, "b").mapInPandas(compare, "a binary, b binary")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _to_leaders(groups: DataFrame) -> DataFrame:
    """Pairs of each ``key`` of a ``group`` with the group's most central one."""
    leaders = groups.groupBy("group").agg(F.max(F.struct("central", "key"))["key"].alias("leader"))
    return groups.join(leaders, "group").filter("key != leader").select(*_ordered(F.col("key"), F.col("leader"))).distinct()


def linked(rows: pd.DataFrame, similarity: float) -> list[tuple[bytes, bytes]]:
    """Pairs of keys at least ``similarity`` alike that join the components of two blocks of texts.

    Texts of the first block are compared to those of the last, which may be
    the same. Components grow with each pair found, so there are fewer pairs than texts.
    """
    rows = rows.sort_values(["block", "key"])
    keys, blocks = rows["key"].tolist(), rows["block"].to_numpy()
    part = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    sizes = rows["hashes"].str.len().to_numpy() // 8
    first = np.concatenate([[0], np.cumsum(sizes)])
    _, place = np.unique(np.frombuffer(b"".join(rows["hashes"]), np.uint64), return_inverse=True)
    weight = np.frombuffer(b"".join(rows["weights"]), np.float32).astype(np.float64)
    total = np.add.reduceat(weight, first[:-1])
    one, two = np.flatnonzero(blocks == blocks[0]), np.flatnonzero(blocks == blocks[-1])
    lo = first[two[0]]
    own, found = np.zeros(place.max() + 1), []
    for i in one:
        if (part[two] == part[i]).all():
            continue
        mine = slice(first[i], first[i + 1])
        own[place[mine]] = weight[mine]
        shared = np.add.reduceat(np.minimum(own[place[lo:]], weight[lo:]), first[two] - lo)
        own[place[mine]] = 0
        for j in two[shared >= similarity * (total[i] + total[two] - shared)]:
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                found.append((min(keys[i], keys[j]), max(keys[i], keys[j])))
    return found


def across(members: DataFrame, weighed: DataFrame, similarity: float) -> DataFrame:
    """Verified pairs ``(a, b)`` that join the components of each ``group`` of ``members``.

    The texts of a group's largest component are compared to all its other
    texts, and those to each other. Both sides are cut into blocks of about
    ``BLOCK`` shingles, and each pair of blocks is compared by itself.
    """
    sized = members.join(weighed.select("key", (F.length("hashes") / 8).alias("n")), "key")
    parts = sized.groupBy("group", "component").agg(F.sum("n").alias("n"))
    plan = parts.groupBy("group").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).select(
        "group", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("mains"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("rests"))
    place, is_main = F.xxhash64("key"), F.col("component") == F.col("main")
    dealt = sized.join(plan, "group").withColumn("block", F.when(
        is_main, F.col("rests") + F.pmod(place, "mains")).otherwise(F.pmod(place, "rests")))
    last = F.when(is_main, F.col("rests")).otherwise(F.col("rests") + F.col("mains")) - 1
    met = dealt.select("group", "key", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias(
        "other")).select("key", "component", "block", F.xxhash64(
            "group", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked(rows, similarity), columns=["a", "b"])

    return met.join(weighed, "key").groupBy("meeting").applyInPandas(compare, "a binary, b binary")


def links(texts: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The documents ``(doc_id, key)`` and the verified pairs ``(a, b)`` of keys of different texts."""
    idf = word_weights(texts)
    signed = stored(signatures(texts, idf), "near_duplicates")
    distinct = signed.filter("bands is not null").groupBy("key").agg(F.first("bands").alias("bands"))
    rows = distinct.select("key", F.posexplode("bands").alias("band", "hash")).select(
        "key", F.xxhash64("band", "hash").alias("group"))
    sizes = rows.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(rows.join(sizes, "group"), "near_duplicates")
    central = shared.groupBy("key").agg(F.sum("size").alias("central"))
    members = stored(shared.join(central, "key"), "near_duplicates")
    wanted = central.select(F.col("key").alias("k"))
    weighed = stored(vectors(texts.join(wanted, F.col("key") == F.col("k")).dropDuplicates(["key"]), idf),
                     "near_duplicates")
    first = stored(verified(_to_leaders(members), weighed, similarity), "near_duplicates")

    # whatever these pairs left apart
    parts = components(first)
    placed = members.join(parts, F.col("key") == F.col("node"), "left").select(
        "group", "key", "size", "central", F.coalesce("component", "key").alias("component"))
    split = placed.groupBy("group").agg((F.min("component") != F.max("component")).alias("split")).filter("split")
    apart = stored(placed.join(split, "group"), "near_duplicates")
    small = apart.filter(F.col("size") <= SMALL)
    other = small.select("group", F.col("key").alias("other"), F.col("component").alias("other_component"))
    pairs = small.join(other, "group").filter("key < other and component != other_component").select(
        F.col("key").alias("a"), F.col("other").alias("b")).distinct()
    crowded = across(apart.filter(F.col("size") > SMALL), weighed, similarity)
    second = stored(verified(pairs, weighed, similarity).union(crowded).distinct(), "near_duplicates")
    return signed.select("doc_id", "key"), first.union(second)


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of each document: ``doc_id, key, class_key, class_id, n_links``.

    ``class_id`` is the smallest ``doc_id`` of the class, ``n_links`` the number
    of different texts the document's text was verified against with success.
    Equal texts share a class, so all null and empty texts do; texts of fewer
    than five words only match when their words are the same.
    """
    members, pairs = links(keyed(docs.select("doc_id", "text")), similarity)
    parts = components(pairs).withColumnRenamed("node", "key")
    degree = pairs.union(pairs.select("b", "a")).groupBy(F.col("a").alias("key")).agg(F.count("*").alias("n_links"))
    found = members.join(parts, "key", "left").join(degree, "key", "left").select(
        "doc_id", "key", F.coalesce("component", "key").alias("class_key"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    found = stored(found, "near_duplicates")
    names = found.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "class_key").select("doc_id", "key", "class_key", "class_id", "n_links")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, that of the smallest ``doc_id``."""
    found = classes(docs, similarity)
    chosen = found.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("k"))
    rows = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"), docs["doc_id"].alias("id"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(chosen, F.col("key") == F.col("k")).groupBy("key").agg(
        F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row")).select("row.*")
