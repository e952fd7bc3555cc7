"""Passages that occur more than once in a corpus, and their removal.

The method is fixed-block anchors. Every text is cut into blocks of
``(window + 1) // 2`` words, so that any passage of ``window`` words holds a
whole block wherever it begins. The blocks of all texts are the index, a bitmap
of fixed size. Every run of as many words of every text probes it, and only
windows around a hit are compared between texts, by their full word sequence.
Repeated windows that overlap join to maximal repeats.

The bitmap only saves work: where it is too full to tell, more windows are
compared and the result is the same. Windows travel as sorted 64-bit hashes,
packed by range of hashes, and equal windows of a slice are combined first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.words import hashed_words, mix, rolling, slices, text_bytes

WINDOW = 35
SEGMENTS = 1024
SEGMENT_BITS = 18
WINDOWS_PER_RANGE = 8_000_000
ALL = b"all"

PROBES = "range int, docs binary, owners binary, hashes binary, settled boolean"
HITS = "key binary, hashes binary"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, 16 bytes that stand for the text: equal texts have one fate."""
    return docs.withColumn("key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` words that end in the text where they begin: hash, text, place in the text."""
    found = rolling(hashes, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[: len(found)] == text[size - 1:] if len(found) else np.zeros(0, bool)
    place = np.arange(len(found)) - first[text[: len(found)]]
    return found[inside], text[: len(found)][inside], place[inside]


def segments_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SEGMENTS)).astype(np.int64)


def bit_of(hashes: np.ndarray, i: int) -> np.ndarray:
    """The ``i``-th of the places in a segment that stand for each hash."""
    return (mix(hashes + np.uint64(1)) >> np.uint64(20 * i) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)


def split_by(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The group and its part of each column, for every group."""
    order = np.argsort(groups, kind="stable")
    groups, columns = groups[order], [c[order] for c in columns]
    cuts = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield int(groups[lo]), *[c[lo:hi] for c in columns]


def block_index(texts: DataFrame, size: int) -> tuple[Broadcast, int]:
    """The bitmaps of blocks that occur, and that occur twice, and the number of blocks."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 6_000_000):
                hashes, _, _, first = hashed_words(batch["text"][lo:hi])
                found, _, place = runs(hashes, first, size)
                found = found[place % size == 0]
                rows = list(split_by(segments_of(found), found))
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([r[0] for r in rows], pa.int32()),
                    "hashes": pa.array([r[1].tobytes() for r in rows], pa.binary())})

    def marks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, n = np.unique(np.frombuffer(b"".join(rows["hashes"]), np.uint64), return_counts=True)
        maps = np.zeros((2, 1 << SEGMENT_BITS), bool)
        for i in range(3):
            maps[0, bit_of(hashes, i)] = True
            maps[1, bit_of(hashes[n > 1], i)] = True
        return pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(maps).tobytes()], "n": [int(n.sum())]})

    rows = texts.select("text").mapInArrow(blocks, "segment int, hashes binary").groupBy("segment").applyInPandas(
        marks, "segment int, bits binary, n long")
    index, total = np.zeros((SEGMENTS, 2, (1 << SEGMENT_BITS) // 8), np.uint8), 0
    for row in rows.toLocalIterator():  # one bitmap for each segment, whatever the corpus
        index[row["segment"]] = np.frombuffer(row["bits"], np.uint8).reshape(2, -1)
        total += row["n"]
    return texts.sparkSession.sparkContext.broadcast(index), total


def in_index(index: np.ndarray, hashes: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Whether the blocks of the index hold each hash; at least twice where ``twice`` is set."""
    left = np.arange(len(hashes))
    for i in range(3):
        h = hashes[left]
        bit = bit_of(h, i)
        byte = index[segments_of(h), twice[left].astype(np.int64), bit >> 3]
        left = left[byte >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0]
    found = np.zeros(len(hashes), bool)
    found[left] = True
    return found


def near_hits(hashes: np.ndarray, first: np.ndarray, window: int, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of the windows that hold a run of words which is a block of another place."""
    size = (window + 1) // 2
    short = rolling(hashes, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(short)) - first[text[: len(short)]]
    hits = np.concatenate([[0], np.cumsum(in_index(index, short, place % size == 0))])
    found = rolling(hashes, window)
    n = len(found)
    inside = (text[:n] == text[window - 1: window - 1 + n]) & (hits[window - size + 1:][:n] > hits[:n])
    return found[inside], text[:n][inside]


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(key, hashes)``: the windows of each text that also begin elsewhere, or ``ALL`` for a repeated text."""
    index, n_blocks = block_index(texts, (window + 1) // 2)
    ranges = max(1, n_blocks * ((window + 1) // 2) // WINDOWS_PER_RANGE)

    def row(at: int, keys: np.ndarray, owners: np.ndarray, hashes: np.ndarray, settled: bool) -> dict:
        used, owners = np.unique(owners, return_inverse=True)
        return {"range": at, "docs": keys[used].tobytes(), "owners": owners.astype(np.uint16).tobytes(),
                "hashes": hashes.tobytes(), "settled": settled}

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("range", pa.int32()), ("docs", pa.binary()), ("owners", pa.binary()),
                            ("hashes", pa.binary()), ("settled", pa.bool_())])
        for batch in batches:
            for lo, hi in slices(batch["text"], 6_000_000):
                rows = []
                keys = np.array(batch["key"][lo:hi].to_pylist(), dtype="S16").view("V16")
                _, one, n = np.unique(keys, return_index=True, return_counts=True)
                keys = keys[one]
                hashes, _, _, first = hashed_words(batch["text"][lo:hi].take(pa.array(one)))
                found, owner = near_hits(hashes, first, window, index.value)
                for i in np.flatnonzero(n > 1):
                    rows.append({"range": int(i) % ranges, "docs": keys[i].tobytes(), "owners": b"", "hashes": ALL,
                                 "settled": True})
                order = np.argsort(found, kind="stable")
                found, owner = found[order], owner[order]
                new = np.diff(found, prepend=found[:1] + np.uint64(1)) != 0
                count = np.diff(np.append(np.flatnonzero(new), len(found)))
                again = np.repeat(count > 1, count)  # known to repeat within the slice
                for at, own, part in split_by(owner[again] % ranges, owner[again], found[again]):
                    rows.append(row(at, keys, own, part, True))
                # of these one goes on, twice, for other slices to meet
                sent = ~again | new
                sent_hash = np.concatenate([found[sent], found[again & new]])
                sent_owner = np.concatenate([owner[sent], owner[again & new]])
                at = ((sent_hash >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                for at, own, part in split_by(at, sent_owner, sent_hash):
                    order = np.argsort(part, kind="stable")
                    rows.append(row(at, keys, own[order], part[order], False))
                yield pa.RecordBatch.from_pylist(rows, schema)

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out, docs, owners, hashes, n_docs = [], [], [], [], 0
        for r in rows.itertuples():
            keys = np.frombuffer(r.docs, "V16")
            if r.hashes == ALL:
                out.append((r.docs, ALL))
                continue
            own, part = np.frombuffer(r.owners, np.uint16), np.frombuffer(r.hashes, np.uint64)
            if r.settled:
                out += [(keys[k].tobytes(), np.unique(h).tobytes()) for k, h in split_by(own.astype(np.int64), part)]
                continue
            docs.append(keys)
            owners.append(own.astype(np.int64) + n_docs)
            hashes.append(part)
            n_docs += len(keys)
        if hashes:
            found, owner = np.concatenate(hashes), np.concatenate(owners)
            _, inverse, n = np.unique(found, return_inverse=True, return_counts=True)
            twice = n[inverse] > 1
            keys, same = np.unique(np.concatenate(docs), return_inverse=True)
            out += [(keys[k].tobytes(), np.unique(h).tobytes()) for k, h in split_by(same[owner[twice]], found[twice])]
        return pd.DataFrame(out, columns=["key", "hashes"])

    probes = texts.select("key", "text").mapInArrow(probe, PROBES)
    return probes.groupBy("range").applyInPandas(meet, HITS).distinct()


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without repeated passages: ``doc_id, n_words, n_removed, kept``.

    Every word goes that lies in a run of ``window`` words which also begins at
    any other place of the corpus; ``kept`` joins the others by one space.
    Null and empty texts have no words; texts shorter than the window lose none.
    """
    texts = keyed(docs.select("doc_id", "text"))
    hits = repeated_windows(texts, window).groupBy(F.col("key").alias("hit")).agg(
        F.collect_list("hashes").alias("hashes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                part = batch.slice(lo, hi - lo)
                hashes, start, end, first = hashed_words(part["text"])
                data = text_bytes(part["text"].fill_null(""))[0].tobytes()
                gone, kept = [], []
                for i, hits in enumerate(part["hashes"].to_pylist()):
                    a, b = first[i], first[i + 1]
                    covered = np.zeros(b - a, bool)
                    if hits and b - a >= window:
                        if ALL in hits:
                            covered[:] = True
                        else:
                            met = np.isin(rolling(hashes[a:b], window), np.frombuffer(b"".join(hits), np.uint64))
                            depth = np.zeros(b - a + 1, np.int64)
                            depth[: len(met)] += met
                            depth[window: window + len(met)] -= met
                            covered = np.cumsum(depth[:-1]) > 0
                    gone.append(int(covered.sum()))
                    kept.append(b" ".join([data[s:e] for s, e in zip(start[a:b][~covered].tolist(),
                                                                     end[a:b][~covered].tolist())]))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(np.diff(first), pa.int64()), pa.array(gone, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(hits, F.col("key") == F.col("hit"), "left").select("doc_id", "text", "hashes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
