"""Phrases whose words belong together, from exact counts of all phrases of a corpus.

Every word gives one row: itself and the words after it, up to the size of the
longest phrase. Sorted, these rows are a stream of counts in prefix order: all
occurrences of a phrase stand next to each other, and so do those of everything
that begins with it. One pass over the stream counts the phrases of all sizes
and forgets at once those that are too rare. No table of all phrases is ever
held in memory, and a frequent first word is spread over as many tasks as it
needs, since the stream is cut anywhere.

A phrase is then cut in two. Merge joins with the counts in prefix and in suffix
order give the counts of both parts, and how often the phrase is part of one
that is a word longer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.words import slices, text_bytes
from txrisk.session import stored

LONGEST = 4
MIN_COUNT = 30
SHARE = 80
SCALE = 2_000_000
TOP = 2000
NO_LANGUAGE = "und"
# Bytes of a phrase that decide in which part of the stream it comes.
CUT_BYTES = 24

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_GAP = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))


def copied(data: np.ndarray, start: np.ndarray, size: np.ndarray, at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of ``data`` from ``start`` on, each of its ``size``, in a row, and where each ends."""
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, data.dtype)
    for lo in range(0, len(start), at_once):  # the places of all bytes would take many times the memory of the bytes
        part = slice(lo, lo + at_once)
        begin, end = ends[lo] - size[lo], ends[part][-1]
        out[begin:end] = data[np.arange(begin, end) + np.repeat(start[part] - ends[part] + size[part], size[part])]
    return out, ends


def phrases(texts: pa.Array, longest: int = LONGEST) -> tuple[pa.Array, np.ndarray]:
    """For each word of ``texts`` the phrase of up to ``longest`` words that begins there, and its text's number.

    Each word of a phrase is followed by a space. A phrase does not go on across punctuation or a line's end.
    """
    data, at = text_bytes(texts.fill_null(""))
    data = _LOWER[data]
    inside = ~(_GAP | _BREAK)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.diff(at) > 0
    first, last = at[:-1][full], at[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(at, start, side="right") - 1
    piece = np.cumsum(_BREAK[data])[start] + row if len(start) else start
    spaced, word_end = copied(np.append(data, np.uint8(32)), start, stop - start + 1)
    spaced[word_end - 1] = 32  # after each word
    to = np.minimum(np.arange(len(start)) + longest, np.searchsorted(piece, piece, side="right")) - 1
    from_ = word_end - (stop - start) - 1
    joined, offsets = copied(spaced, from_, word_end[to] - from_ if len(start) else start)
    return pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(np.append(0, offsets)), pa.py_buffer(joined)]), row


def starts(texts: pa.Array, size: int) -> np.ndarray:
    """The first ``size`` bytes of each text, one row a text; shorter texts are filled up with zeros."""
    data, at = text_bytes(texts)
    data = np.append(data, np.zeros(size, np.uint8))
    found = np.lib.stride_tricks.sliding_window_view(data, size)[at[:-1]]
    return found * (np.arange(size) < np.diff(at)[:, None])


@dataclass(frozen=True)
class Order:
    """Where phrases come in the order of language and phrase: the part of the stream, and a number to sort by.

    ``cuts`` are the beginnings of the parts but the first, ``langs`` up to 63 languages in order. The number never
    contradicts the order; phrases with equal numbers, as all those of other languages may have, are still to be compared.
    """

    cuts: list[tuple[str, bytes]]
    langs: list[str]

    def places(self, begins: np.ndarray, phrase: np.ndarray, lang: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Part and number of rows, each given as a phrase, a row of ``begins``, and a place in ``langs``."""
        keys = np.ascontiguousarray(begins).view(f"S{CUT_BYTES}").ravel()
        first = np.zeros((len(begins), 8), np.uint8)
        first[:, 1:] = begins[:, :7]
        first = first.view(">i8").ravel().astype(np.int64)
        part, number = np.zeros(len(phrase), np.int32), np.zeros(len(phrase), np.int64)
        for i, name in enumerate(langs):
            rows = np.flatnonzero(lang == i)
            of_lang = np.array([key for cut, key in self.cuts if cut == name], f"S{CUT_BYTES}")
            part[rows] = sum(cut < name for cut, _ in self.cuts) + np.searchsorted(of_lang, keys[phrase[rows]], side="right")
            before, known = sum(known < name for known in self.langs), name in self.langs
            number[rows] = (2 * before + known << 56) + (first[phrase[rows]] if known else 0)
        return part, number


def stream_order(docs: DataFrame, longest: int, parts: int) -> Order:
    """An order that cuts the phrases of ``docs`` into about equal parts, judged by some phrases of some texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 3_000_000):
                found, row = phrases(batch["text"][lo:hi], longest)
                some = np.arange(0, len(row), 50)
                yield pa.record_batch({"lang": batch["lang"][lo:hi].take(pa.array(row[some])), "start": pa.array(
                    [k.tobytes() for k in starts(found.take(pa.array(some)), CUT_BYTES)], pa.binary())})

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    share = min(1.0, 30 * parts / max(docs.count(), 1))
    drawn = sorted((r["lang"], bytes(r["start"])) for r in texts.sample(share, seed=1).mapInArrow(run, "lang string, start binary").collect())
    cuts = sorted({drawn[len(drawn) * i // parts] for i in range(1, parts)}) if drawn else []
    return Order(cuts, sorted(lang for lang, _ in Counter(lang for lang, _ in drawn).most_common(63)))


def count_stream(docs: DataFrame, order: Order, longest: int = LONGEST) -> DataFrame:
    """``part, number, lang, phrase, n``: the phrases that begin at each word, with equal ones of a slice of texts counted
    together, and their places in the ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 3_000_000):
                found, row = phrases(batch["text"][lo:hi], longest)
                found, langs = found.dictionary_encode(), batch["lang"][lo:hi].dictionary_encode()
                pairs = found.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy()[row]
                pairs, n = np.unique(pairs, return_counts=True)
                found, langs = found.dictionary, langs.dictionary
                phrase, lang = np.divmod(pairs, max(len(langs), 1))
                part, number = order.places(starts(found, CUT_BYTES), phrase, lang, langs.to_pylist())
                by = np.argsort(number)  # rows that begin alike pack better on their way
                yield from pa.table({"part": part[by], "number": number[by], "lang": langs.take(pa.array(lang[by])), "phrase": found.take(
                    pa.array(phrase[by])).cast(pa.string()), "n": n[by]}).to_batches(50_000)

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(
        run, "part int, number long, lang string, phrase string, n long")


def runs(batches: Iterator[pa.RecordBatch], longest: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of each size in a sorted part of the stream, as ``size, lang, phrase, n``.

    The first and the last phrase of each size may go on in the neighbouring parts, so they are always given;
    so are the words of a language, counted as size 0. Phrases of the longest size keep the space at their end.
    """
    open_run: dict[int, tuple[str, str, int]] = {}
    closed: set[int] = set()  # sizes whose first phrase has ended
    for batch in batches:
        if not batch.num_rows:
            continue
        n_words = pc.count_substring(batch["phrase"], " ").to_numpy()
        for size in range(longest + 1):
            least = min_count if size else 0
            rows = np.flatnonzero(n_words >= size)
            if not len(rows):
                continue
            of_size = {0: "lang", longest: "phrase"}.get(size, f"first_{size}")
            lang, part = (batch[c].take(pa.array(rows)) for c in ("lang", of_size))
            new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(part[1:], part[:-1])).to_numpy(False)
            at = np.flatnonzero(np.append(True, new))
            n = np.add.reduceat(batch["n"].to_numpy()[rows], at)
            lang, part = lang.take(pa.array(at)), part.take(pa.array(at))
            if size in open_run:
                *key, before = open_run[size]
                if key == [lang[0].as_py(), part[0].as_py()]:
                    n[0] += before
                else:
                    if before >= least or size not in closed:
                        yield result(size, key[:1], key[1:], [before])
                    closed.add(size)
            out = n >= least
            out[0] |= size not in closed
            out[-1] = False  # it may go on in the next batch
            if len(at) > 1:
                closed.add(size)
            open_run[size] = lang[-1].as_py(), part[-1].as_py(), int(n[-1])
            keep = pa.array(np.flatnonzero(out))
            yield result(size, lang.take(keep), part.take(keep), n[out])
    for size, (lang, part, n) in open_run.items():
        yield result(size, [lang], [part], [n])


def result(size: int, lang: pa.Array | list, phrase: pa.Array | list, n: np.ndarray | list) -> pa.RecordBatch:
    """One batch of :func:`runs`."""
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), size, np.int32)), pa.array(lang, pa.string()),
                                       pa.array(phrase, pa.string()), pa.array(n, pa.int64())],
                                      ["size", "lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, size, phrase, n`` of every phrase of up to ``longest`` words that occurs ``min_count`` times or more.

    The empty phrase, of size 0, counts all words of a language.
    """
    parts = [F.substring_index("phrase", " ", size).alias(f"first_{size}") for size in range(1, longest)]
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stream = count_stream(docs, stream_order(docs, longest, n_parts), longest)
    ordered = stream.repartitionById(n_parts, "part").sortWithinPartitions("number", "lang", "phrase")
    counted = ordered.select("lang", "phrase", "n", *parts).mapInArrow(
        lambda batches: runs(batches, longest, min_count), "size int, lang string, phrase string, n long")
    words = F.expr("substring_index(phrase, ' ', size)")
    return counted.groupBy("lang", "size", words.alias("phrase")).agg(F.sum("n").alias("n")).filter(
        (F.col("n") >= min_count) | (F.col("size") == 0))


def score(a: Column, left: Column, right: Column, scale: int = SCALE) -> Column:
    """``scale * a / (left + right)``, rounded down, with products that may pass 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(scale).cast("decimal(10,0)"),
                           (left.cast("decimal(20,0)") + right))


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, share: int = SHARE,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two words or more of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``n`` the number of words of the language. The score compares ``a``
    with the counts ``l`` and ``r`` of the phrase's parts, for the cut in two that scores lowest; of equal cuts
    the first counts. A phrase is left out if ``share`` percent of its occurrences or more are part of one longer
    phrase. Documents without a language form one of their own; null and empty texts have no words; each row of
    a repeated document counts. Equal scores rank by ``a``, then by phrase.
    """
    counts = stored(phrase_counts(docs, longest, min_count), "collocations")
    long = counts.filter("size > 1")
    cuts = long.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    by_first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    by_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    scored = cuts.join(by_first, ["lang", "first"]).join(by_rest, ["lang", "rest"]).withColumn(
        "score", score(F.col("a"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    longer = counts.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    alone = lowest.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    words = counts.filter("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                             "n", "cut.score")
