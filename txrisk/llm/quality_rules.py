"""Quality rules: surface counts and resemblance to a trusted part of the corpus.

The method is a log-likelihood ratio of hashed word n-grams. Words and word
pairs are hashed into ``BUCKETS`` buckets; one multinomial is counted over
trusted documents, one over all documents. A document's score is the mean of
log p(trusted) - log p(all) over its n-grams, so length does not matter, and
every document is kept or dropped by comparing that mean with a fixed number.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.words import let, words

BUCKETS = 16_384
MIN_SCORE = -0.1
SYMBOLS = "[#*$%&|<>]"


def bucket(*words: Column) -> Column:
    """The bucket of one word or of several in a row."""
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: log p(trusted) - log p(all) for each bucket.

    ``trusted`` has the ``doc_id`` of trusted documents. All of them count, and
    all documents count towards the corpus. Each text counts once, however many
    copies it has, and is trusted if one of them is. The trusted counts
    start from ``BUCKETS`` n-grams spread as in the corpus, so that what few
    documents use says little, and every ratio is 0 without trusted documents.
    """
    known = trusted.select("doc_id").filter("doc_id is not null").distinct()
    keyed = docs.filter("text is not null").select("doc_id", "text", F.unhex(F.md5("text")).alias("key"))
    good = keyed.select("doc_id", "key").join(known, "doc_id").select(F.col("key").alias("trusted_id")).distinct()
    marked = keyed.select("key", "text").dropDuplicates(["key"]).join(good, F.col("key") == F.col("trusted_id"), "left")
    pairs = let(words(F.col("text")), lambda w: F.arrays_zip(
        w.alias("a"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))).alias("b")))
    pairs = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"), F.explode(pairs).alias("g"))
    grams = pairs.select("is_trusted", F.explode(F.array(
        bucket(F.col("g.a")), F.when(F.col("g.b").isNotNull(), bucket(F.col("g.a"), F.col("g.b"))))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("is_trusted").alias("t"))
    whole = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counted = whole.join(counts, "bucket", "left").fillna(0, ["n", "t"])
    row = counted.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"),
                      F.array_sort(F.collect_list(F.struct("bucket", "n", "t"))).alias("c"))

    def ratio(c: Column) -> Column:
        share = c["n"] / F.col("all_n")
        return F.when(c["n"] == 0, 0.0).otherwise(
            F.log((c["t"] + BUCKETS * share) / (F.col("all_t") + BUCKETS)) - F.log(share))

    return row.select(F.transform("c", ratio).alias("ratios"))


def mean_ratio(w: Column, ratios: Column) -> Column:
    """The mean log ratio of the n-grams of ``w``; 0 without words."""
    def add(state: Column, word: Column) -> Column:
        pair = F.when(state["last"].isNull(), 0.0).otherwise(F.get(ratios, bucket(state["last"], word)))
        return F.struct((state["total"] + F.get(ratios, bucket(word)) + pair).alias("total"), word.alias("last"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("string").alias("last"))
    return F.aggregate(w, start, add, lambda state: state["total"]) / F.greatest(F.size(w) * 2 - 1, F.lit(1))


def repeated_words(w: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    The hash of each window and its place share one 64-bit number. Sorting the
    numbers brings equal windows together; neighbours are then compared word
    by word.
    """
    def count(w: Column) -> Column:
        n = F.greatest(F.size(w) - (size - 1), F.lit(0))
        bits = F.length(F.bin(n))

        def packed(bits: Column) -> Column:
            parts = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.call_function(
                "shiftleft", F.xxhash64(*[F.get(w, i + k) for k in range(size)]), bits).bitwiseOR(i.cast("long")))
            return let(F.sort_array(parts), lambda s: equal(s, bits))

        def equal(s: Column, bits: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

            def places(a: Column, b: Column) -> Column:
                i, j = a.bitwiseAND(mask).cast("int"), b.bitwiseAND(mask).cast("int")
                same = F.get(w, i) == F.get(w, j)
                for k in range(1, size):
                    same = same & (F.get(w, i + k) == F.get(w, j + k))
                near = F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0
                return F.when(near & same, F.flatten(F.array(*[F.array(i + k, j + k) for k in range(size)])))

            pairs = F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), places)
            return F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

        return F.when(n < 2, 0).otherwise(let(bits, packed))

    return let(w, count)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def judge(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with its counts and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``. A document
    fails at once with fewer than 50 words or more than half of them in
    repeated windows; others are kept if their score is at least
    ``min_score``. Null and empty texts have no words and fail.
    """
    # BUCKETS numbers, whatever the size of the corpus: they travel in the plan
    ratios = F.from_json(F.lit(json.dumps(log_ratios(docs, trusted).first()["ratios"])), "array<double>")
    text = F.col("row.text")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            mean_ratio(w, ratios).alias("score"))

    counted = rows.select("row", let(words(text), counts).alias("c"), F.coalesce(F.regexp_count(
        text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
                            repeated_lines(text).cast("long").alias("n_dup_lines"))
    failed = (F.col("c.n_words") < 50) | (100 * F.col("c.n_repeat_words") > 50 * F.col("c.n_words"))
    return counted.select("row", "c.*", "n_symbols", "n_dup_lines", failed.alias("base_failed"),
                          (~failed & (F.col("c.score") >= min_score)).alias("kept"))


def keep_good(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their own columns."""
    return judge(docs, trusted, min_score).filter("kept").select("row.*")
