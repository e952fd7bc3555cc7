"""Personal data in documents, and the words around it that give it away.

Addresses, numbers and the like are found by their form. Taking them out is not
enough if the words that are left still tell whose they were. How much a word
tells about an entity is estimated from the corpus: with p(c) the share of texts
that hold the entity c, p(t) the share that hold the word t, and p(c, t) the
share that hold the word close to the entity,

    disclosure = log(p(c, t) / (p(c) p(t))) / -log(p(c))

is 1 if the word never occurs without the entity, and 0 if it says nothing about
it. Near an entity, a word above ``GENERALIZE`` gives way to its kind, and one
above ``REMOVE`` goes. Each text counts once, however many copies it has.

Everything here is SQL expressions: no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.json import computed_once
from txrisk.llm.words import let
from txrisk.session import stored

# Possessive quantifiers and the look-behinds give the plain patterns' matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
SIGN = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"
TERM = r"[\p{L}\p{M}\p{N}]+"
KINDS = (*PATTERNS, "general", "removed")
NEAR = 80
MIN_TEXTS = 3
GENERALIZE = 0.8
REMOVE = 0.95
BLOCK = 256


def running(sizes: Column) -> Column:
    """For each element of an integer array the sum of all before it.

    Blocks are summed one by one and then set one after the other, as appending to a long array copies it.
    """
    def within(block: Column, start: Column) -> Column:
        sums = F.aggregate(block, F.array(start), lambda done, size: F.array_append(done, F.element_at(done, -1) + size))
        return F.slice(sums, 1, F.size(block))

    def placed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
        return F.flatten(F.zip_with(blocks, within(totals, F.lit(0)), within))

    first = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    return F.when(F.size(sizes) == 0, F.array().cast("array<int>")).otherwise(
        let(F.transform(first, lambda b: F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))), placed))


def places(text: Column, pattern: str) -> Column:
    """The leftmost matches of ``pattern`` that do not overlap, as ``(start, end, value, left, right)``.

    Positions count code points. ``left`` and ``right`` are up to ``NEAR`` characters next to the match, as far as
    no other match is in the way.
    """
    def spans(found: Column, gaps: Column) -> Column:
        sizes = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: F.length(m) + F.length(gap))

        def span(m: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(gaps, i))
            return F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"),
                            F.substring(F.get(gaps, i), -NEAR, NEAR).alias("left"),
                            F.substring(F.get(gaps, i + 1), 1, NEAR).alias("right"))

        return let(running(sizes), lambda before: F.transform(found, lambda m, i: span(m, i, before)))

    none = F.array().cast("array<struct<start:int,end:int,value:string,left:string,right:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, let(
        F.split(text, pattern), lambda gaps: spans(found, gaps))).otherwise(none))


def valid(kind: str, value: Column) -> Column:
    """Whether a match is what its form promises."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(IP), "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def entities(text: Column) -> Column:
    """The personal data of a text as ``(start, kind, end, value, left, right)`` in order; ``kind`` is a place in KINDS."""
    def of(kind: str) -> Column:
        valid_ones = F.filter(places(text, PATTERNS[kind]), lambda s: valid(kind, s["value"]))
        spans = F.transform(valid_ones, lambda s: F.struct(
            s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"], s["value"], s["left"], s["right"]))
        return F.coalesce(F.when(text.contains(SIGN[kind]) & text.rlike("[@0-9]"), spans), none)

    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,left:string,right:string>>")
    return F.array_sort(F.concat(*map(of, PATTERNS)))


def nearby(span: Column) -> Column:
    """The words next to an entity as ``(start, end, term)``; words that the window may have cut do not count."""
    def terms(side: str, start: Column, whole: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(places(span[side], TERM), whole), lambda t: F.struct(
            (start + t["start"]).alias("start"), (start + t["end"]).alias("end"), F.lower(t["value"]).alias("term")))

    cut = F.length(span["left"]) == NEAR
    return F.concat(terms("left", span["start"] - F.length(span["left"]), lambda t: ~cut | (t["start"] > 0)),
                    terms("right", span["end"], lambda t: t["end"] < NEAR))


def disclosures(contexts: DataFrame, texts: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``value, term, disclosure`` of words that are close to an entity in ``min_texts`` different texts or more.

    ``contexts`` has the words near entities as ``key, value, term``; ``texts`` all texts of the corpus once.
    """
    pairs = contexts.select("value", "term", "key").distinct().groupBy("value", "term").agg(
        F.count("*").alias("both")).filter(F.col("both") >= min_texts)
    held = contexts.select("value", "key").distinct().groupBy("value").agg(F.count("*").alias("with_value"))
    words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    used = words.groupBy("term").agg(F.count("*").alias("with_term"))
    n = texts.agg(F.count("*").alias("n"))
    told = F.log(F.col("both") * F.col("n") / (F.col("with_value") * F.col("with_term")))
    return pairs.join(held, "value").join(used, "term").crossJoin(F.broadcast(n)).select(
        "value", "term", F.try_divide(told, F.log(F.col("n") / F.col("with_value"))).alias("disclosure"))


def telling(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``key, telling``: for the MD5 of each text the words to replace, as an array of ``(start, kind, end)``."""
    texts = docs.filter(docs["text"].isNotNull()).select(F.md5("text").alias("key"), "text").dropDuplicates(["key"])
    with_data = computed_once(docs.filter(docs["text"].rlike("[@0-9]")).select(F.md5("text").alias("key"), entities(
        F.col("text")).alias("e"))).filter(F.size("e") > 0).dropDuplicates(["key"])
    contexts = stored(with_data.select("key", F.explode("e").alias("e")).select("key", "e.value", F.explode(
        nearby(F.col("e"))).alias("t")).select("key", "value", "t.*"), "personal_data")
    told = disclosures(contexts, texts, min_texts).filter(F.col("disclosure") >= GENERALIZE)
    kind = F.when(F.col("disclosure") >= REMOVE, KINDS.index("removed")).otherwise(KINDS.index("general"))
    return contexts.join(told, ["value", "term"]).groupBy("key", "start", "end").agg(F.max(kind).alias("kind")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("telling"))


def scan(docs: DataFrame, min_texts: int = MIN_TEXTS, keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with ``spans``: personal data and telling words.

    ``keep`` names the columns to hand on, by default all. Without ``text`` no text is shuffled with the spans.

    Spans are ``(start, kind, end)`` in order, with ``kind`` a place in ``KINDS`` and positions in code points. Those
    of different kinds may overlap. Null and empty texts have none; copies of a text have the same.
    """
    rows = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), F.md5(docs["text"]).alias("key"),
                       F.transform(entities(docs["text"]), lambda e: F.struct(e["start"], e["kind"], e["end"])).alias("found"))
    both = rows.join(telling(docs, min_texts), "key", "left")
    return both.select("row", F.coalesce(F.array_sort(F.concat("found", "telling")), "found").alias("spans"))


def sanitize(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` without personal data: each piece gives way to its kind, such as ``[email]``.

    Words that tell too much become ``[number]``, ``[name]`` (with a capital) or ``[word]``, or are removed. Where
    spans overlap the first one counts, and what others cover beyond it goes.
    """
    text = F.col("row.text")
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def label(span: Column) -> Column:
        word = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        general = F.when(word.rlike("^[0-9]"), "[number]").when(word.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        return F.when(span["kind"] == KINDS.index("general"), general).when(span["kind"] == KINDS.index("removed"), "").otherwise(
            F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), span["kind"]), F.lit("]")))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["parts"], F.array(between, label(span)))
        return F.struct(F.when(span["start"] >= state["at"], new).otherwise(state["parts"]).alias("parts"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    clean = F.aggregate("spans", start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    found = scan(docs, min_texts)
    new = {"text": F.when(F.size("spans") > 0, clean).otherwise(text)}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
