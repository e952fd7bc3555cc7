"""Secrets in documents: passwords, access keys, long hexadecimal keys, service tokens.

An Aho-Corasick automaton finds all keywords in one pass over a text. Anchored
patterns run only where a keyword begins, or where a run of hexadecimal digits
is long enough. Tokens that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(
    r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
MIN_HEX = 32
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HEX = bytes(1 if chr(c) in "0123456789abcdef" else 0 for c in range(256))


@cache
def automaton() -> ahocorasick.Automaton:
    """Finds the keywords in ASCII-lower-case text."""
    found = ahocorasick.Automaton()
    for kind, keys in KEYWORDS.items():
        for key in keys:
            found.add_word(key, (kind, len(key)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """The CRC-32 of a token's body as six base-62 digits."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = DIGITS[digit] + out
    return out


def find(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of ``text`` as ``(kind, start, end)`` in code points, in order.

    The matches of a kind are leftmost and do not overlap; those too short or
    with a wrong checksum are dropped afterwards.
    """
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    hits: dict[str, list[int]] = {kind: [] for kind in KINDS}
    for last, (kind, size) in automaton().iter(data.translate(_LOWER).decode("utf-8", "surrogatepass")):
        hits[kind].append(last + 1 - size)
    at = (runs := data.translate(_HEX)).find(b"\x01" * MIN_HEX)
    place = done = 0
    while at >= 0:
        place, done = place + len(data[done:at].decode("utf-8", "surrogatepass")), at
        hits["hex"].append(place)
        end = runs.find(b"\x00", at)
        at = runs.find(b"\x01" * MIN_HEX, end) if end >= 0 else -1
    found = []
    rules = (("assign", ASSIGN, lambda m: len(m[1]) >= 8), ("access", ACCESS, lambda m: len(m[0]) >= 16),
             ("hex", HEX, lambda m: True), ("github", GITHUB, lambda m: checksum(m[1]) == m[2]),
             ("npm", NPM, lambda m: checksum(m[1]) == m[2]))
    for kind, pattern, valid in rules:
        end = 0
        for start in sorted(hits[kind]):
            if start >= end and (m := pattern.match(text, start)):
                end = m.end()
                if valid(m):
                    found.append((kind, start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_all(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """:func:`find` for each text of the batches of a column."""
    for batch in texts:
        yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find(t)] for t in batch], dtype=object)


def secret_spans(text: Column) -> Column:
    """The secrets of a text column, as an array of ``(kind, start, end)``."""
    return F.pandas_udf(find_all, SPANS)(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each secret replaced by ``[secret]``; overlapping spans become one."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            F.concat(state["out"], between, F.lit("[secret]")).alias("out"), span["end"].alias("at"))).otherwise(
            F.struct(state["out"].alias("out"), F.greatest(state["at"], span["end"]).alias("at")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, state, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of the secrets in each text; none for a null text."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced, and ``n_chars``, if there, counted anew."""
    clean = redacted(F.col("row.text"), F.col("spans"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), secret_spans(docs["text"]).alias("spans"))
    rows = rows.select("row", F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
