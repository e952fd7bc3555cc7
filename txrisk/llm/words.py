"""Words of a text: runs of characters other than space, tab, LF, VT, FF and CR.

``words`` is the column form. ``hashed_words`` does the same for Arrow text
in a task, with one vectorised pass over the bytes instead of one Python
string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)
_IS_WORD = ~np.isin(np.arange(256), _SPACES)
_MIXER = np.random.default_rng(20_231)
_BYTE = np.where(_IS_WORD, _MIXER.integers(1, 2**63, 256, dtype=np.uint64), 0).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Catalyst may paste an expression into every place that uses it, also into
    a lambda that runs once per element; a bound variable is never pasted.
    """
    return F.transform(F.array(value), body)[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, b, b^2, ... modulo 2^64 for the odd hash base b."""
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (with a final end)."""
    texts = texts.cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(texts) == 0 or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, start, end, first)`` of the words of all ``texts`` in a row.

    ``start`` and ``end`` are byte positions in :func:`text_bytes`; the words
    of text ``i`` are ``first[i]`` to ``first[i + 1]``. Nulls have no words.
    """
    data, at = text_bytes(texts.fill_null(""))
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = at[:-1][np.diff(at) > 0]  # a word never runs on into the next text
    begins[cut] = inside[cut]
    return hashed_parts(_BYTE[data], at, inside, begins)


def hashed_parts(values: np.ndarray, at: np.ndarray, inside: np.ndarray, begins: np.ndarray,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, start, end, first)`` of the runs of bytes that are ``inside``, each from a place where one ``begins``."""
    start = np.flatnonzero(begins)
    if len(start) == 0:
        return np.zeros(0, np.uint64), start, start, np.zeros(len(at), np.int64)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    place = np.arange(len(values), dtype=np.int32)
    place[start[0]:] -= np.repeat(start.astype(np.int32), np.diff(np.append(start, len(values))))
    place[~inside] = 0
    hashes = np.add.reduceat(values * powers(int((end - start).max()))[place], start)
    return mix(hashes), start, end, np.searchsorted(start, at)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive ``hashes``, by its first place."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i: i + n]
    return mix(out)


def slices(texts: pa.Array, limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``limit`` bytes each, one row at least."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    lo = 0
    while lo < len(texts):
        done = sizes[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield lo, hi
        lo = hi
