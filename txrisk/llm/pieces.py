"""Encoding text into the pieces of a SentencePiece model, and back.

A text is cut into units: a run of spaces and what follows it up to the next
space. No piece crosses from one unit to the next. Each different unit of a
slice of texts is encoded once, in the task that holds the texts: the pieces
that match its substrings are the edges of a lattice, and the best path to every
place is kept (Viterbi), however long the unit is. A character without a piece
is spelled in byte pieces, so every text comes back exactly.

Nothing but the pieces themselves is sent to the tasks, nothing is shuffled, and
a task's memory does not grow with the corpus.

A unigram model's scores are log probabilities. A BPE model only ranks its
pieces; a piece of rank r then counts as having a probability in proportion to
1 / r.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.words import slices, text_bytes

SPACE = "▁"
BYTE_COST = -30.0
WIDTHS = (0, 8, 16, 32, 64)


@dataclass
class Pieces:
    """The pieces of a model by id: text, log probability, and whether it is a byte."""

    texts: list[str]
    scores: list[float]
    byte_ids: list[int]
    data: list[bytes]


def read_pieces(path: str) -> Pieces:
    """The pieces of the model file at ``path``; control pieces have no text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    ranked = min(model.get_score(i) for i in range(n)) < -1000
    texts, scores, data, byte_ids = [], [], [], [0] * 256
    for i in range(n):
        piece, score = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append("")
            data.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append("")
            data.append(b"")
        else:
            texts.append(piece.replace(SPACE, " "))
            data.append(texts[-1].encode())
        scores.append(-float(np.log(2 - score)) if ranked else float(score))
    return Pieces(texts, scores, byte_ids, data)


@dataclass
class Lattice:
    """The pieces as a tree of bytes: ``step[node, byte]`` is the next node, 0 for none; ``piece[node]`` ends there."""

    step: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    known: dict[str, tuple[int, float]]
    longest: int


def lattice(pieces: Pieces) -> Lattice:
    """The tree of the pieces with a text. Nodes that go on come first, so that ``step`` has rows for them only."""
    known = {t: (i, s) for i, (t, s) in enumerate(zip(pieces.texts, pieces.scores)) if t}
    data = {t.encode(): i for t, (i, _) in known.items()}
    inner = {b""} | {t[:n] for t in data for n in range(len(t))}
    node = {t: n for n, t in enumerate([*sorted(inner), *sorted(data.keys() - inner)])}
    step, piece = np.zeros((len(inner), 256), np.int32), np.full(len(node), -1, np.int32)
    for t, n in node.items():
        piece[n] = data.get(t, -1)
        if t:
            step[node[t[:-1]], t[-1]] = n
    return Lattice(step, piece, np.array(pieces.scores), np.array(pieces.byte_ids, np.int32), known,
                   max(map(len, known), default=1))


def best_path(unit: str, pieces: Lattice) -> list[int]:
    """The ids of the best path over the whole of ``unit``; of equal ones, that with the longest last pieces."""
    total, back = [0.0], [(0, 0)]
    for stop in range(1, len(unit) + 1):
        best, way = -np.inf, (0, 0)
        for start in range(max(0, stop - pieces.longest), stop):
            piece = pieces.known.get(unit[start:stop])
            if piece is None and start == stop - 1:
                piece = (-1, BYTE_COST * len(unit[start].encode()))
            if piece and total[start] + piece[1] > best:
                best, way = total[start] + piece[1], (start, piece[0])
        total.append(best)
        back.append(way)
    ids, stop = [], len(unit)
    while stop:
        start, i = back[stop]
        ids += [i] if i >= 0 else [int(pieces.byte_ids[b]) for b in reversed(unit[start:stop].encode())]
        stop = start
    return ids[::-1]


def best_paths(units: pa.Array, pieces: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, sizes)``: the ids of the best paths over all ``units`` in a row, and how many each unit has.

    Units of up to 64 bytes go through the lattice side by side, byte by byte; longer ones one at a time.
    """
    data, at = text_bytes(units)
    width, sizes, found = np.diff(at), np.zeros(len(units), np.int64), []
    for low, top in zip(WIDTHS, WIDTHS[1:]):
        rows = np.flatnonzero((width > low) & (width <= top))
        if len(rows):
            found += walk(np.append(data, np.zeros(top, np.uint8)), at[rows], width[rows], rows, sizes, pieces)
    for row in np.flatnonzero(width > WIDTHS[-1]).tolist():
        ids = best_path(data[at[row]:at[row + 1]].tobytes().decode(), pieces)
        sizes[row] = len(ids)
        found.append((np.full(len(ids), row), np.arange(len(ids))[::-1], np.array(ids, np.int32)))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.int32)
    for row, from_end, ids in found:
        out[ends[row] - 1 - from_end] = ids
    return out, sizes


def walk(data: np.ndarray, at: np.ndarray, width: np.ndarray, rows: np.ndarray, sizes: np.ndarray, pieces: Lattice,
         ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best paths of units of like width, as ``(row, place from the end, id)``; sets their ``sizes``."""
    top = int(width.max())
    letters = data[at + np.arange(top)[:, None]]
    letters[np.arange(top)[:, None] >= width] = 0  # no piece holds a zero byte
    total = np.full((top + 1, len(rows)), -np.inf)
    total[0] = 0
    came, span = np.zeros((top + 1, len(rows)), np.int32), np.zeros((top + 1, len(rows)), np.uint8)

    def reach(start: int, size: int, units: np.ndarray, ids: np.ndarray, cost: np.ndarray | float) -> None:
        score = total[start, units] + cost
        better = score > total[start + size, units]
        units = units[better]
        total[start + size, units], came[start + size, units], span[start + size, units] = score[better], ids[better], size

    for start in range(top):
        units = np.flatnonzero(width > start)
        node = pieces.step[0, letters[start, units]]
        for size in range(1, top - start + 1):
            units, node = units[node > 0], node[node > 0]
            ends = pieces.piece[node] >= 0
            ids = pieces.piece[node[ends]]
            reach(start, size, units[ends], ids, pieces.score[ids])
            on = node < len(pieces.step)
            units, node = units[on], node[on]
            if not len(units) or start + size == top:
                break
            node = pieces.step[node, letters[start + size, units]]
        units = np.flatnonzero(width > start)
        reach(start, 1, units, pieces.byte_ids[letters[start, units]], BYTE_COST)
    found, place, live, n = [], width.copy(), np.arange(len(rows)), 0
    while len(live):
        found.append((rows[live], np.full(len(live), n), came[place[live], live]))
        sizes[rows[live]] += 1
        place[live] -= span[place[live], live]
        live, n = live[place[live] > 0], n + 1
    return found


def encode_texts(texts: pa.Array, pieces: Lattice) -> pa.Array:
    """The piece ids of each text, with a space before it."""
    empty, space = (pa.scalar(t, pa.large_string()) for t in ("", " "))
    data, at = text_bytes(pc.binary_join_element_wise(empty, texts.cast(pa.large_string()), space).fill_null(""))
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(begins)
    units = pa.Array.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(np.append(start, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    ids, sizes = best_paths(units.dictionary, pieces)
    unit = units.indices.to_numpy()
    n = sizes[unit]
    ends = np.cumsum(n)
    flat = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[unit] - (ends - n), n)]
    offsets = np.append(0, ends)[np.searchsorted(start, at)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=texts.is_null())


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text, ids``: the piece ids of each text.

    A null text has null ids, an empty one the space before it. Repeated rows are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lattice(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 2_000_000):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], encode_texts(part["text"], shared.value)],
                                                 ["doc_id", "text", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, ids array<int>")


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of an array of piece ids, without the space that encoding puts before it."""
    # one literal, as an array of 32,000 literals would take seconds to plan
    data = F.split(F.lit(",".join(d.hex() for d in pieces.data)), ",")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(data, i)), "")).cast("string")
    return F.substring(joined, 2, 2**31 - 1)
