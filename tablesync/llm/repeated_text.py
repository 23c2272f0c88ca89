"""Text that documents repeat, found by naming sampled substrings and comparing what lies between the samples.

A byte is repeated if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same document or another one. As in a suffix array built
from a difference cover, only sampled positions are named and sorted at first, and
the positions between them are merged in where the samples can't decide:

1. *Sample.* Each start of a ``length``-byte string is served by one sampled
   position inside the string, the one whose next few bytes hash lowest. Equal
   strings are served by the same place in them, wherever they occur.
2. *Name.* The starts that share a sample form a run. A run's short name is the hash
   of the bytes that all its strings have in common; its long name covers all their bytes.
   Runs with equal long names repeat each other from end to end, so most repeated
   text is settled here. A short name that occurs once has no repeated string.
3. *Recurse.* Where runs share a short name but not the long one, one run of each long
   name is parted into shorter runs. Their strings have more in common, so their short
   names are longer, and naming starts again.
4. *Compare.* The last runs are single strings, and equal names are equal strings.

Equality rests on 128 bits. Samples are a hundredth of the text or less, unless it
repeats a few bytes over and over. Nothing is compared in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.rows import numbered, stored

PIECE = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
# A run: ``width`` starts from ``at`` on, of those from ``base`` on that would share its short name.
# It is ``alone`` unless equal runs have settled it already; then it only serves to settle others.
_RUN = "row long, at int, width int, base int, alone boolean, name long, context long"


class _Names:
    """Names (hashes) of any substring of a buffer, from prefix sums over random values per byte."""

    def __init__(self, size: int) -> None:
        draw = np.random.default_rng(1)
        self._values = draw.integers(0, 1 << 64, 256, dtype=np.uint64)
        base = int(draw.integers(0, 1 << 62)) * 4 + 3
        self._powers = self._series(base, size)
        self._inverse = self._series(pow(base, -1, 1 << 64), size)

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        series = np.full(size, base, np.uint64)
        series[0] = 1
        return np.cumprod(series)

    def read(self, buffer: np.ndarray) -> None:
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(self._values[buffer] * self._powers[:len(buffer)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        name = (self._sums[end] - self._sums[start]) * self._inverse[start]
        name = (name ^ (name >> np.uint64(32))) * _MIX
        return name ^ (name >> np.uint64(29))


def _buffers(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple]:
    """Texts joined to buffers of about ``PIECE`` bytes; longer ones in pieces that share ``length - 1`` bytes.

    Yields the buffer and, for each piece: row, place in its text, place in the buffer, number of starts, and extra.
    """
    held, size = [], 0
    for batch in batches:
        extras = batch["extra"] if "extra" in batch else [None] * len(batch)
        for row, body, extra in zip(batch["row"], batch["body"], extras):
            for at in range(0, len(body) - length + 1, PIECE):
                piece = body[at:at + PIECE + length - 1]
                if held and size + len(piece) > PIECE + length:
                    yield _joined(held, length)
                    held, size = [], 0
                held.append((row, at, piece, extra))
                size += len(piece)
    if held:
        yield _joined(held, length)


def _joined(held: list[tuple], length: int) -> tuple:
    rows, places, pieces, extras = zip(*held)
    sizes = np.array([len(piece) for piece in pieces])
    return (np.frombuffer(b"".join(pieces), np.uint8), np.array(rows), np.array(places), np.cumsum(sizes) - sizes,
            sizes - length + 1, extras)


def _ranges(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` on, as many as ``counts`` says."""
    return np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive keys, by doubling."""
    span = 1
    while 2 * span <= width:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    return keys if span == width else np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])


def _named(names: _Names, length: int, reach: int, at: np.ndarray, width: np.ndarray, base: np.ndarray) -> dict:
    """Short and long names of runs, given by their places in the buffer."""
    shape = ((at - base) << 32 | width).astype(np.uint64)
    return {"name": names.of(base + reach - 1, base + length).view(np.int64),
            "context": (names.of(at, at + width - 1 + length) ^ (shape * _MIX)).view(np.int64)}


def _first_runs(length: int, reach: int):
    """Finds the runs of starts that share a sample; a sample serves the ``reach`` starts up to it at most."""
    few = length - reach + 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = _Names(2 * PIECE + 2 * length)
        for buffer, rows, places, begin, counts, _ in _buffers(batches, length):
            names.read(buffer)
            place = np.arange(len(buffer) - few + 1)
            keys = (names.of(place, place + few) & ~_PLACE) | place.astype(np.uint64)
            starts, piece = _ranges(begin, counts), np.repeat(np.arange(len(rows)), counts)
            sample = (_lowest(keys, reach) & _PLACE)[starts].astype(np.int64)
            first = np.flatnonzero(np.diff(sample, prepend=-1) | np.diff(piece, prepend=-1))
            width = np.diff(first, append=len(starts))
            at, base, piece = starts[first], sample[first] - reach + 1, piece[first]
            moved = places[piece] - begin[piece]
            yield pd.DataFrame({"row": rows[piece], "at": at + moved, "width": width, "base": base + moved, "alone": True,
                                **_named(names, length, reach, at, width, base)})

    return find


def _shorter_runs(length: int, reach: int):
    """Parts the runs in column ``extra`` into runs of at most ``reach`` starts."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = _Names(2 * PIECE + 2 * length)
        for buffer, rows, places, begin, counts, asked in _buffers(batches, length):
            # A run never crosses pieces, so the piece that holds its start holds it whole.
            runs = [(i, run["at"], run["width"], run["base"], run["alone"]) for i in range(len(rows)) for run in asked[i]
                    if places[i] <= run["at"] < places[i] + counts[i]]
            if not runs:
                continue
            piece, at, width, base, alone = np.array(runs, np.int64).T
            first = (at - base) // reach
            parts = (at + width - 1 - base) // reach - first + 1
            base = np.repeat(base, parts) + _ranges(first, parts) * reach
            piece, alone = np.repeat(piece, parts), np.repeat(alone, parts)
            end = np.minimum(np.repeat(at + width, parts), base + reach)
            at = np.maximum(np.repeat(at, parts), base)
            names.read(buffer)
            moved = places[piece] - begin[piece]
            yield pd.DataFrame({"row": rows[piece], "at": at, "width": end - at, "base": base, "alone": alone == 1,
                                **_named(names, length, reach, at - moved, end - at, base - moved)})

    return part


def _bodies(docs: DataFrame, text: str) -> DataFrame:
    return numbered(docs, body=F.coalesce(F.col(text), F.lit("")).cast("binary"))


def repeated_strings(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Where ``docs`` hold strings of ``length`` bytes that also start elsewhere.

    Returns one row per document that has any: its number ``row`` (see ``rows``) and
    ``spans``, each a start in the upper and an end in the lower 32 bits, in no order and overlapping.
    """
    bodies = _bodies(docs, text).where(F.octet_length("body") >= length)
    reach = length - max(1, min(32, length // 4)) + 1
    runs = bodies.mapInPandas(_first_runs(length, reach), _RUN)
    settled = []
    while True:
        runs = stored(runs, "runs")
        kinds = stored(runs.groupBy("name", "context").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "at", "width", "base", "alone")).alias("one")), "kinds")
        equal = runs.where("alone").join(kinds.where("n > 1").select("name", "context"), ["name", "context"])
        end = F.col("at") + F.col("width") + (length - 1)
        settled.append(equal.select("row", F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(end.cast("long")).alias("span")))
        if reach == 1:
            return reduce(DataFrame.unionByName, settled).groupBy("row").agg(F.collect_list("span").alias("spans"))
        forks = kinds.groupBy("name").agg(F.count("*").alias("contexts")).where("contexts > 1").select("name")
        run = F.struct("one.at", "one.width", "one.base", (F.col("one.alone") & (F.col("n") == 1)).alias("alone"))
        asked = kinds.join(forks, "name").groupBy("one.row").agg(F.collect_list(run).alias("extra"))
        # Two more rounds: runs of about the root of the first ones' length, then single strings.
        reach = math.isqrt(reach) if reach > 32 else 1
        runs = bodies.join(asked, "row").mapInPandas(_shorter_runs(length, reach), _RUN)


def _cut(body: bytes, spans: np.ndarray | None) -> tuple[bytes, list[int]]:
    """The bytes outside all ``spans``, and the maximal runs of removed bytes as start, end, start, end..."""
    if spans is None or not len(spans):
        return body, []
    spans = np.sort(np.asarray(spans, np.int64))
    start, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    edges = np.column_stack([start[opens], np.append(end[opens[1:] - 1], end[-1])]).ravel().tolist()
    kept = zip([0, *edges[1::2]], [*edges[::2], len(body)])
    return b"".join(body[a:b] for a, b in kept), edges


def cut_repeats(docs: DataFrame, length: int = 400, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """What is left of each document without its repeated bytes, one row per row of ``docs``.

    Returns ``doc_id``, ``body`` (the whole text in UTF-8), ``kept`` (the bytes that stay, joined; a
    cut can part a character) and ``removed`` (starts and ends of the removed runs in turn). Every
    place counts, so of two equal passages both go. Texts below ``length`` bytes stay whole.
    """
    if length < 4:
        raise ValueError("length must be at least 4 bytes")
    spans = repeated_strings(docs, length, text)
    whole = numbered(docs, doc_id=F.col(doc_id), body=F.coalesce(F.col(text), F.lit("")).cast("binary"))

    @F.pandas_udf("kept binary, removed array<long>")
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*pair) for pair in zip(bodies, spans)], columns=["kept", "removed"])

    return (whole.join(spans, "row", "left").select("doc_id", "body", cut("body", "spans").alias("cut"))
            .select("doc_id", "body", "cut.kept", "cut.removed"))
