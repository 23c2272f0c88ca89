"""Phrases whose words occur together far more often than by chance, by dynamic itemset counting.

The documents are dealt into shards, and the shards are scanned in a cycle. Phrases
of all lengths are counted side by side: a longer phrase joins in after the first
shard by whose end both phrases one word shorter have reached the least count, and
stays for exactly one full cycle. So its count covers every shard once, while no
length waits for the one before to finish, and phrases with a rare part are never counted.

Which phrases have reached the least count is kept in a table of ``SLOTS`` bytes, filled
by hash, that travels to every task; each byte holds the scan after which a phrase of that
slot got there. Phrases that share a slot by chance are counted too, for a full cycle of
their own, so they cost time but change nothing. The table's size never depends on the data.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.session import scratch_dir

SLOTS = 1 << 24
_NEVER = 255
_BYTES_AT_ONCE = 1 << 24
_ROWS_AT_ONCE = 1 << 16
_STOP = b"."
# A piece ends at any of these; all become one mark that no word can hold.
_MARKS = bytes.maketrans(b".,;:!?\n\v\f\r", _STOP * 10)
_COUNTS = "lang string, phrase binary, words int, begun int, slot int, n long"


def _read(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The texts as numbers of their words, in lower case (A-Z only), and the words themselves.

    Number 0 is the mark, which stands between pieces and at either end.
    """
    marked = (text.lower().translate(_MARKS).replace(_STOP, b" . ") for text in texts)
    whole = pa.array([b" . ".join([_STOP, *marked, _STOP])], pa.large_string())
    words = pc.ascii_split_whitespace(whole).flatten().dictionary_encode()
    return words.indices.to_numpy(), words.dictionary.cast(pa.large_binary()).cast(pa.binary())


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def _tally(words: pa.Array, text: np.ndarray, places: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different phrases that start at ``places``, the place of each one's first occurrence, and their counts."""
    same = pd.factorize(text[places])[0]
    for more in range(1, length):
        same = pd.factorize(same * len(words) + text[places + more])[0]
    counts = np.bincount(same)
    first = np.zeros(len(counts), np.int64)
    first[same[::-1]] = places[::-1]
    parts = [words.take(pa.array(text[first + more])) for more in range(length)]
    return pc.binary_join_element_wise(*parts, b" "), first, counts


def _rows(lang: str, phrases: pa.Array, words: int, begun: np.ndarray, slots: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    columns = {"lang": pa.repeat(lang, len(n)), "phrase": phrases, "words": pa.repeat(pa.scalar(words, pa.int32()), len(n)),
               "begun": pa.array(begun, pa.int32()), "slot": pa.array(slots, pa.int32()), "n": pa.array(n, pa.int64())}
    return iter(pa.table(columns).to_batches(max_chunksize=_ROWS_AT_ONCE))


def _count(lang: str, texts: list[bytes], levels: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that take part in this scan, over one stretch of texts."""
    text, words = _read(texts)
    hashes = map(zlib.crc32, words.to_pylist(), repeat(zlib.crc32(lang.encode())))
    keys = last_words = _mixed(np.fromiter(hashes, np.uint64, len(words)))[text]
    # A phrase is known from the first scan on that looks for it: all its parts have had the least count by then.
    known, begun = text > 0, np.zeros(len(text), np.int16)
    if scan < shards:
        yield from _rows(lang, pa.array([b""]), 0, np.array([0]), np.array([-1]), np.array([known.sum()]))
    for length in range(1, longest + 1):
        now = np.flatnonzero(known & (begun <= scan) & (scan < begun + shards))
        slot = (keys & np.uint64(len(levels) - 1)).astype(np.int32)
        if len(now):
            phrases, first, counts = _tally(words, text, now, length)
            yield from _rows(lang, phrases, length, begun[first], slot[first], counts)
        # A slot may have been taken by another phrase before this one was first looked for.
        reached = levels[slot]
        known &= reached < _NEVER
        level = np.maximum(reached.astype(np.int16), begun - 1)
        known, begun = known[:-1] & known[1:], np.maximum(level[:-1], level[1:]) + 1
        if not known.any():
            return
        last_words = last_words[1:]
        keys = _mixed(keys[:-1] * np.uint64(3) + last_words)


def _scan(packed, scan: int, shards: int, longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(zlib.decompress(packed.value), np.uint8)
        held: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["body"].to_pylist()):
                held[lang].append(text)
                sizes[lang] += len(text) + 1
                if sizes[lang] >= _BYTES_AT_ONCE:
                    del sizes[lang]
                    yield from _count(lang, held.pop(lang), levels, scan, shards, longest)
        for lang, texts in held.items():
            yield from _count(lang, texts, levels, scan, shards, longest)

    return count


def _slots(totals: DataFrame, least: int, longest: int) -> np.ndarray:
    """Slots of the phrases with the least count, sent as a bitmap whose size the number of slots bounds."""
    words = (totals.where((F.col("n") >= least) & F.col("words").between(1, longest - 1))
             .groupBy(F.shiftright("slot", 5).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow())
    at, bits = words["at"].to_numpy().astype(np.int64), words["bits"].to_numpy()
    return np.concatenate([at[bits >> bit & 1 == 1] * 32 + bit for bit in range(32)])


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2, text: str = "text",
                  lang: str = "lang", slots: int = SLOTS) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, for all that occur ``least`` times or more.

    Returns ``lang`` (null counts as ``und``), ``phrase`` (words joined by one space), ``words`` and ``n``.
    Occurrences may overlap but never cross a piece's end. A row per language with ``words`` 0 has the
    number of all its words, rare ones included. ``slots`` is a power of two.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "phrases")
    (docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("body"),
                 (F.monotonically_increasing_id() % shards).alias("shard"))
     .write.partitionBy("shard").parquet(f"{folder}/shards"))
    dealt = spark.read.schema("lang string, body string, shard int").parquet(f"{folder}/shards")
    levels = np.full(slots, _NEVER, np.uint8)
    totals, scan, newest = None, 0, 0
    while scan < newest + shards:
        shared = spark.sparkContext.broadcast(zlib.compress(levels, 1))
        fresh = (dealt.where(F.col("shard") == scan % shards).select("lang", F.col("body").cast("binary").alias("body"))
                 .mapInArrow(_scan(shared, scan, shards, longest), _COUNTS))
        everything = fresh if totals is None else totals.unionByName(fresh)
        totals = everything.groupBy("lang", "phrase").agg(*[F.max(c).alias(c) for c in ("words", "begun", "slot")], F.sum("n").alias("n"))
        # Go on with the languages' sizes, phrases that have the least count, and those whose cycle isn't over.
        totals = totals.where((F.col("words") == 0) | (F.col("n") >= least) | (F.col("begun") + shards - 1 > scan))
        totals.write.parquet(f"{folder}/totals-{scan}")
        totals = spark.read.parquet(f"{folder}/totals-{scan}")
        shared.destroy()
        # Phrases whose cycle ended earlier have been seen to.
        reached = _slots(totals.where(F.col("begun") + shards > scan), least, longest)
        reached = reached[levels[reached] == _NEVER]
        if len(reached):
            levels[reached] = scan
            newest = scan + 1
        scan += 1
    return totals.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "n")


def _part(start, words) -> Column:
    """``words`` words of the phrase from word ``start`` (counted from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, words), " ")


def _scored(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut: ``a``, ``l``, ``r`` and ``score``."""
    parts = counts.select("lang", "phrase", F.col("n").alias("part_n"))
    cuts = (counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"),
                                             F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("first", _part(F.lit(1), F.col("k")))
            .withColumn("rest", _part(F.col("k") + 1, F.col("words") - F.col("k"))))
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    return (cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "words", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))


def _covered(counts: DataFrame, share: int) -> DataFrame:
    """Phrases that occur inside one longer phrase in at least ``share`` percent of their occurrences."""
    inner = (counts.where("words > 2").select("lang", "phrase", "words", "n", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("lang", "phrase", "n", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("at"))
             .select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    wide = "decimal(19, 0)"
    return (counts.join(inner, ["lang", "phrase"])
            .where(F.col("longer").cast(wide) * 100 >= F.col("n").cast(wide) * share).select("lang", "phrase"))


def collocations(docs: DataFrame, most: int = 2000, least: int = 30, longest: int = 4, share: int = 80, shards: int = 2,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` best collocations of each language among phrases that occur ``least`` times or more.

    A phrase of ``a`` occurrences, cut into two parts that occur ``l`` and ``r`` times, scores two million
    times ``a / (l + r)``, rounded down; of its cuts the lowest score counts, the earliest on a tie. Phrases that
    mostly occur inside one longer phrase (``share`` percent) are left out. Ties in rank go to the more
    frequent phrase, then to the first in byte order. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``; without documents nothing.
    """
    counts = phrase_counts(docs, least, longest, shards, text, lang)
    found = _scored(counts).join(_covered(counts, share), ["lang", "phrase"], "left_anti")
    best = (F.col("score").desc(), F.col("a").desc(), "phrase")
    # First in small groups, so that no task ranks all phrases of a language.
    group = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", group], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
        found = found.withColumn("rank", rank).where(F.col("rank") <= most)
    sizes = counts.where("words = 0").select("lang", "n")
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
