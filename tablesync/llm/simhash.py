"""Near duplicates by SimHash fingerprints, found by multi-index hashing.

A fingerprint has a bit set where over half of the document's shingle hashes
have it. For links of up to ``d`` differing bits it is cut into ``d + 2`` segments. Two
linked fingerprints then agree in at least two whole segments, so each pair of
segments is a table, and every fingerprint is entered once in each of them.

Fingerprints that meet in a table are compared in full. Near copies often agree in the
same segments by the thousand, and comparing all of them would grow with the square of
their number. In such a crowded place each fingerprint is entered again, under all codes
in a small Hamming ball over the segments that may still differ, and linked to one
fingerprint near that code. That finds the same groups in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.llm.components import component_roots
from tablesync.llm.rows import numbered, without_rows

SEED = 42
BITS = 64
_BLOCK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text over its shingles of ``words`` words.

    A-Z count as lower case and words are split at ASCII white space. A text with
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at:at + _BLOCK].astype("<u8").view(np.uint8)
        ones += np.unpackbits(octets, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _tables(max_bits: int) -> list[int]:
    """For each table the bits that its fingerprints agree in: two of ``max_bits + 2`` segments."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    segments = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [one | other for one, other in combinations(segments, 2)]


def _ball(fixed: int, radius: int) -> list[tuple[int, int]]:
    """Every change of up to ``radius`` bits outside ``fixed``, with the number of bits."""
    free = [1 << bit for bit in range(BITS) if not fixed >> bit & 1]
    return [(_signed(sum(some)), n) for n in range(radius + 1) for some in combinations(free, n)]


def linked_fingerprints(codes: DataFrame, max_bits: int, crowd: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all different ``codes.code`` within ``max_bits`` bits, and no others.

    Where more than ``crowd`` fingerprints meet, balls take the place of comparisons; the groups are the
    same. A ball has 33 codes at two bits and about 900 at four, so this suits small distances.
    """
    tables = _tables(max_bits)
    places = F.array(*[F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                       for i, mask in enumerate(tables)])
    entries = codes.select("code", F.explode(places).alias("place")).select("code", "place.*")
    shared = entries.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = entries.join(shared, ["table", "key"]).checkpoint()

    few = met.where(F.col("n") <= crowd).select("table", "key", "code")
    pairs = (few.withColumnRenamed("code", "a").join(few.withColumnRenamed("code", "b"), ["table", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))

    # The halfway code of a link is in both balls. An end that is at most half the distance away (rounded
    # down) is within the whole distance of every other fingerprint there, so all are linked to such a one.
    ball = codes.sparkSession.createDataFrame(
        [(i, change, n) for i, mask in enumerate(tables) for change, n in _ball(mask, (max_bits + 1) // 2)],
        "table int, change long, changed int")
    near = (met.where(F.col("n") > crowd).join(F.broadcast(ball), "table")
            .select("table", "code", "changed", F.col("code").bitwiseXOR(F.col("change")).alias("halfway")))
    hub = F.min(F.when(F.col("changed") <= max_bits // 2, F.col("code"))).over(Window.partitionBy("table", "halfway"))
    spokes = near.select(hub.alias("a"), F.col("code").alias("b")).where("a != b")
    return pairs.select("a", "b").unionByName(spokes)


def near_groups(docs: DataFrame, words: int, max_bits: int, text: str = "text",
                doc_id: str = "doc_id") -> DataFrame:
    """Assign every row of ``docs`` to its group of near duplicates.

    Groups are the connected components of fingerprints at most ``max_bits`` bits
    apart. Returns ``row``, ``doc_id``, ``fingerprint`` (hexadecimal),
    ``component_id`` (the group's smallest id, null only if all are) and ``kept``
    (true for the one row that stands for the group). Null and empty texts share
    fingerprint zero. Null ids rank last; of rows that share an id, the first read stays.
    """
    @F.pandas_udf("long")
    def code_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda body: fingerprint(body, words))

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = numbered(docs, doc_id=F.col(doc_id), code=code_of(body)).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    codes = rows.groupBy("code").agg(first.alias("first")).checkpoint()
    roots = component_roots(linked_fingerprints(codes.select("code"), max_bits))
    rooted = (codes.join(roots, codes["code"] == roots["node"], "left")
              .select("code", "first", F.coalesce("root", "code").alias("root")))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = rooted.join(heads, "root").select("code", "head")
    return (rows.join(named, "code")
            .select("row", "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept")))


def drop_near_copies(docs: DataFrame, words: int, max_bits: int, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged."""
    return without_rows(docs, near_groups(docs, words, max_bits, text, doc_id).where(~F.col("kept")))
