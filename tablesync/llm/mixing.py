"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. A document is taken the whole number
of times its source's ratio of target to size allows, and once more with the
ratio's fraction as inclusion probability. The cube method turns these
probabilities into yes or no: it moves those of three documents at a time along
the one direction that keeps both their sum and their sum weighted by size, so
the numbers of documents and of words stay balanced, until a probability
reaches 0 or 1.

Sources are dealt into parts of bounded size that are balanced in parallel. Each
part leaves at most two undecided documents; these are gathered into parts again
until one part per source is left, where the last two are rounded to the nearest
number of words.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.llm.rows import numbered, repeat_rows

WORD = r"[^\x20\x09-\x0D]+"
PART_ROWS = 4096
LANDING = 12
_EDGE = 1e-9


def source_targets(totals: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above ``cap`` times its size.

    ``totals`` has one row per source: ``source`` and ``source_size``. Sources take
    the weights in turn in code point order, null last. What a capped source can't
    take goes to the others by weight. Returns ``source``, ``source_size``, ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("cap", F.col("source_size") * float(cap))
               .withColumn("fills_at", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of cap / weight; each row sees the level if all before it are full.
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (weighed.withColumn("level", (F.sum("source_size").over(everything)
                                           - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                                 / F.sum("weight").over(onward))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level")))
                          .over(everything)["level"]))
    return levels.select("source", "source_size",
                         F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def balance(chances: list[float], sizes: list[float], rng: random.Random) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their size-weighted sum.

    At most two stay undecided. Each expected value is the probability given.
    """
    chances, live = list(chances), []
    for i, chance in enumerate(chances):
        if not _EDGE < chance < 1 - _EDGE:
            chances[i] = float(round(chance))
            continue
        live.append(i)
        if len(live) == 3:
            a, b, c = (sizes[j] for j in live)
            way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            up = min((1 - chances[j] if w > 0 else chances[j]) / abs(w) for j, w in zip(live, way) if w)
            down = min((chances[j] if w > 0 else 1 - chances[j]) / abs(w) for j, w in zip(live, way) if w)
            step = up if rng.random() * (up + down) < down else -down
            for j, w in zip(live, way):
                moved = chances[j] + step * w
                chances[j] = moved if _EDGE < moved < 1 - _EDGE else float(round(moved))
            live = [j for j in live if 0 < chances[j] < 1]
    return chances


def land(chances: list[float], sizes: list[float]) -> list[float]:
    """Round the last undecided documents, then make up for what that takes from the balance.

    As long as it brings the words taken nearer to what was due, the one decision
    that does so best is reversed, at most ``LANDING`` times.
    """
    live = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    if not live:
        return chances
    picks, words = np.round(chances), np.array(sizes)
    off = float((picks - chances) @ words)
    for _ in range(LANDING):
        after = off + words * (1 - 2 * picks)
        best = int(np.argmin(np.abs(after)))
        if abs(after[best]) >= abs(off):
            break
        picks[best], off = 1 - picks[best], float(after[best])
    return picks.tolist()


def _decide(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """One round: balance each part of each source; ``most`` is the largest source's row count."""
    parts = F.greatest(F.lit(1), F.ceil(F.col("source_rows") * (1.0 / PART_ROWS)))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), F.lit(seed)), parts))
    final = most <= PART_ROWS

    def decide(part: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: those left undecided at the end are then short.
        part = part.sort_values(["size", "doc_id", "row"], ascending=[False, True, True], na_position="last")
        rng = random.Random(f"{seed} {part['source'].iloc[0]} {part['part'].iloc[0]}")
        sizes = part["size"].astype(float).tolist()
        chances = balance(part["chance"].tolist(), sizes, rng)
        return part.assign(chance=land(chances, sizes) if final else chances)

    return dealt.groupBy("source", "part").applyInPandas(decide, dealt.schema).drop("part")


def mix(docs: DataFrame, weights: Sequence[float], cap: float = 3.0, seed: int = 7, text: str = "text",
        source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Decide how often each row of ``docs`` is taken so that sources meet their targets.

    Returns ``row``, ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words taken, repeats counted). Null texts
    have no words; null is a source of its own. The choice depends on ids, sizes and
    ``seed`` alone, so a rerun agrees. ``copies`` never exceeds ``cap`` rounded up.
    """
    rows = numbered(docs, doc_id=F.col(doc_id).cast("long"), source=F.col(source).cast("string"),
                    size=F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")).checkpoint()
    targets = source_targets(totals.drop("source_rows"), weights, cap)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = (targets.withColumnRenamed("source", "name").withColumn("ratio", ratio)
              .join(totals.select(F.col("source").alias("same"), "source_rows"), F.col("name").eqNullSafe(F.col("same")))
              .drop("same").checkpoint())
    open_rows = (rows.join(shares, rows["source"].eqNullSafe(shares["name"])).drop("name")
                 .withColumn("chance", F.col("ratio") - F.floor("ratio")))
    most, settled = totals.agg(F.max("source_rows")).first()[0] or 0, []
    while True:
        decided = _decide(open_rows, most, seed).checkpoint()
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(decided.where(~undecided))
        if most <= PART_ROWS:
            break
        left = 2 * math.ceil(most / PART_ROWS)
        open_rows, most, seed = (decided.where(undecided)
                                 .withColumn("source_rows", 2 * F.ceil(F.col("source_rows") * (1.0 / PART_ROWS)))), left, seed + 1
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionByName(more)
    copies = (F.floor("ratio") + F.round("chance")).cast("long")
    return (taken.withColumn("copies", copies)
            .select("row", "doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed(docs: DataFrame, weights: Sequence[float], cap: float = 3.0, **columns: str) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix`` takes it, all columns unchanged."""
    return repeat_rows(docs, mix(docs, weights, cap, **columns).where("copies > 0"))
