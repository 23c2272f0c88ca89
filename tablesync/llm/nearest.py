"""Exact top-k search by inner product with a k-d tree per shard.

Vectors are dealt into shards of bounded size. A shard's tree is split at medians
of the widest dimension, and every node keeps the tight bounding box of its
vectors. The largest inner product that a box allows decides which node is
visited next, and a query ends when no box left can beat its k-th best score.

A query first searches its own shard. The k-th best score found there goes with it
to all other shards, which return only vectors that beat it. Queries stream
through a shard in batches, so a task holds one shard and one batch.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.llm.rows import numbered

SHARD_ROWS = 65_536
LEAF = 64
FOUND = "query long, query_id long, score double, vec_id long, row long"


class Tree:
    """A k-d tree over integer-valued vectors; finds the largest inner products exactly."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        order = np.arange(len(ids))
        # Per node: low corner, high corner, smallest id, first and last vector, children.
        self._nodes: list[tuple] = []
        self._vectors, self._ids, self._rows = vectors, ids, rows
        self._build(order, 0)
        self._vectors, self._ids, self._rows = vectors[order], ids[order], rows[order]

    def _build(self, order: np.ndarray, start: int) -> int:
        inside = self._vectors[order]
        low, high = inside.min(axis=0), inside.max(axis=0)
        at = len(self._nodes)
        self._nodes.append(())
        children = None
        if len(order) > LEAF:
            half = len(order) // 2
            order[:] = order[np.argpartition(inside[:, np.argmax(high - low)], half)]
            children = self._build(order[:half], start), self._build(order[half:], start + half)
        self._nodes[at] = low, high, int(self._ids[order].min()), start, start + len(order), children
        return at

    def best(self, query: np.ndarray, own: int, k: int, floor: tuple[float, int]) -> list[tuple]:
        """The k best (negated score, id, row) that come before ``floor``, without the row ``own``."""
        above, below = np.maximum(query, 0), np.minimum(query, 0)
        rank = lambda n: (-(above @ self._nodes[n][1] + below @ self._nodes[n][0]), self._nodes[n][2], n)
        found: list[tuple] = []
        ahead = [rank(0)]
        while ahead and ahead[0][:2] <= floor:
            _, _, start, end, children = self._nodes[heapq.heappop(ahead)[2]][1:]
            if children:
                for child in map(rank, children):
                    if child[:2] <= floor:
                        heapq.heappush(ahead, child)
                continue
            scores = self._vectors[start:end] @ query
            hits = [(-float(scores[i]), int(self._ids[start + i]), int(self._rows[start + i]))
                    for i in np.flatnonzero(scores >= -floor[0])]
            found = sorted(found + [hit for hit in hits if hit[2] != own and hit[:2] <= floor])[:k]
            if len(found) == k:
                floor = min(floor, found[-1][:2])
        return found


def _search(k: int, dims: int):
    """Search each shard of a partition whose rows come sorted by shard, vectors before queries."""

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch.column("vector")
        wide = np.zeros((len(lists), dims))
        lengths = np.diff(lists.offsets.to_numpy())
        wide[np.arange(dims) < lengths[:, None]] = lists.flatten().to_numpy()
        return wide

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            vectors, out = matrix(batch), []
            ids, rows, scores, floor_ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "row", "floor", "floor_id"))
            cuts = np.flatnonzero(np.diff(shards)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)]):
                if start == end:
                    continue
                if shards[start] != shard:
                    shard, held, tree = shards[start], [], None
                middle = start + int(np.argmax(asks[start:end])) if asks[start:end].any() else end
                if middle > start:
                    held.append((vectors[start:middle], ids[start:middle], rows[start:middle]))
                if middle < end and tree is None and held:
                    tree, held = Tree(*map(np.concatenate, zip(*held))), []
                for i in range(middle, end if tree else middle):
                    for score, vec_id, row in tree.best(vectors[i], rows[i], k, (-scores[i], floor_ids[i])):
                        out.append((rows[i], ids[i], -score, vec_id, row))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["query", "query_id", "score", "vec_id", "row"])

    return search


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
          embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that meets the SQL condition ``is_query``.

    Each component x counts as floor(scale * x), so scores are whole numbers; they are
    exact below 2**53. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    Ties go to the smaller id. A row is no candidate for itself, but a repeated row is.
    Rows without an id, and vectors that are null, empty or hold a null or non-finite
    component, take no part. Short vectors count as filled up with zeros.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    # `is_query` is evaluated on the caller's columns.
    usable = F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & F.forall(F.col(embedding).cast("array<double>"), finite)
    rows = (numbered(vectors, vec_id=F.col(vec_id).cast("long"), usable=F.coalesce(usable, F.lit(False)),
                     asked=F.coalesce(F.expr(is_query), F.lit(False)), vector=whole)
            .where("usable").drop("usable").checkpoint())
    count, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(math.ceil(count / SHARD_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    home = F.pmod(F.xxhash64("row"), F.lit(shards))
    nothing = {"floor": F.lit(float("-inf")), "floor_id": F.lit((1 << 63) - 1)}
    stored = rows.drop("asked").withColumns({"shard": home, "asks": F.lit(False), **nothing})
    queries = rows.where("asked").drop("asked").withColumn("asks", F.lit(True))

    def search(asked: DataFrame) -> DataFrame:
        return (stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
                .mapInArrow(_search(k, dims or 0), FOUND))

    first = search(queries.withColumns({"shard": home, **nothing})).checkpoint()
    worst = first.groupBy("query").agg(F.count("*").alias("n"), F.max(F.struct(-F.col("score"), "vec_id")).alias("kth")).where(F.col("n") == k)
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home)
    carried = (queries.join(worst, queries["row"] == worst["query"], "left")
               .select(queries["*"], F.coalesce(-F.col("kth.col1"), nothing["floor"]).alias("floor"),
                       F.coalesce("kth.vec_id", nothing["floor_id"]).alias("floor_id"), F.explode(others).alias("shard")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (first.unionByName(search(carried)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
