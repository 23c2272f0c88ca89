"""Conversations as a trie of shared beginnings, with totals of every subtree.

Conversations that begin with the same turns share a path from the root. A node's
key is the combined hash (128 bits) of its turns, so every conversation knows its
own path and the tree is never walked from node to node.

Subtree totals roll up in bands of ``height`` levels. Each node passes its own value
to its ancestors within its band only. The bands' top nodes then form a tree that is
``height`` times lower and is totalled in the same way. At last each top node passes
its finished total to its ancestors in the band above. So a node is copied at most
``height`` times in a pass, and the number of passes grows with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = ["high", "low"]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, the root's included: the node's key, its parent's, and the last turn's words."""
    said = turns.select("conv_id", F.lit(1).alias("part"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = said.unionByName(conversations.select("conv_id", F.lit(0).alias("part")).distinct(), allowMissingColumns=True)
    line = Window.partitionBy("conv_id").orderBy("part", "turn", "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(line) - 1)
    digest = F.sha2(F.concat_ws(" ", "depth", F.length("role"), "role", "text"), 256)
    halves = [F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.conv(F.substring(digest, at, 16), 16, -10).cast("long"))
              for at in (1, 17)]
    rows = rows.select("conv_id", "depth", *[half.alias(f"own_{name}") for name, half in zip(KEY, halves)],
                       F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("words"))
    line = Window.partitionBy("conv_id").orderBy("depth")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.bit_xor(f"own_{name}").over(so_far).alias(name) for name in KEY],
                       F.lead("depth").over(line).isNull().cast("long").alias("ends"))
    return rows.select("conv_id", "depth", *KEY, "words", "ends",
                       *[F.when(F.col("depth") > 0, F.col(name).bitwiseXOR(F.col(f"own_{name}"))).alias(f"up_{name}") for name in KEY])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _passed_up(values: DataFrame, to: Column) -> DataFrame:
    """Each node's value, once for every key in ``to``."""
    return values.select(F.explode(to).alias("to"), "leaves", "saved").select("to.*", "leaves", "saved")


def _subtree_totals(paths: DataFrame, values: DataFrame, deepest: int, height: int, step: int = 1) -> DataFrame:
    """``leaves`` and ``saved`` of ``values`` summed over each node's subtree.

    ``paths`` and ``values`` hold the levels whose depth is a multiple of ``step``. A node's ancestors
    are read from the path of the conversation that names it.
    """
    line = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-height, -1)
    above = paths.select("conv_id", "depth", F.collect_list(F.struct(*KEY)).over(line).alias("above"))
    nodes = values.join(above, ["conv_id", "depth"])
    place = F.expr(f"cast(depth div {step} % {height} as int)")
    within = F.slice("above", F.size("above") - place + 1, place)
    totals = _summed(_passed_up(nodes, F.concat(F.array(F.struct(*KEY)), within)))
    if step * height > deepest:
        return totals
    totals = totals.checkpoint()
    top = F.col("depth") % (step * height) == 0
    tops = nodes.where(top).drop("leaves", "saved").checkpoint()
    finished = _subtree_totals(paths.where(top), tops.drop("above").join(totals, KEY), deepest, height, step * height)
    from_below = _passed_up(tops.join(finished, KEY), F.col("above"))
    return _summed(totals.unionByName(from_below))


def _ends(paths: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, in order and joined by commas, of the conversations that end at each node.

    Ids are joined in short stretches first. The digest itself must read them in turn, so
    one task reads a node's stretches, one after the other.
    """
    stretches = (paths.where("ends = 1").groupBy(*KEY, F.shiftright("conv_id", 8).alias("stretch"))
                 .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(batch["high"], batch["low"], batch["ids"]):
                if (high, low) == key:
                    running.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, running.hexdigest()))
                key, running = (high, low), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(*key, running.hexdigest())], columns=[*KEY, "ends_sha256"])

    return (stretches.repartition(*KEY).sortWithinPartitions(*KEY, "stretch").select(*KEY, "ids")
            .mapInPandas(digest, "high long, low long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, null first; equal numbers by role
    and text, so repeated rows are turns of their own. Null roles and texts are empty. ``conversations`` lists
    every ``conv_id``, for those without turns; by default only conversations with turns count.

    Returns ``conv_id`` (the smallest of the node's conversations; with ``depth`` it names the node), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (of the whole
    subtree; words that a cache of shared beginnings needn't process again) and ``ends_sha256`` (of the ids of
    conversations that end here). Without conversations there is no row.
    """
    paths = _paths(turns, turns if conversations is None else conversations).checkpoint()
    nodes = (paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"),
        F.max("words").alias("words"), *[F.max(f"up_{name}").alias(f"up_{name}") for name in KEY])).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    values = nodes.select(*KEY, "conv_id", "depth", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = _subtree_totals(paths.select("conv_id", "depth", *KEY), values, deepest, height)
    up = [F.col(f"up_{name}").alias(name) for name in KEY]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(name).alias(f"up_{name}") for name in KEY], F.col("conv_id").alias("parent_conv_id"))
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return (nodes.join(totals, KEY).join(children, KEY, "left").join(_ends(paths), KEY, "left")
            .join(parents, ["up_high", "up_low"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nobody).alias("ends_sha256")))
