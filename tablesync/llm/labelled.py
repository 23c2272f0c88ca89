"""Bounded training samples and a small logistic calibration, shared by the trained scorers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id, written as text, leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` labelled texts of either label at most: ``body`` and ``label`` (0 or 1).

    ``docs`` and ``labels`` share ``doc_id``. Rows are chosen by a hash of the id before
    any text is read, so only their ids travel to the texts and the choice is the same each time.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)").distinct())
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("label") == value, F.lit(min(1.0, most / count))).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # At most about 2 * most ids, whatever the size of the tables.
    chosen = F.broadcast(known.where(draw < share))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).join(chosen, "doc_id")
            .select("body", "label"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights, intercept last, of a logistic regression by Newton steps with a small ridge.

    Without both labels there is nothing to tell apart; the intercept then gives
    the smoothed share of label 1.
    """
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = logistic(x @ weights)
        slope = x.T @ (labels - p) - penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
