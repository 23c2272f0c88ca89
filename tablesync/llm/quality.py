"""Quality scores from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text is compressed block by block with each. The difference of the two
sizes, divided by their sum, says which kind of text it resembles; with the
share of bytes that compression saves, which gives away endless repetition, it
is calibrated to a probability by a logistic regression.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.labelled import fit_logistic, logistic, training_rows

BLOCK = 1024
DICTIONARY_BYTES = 64 << 10
SAMPLE_BLOCKS = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights that calibrate their sizes."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()


class _Sizer:
    """Compresses texts with both dictionaries; built once per task."""

    def __init__(self, model: QualityModel) -> None:
        self._sides = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(side), write_content_size=False,
            write_checksum=False, write_dict_id=False) for side in (model.good, model.bad)]

    def features(self, body: bytes) -> list[float]:
        good, bad = (sum(len(side.compress(body[at:at + BLOCK])) for at in range(0, len(body), BLOCK))
                     for side in self._sides)
        if not body:
            return [0.0] * 5
        apart, kept = (bad - good) / (bad + good), np.log((good + bad) / (2 * len(body)))
        return [10 * apart, kept, 100 * apart * apart, kept * kept, 10 * apart * kept]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the blocks themselves where there are too few to train on.

    Training learns from the first blocks and tries its settings on the last, so they are shuffled.
    """
    blocks = sorted(blocks)
    random.Random(0).shuffle(blocks)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(blocks)[-DICTIONARY_BYTES:] or b" " * 8


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 20_000) -> QualityModel:
    """Fit a model on about ``most`` labelled rows of either label at most.

    One half of the rows, by a hash of their text, teaches the dictionaries and the other half the
    calibration: a dictionary compresses its own texts unusually well. The dictionaries see about
    ``SAMPLE_BLOCKS`` blocks of each label at most, drawn from anywhere in those rows' texts. Null and empty texts teach only the calibration.
    """
    rows = training_rows(docs, labels, label, most).select(F.col("body").cast("binary").alias("body"), "label").checkpoint()
    calibrates = F.xxhash64("body") % 2 == 0
    starts = F.sequence(F.lit(1), F.octet_length("body"), F.lit(BLOCK))
    blocks = (rows.where(~calibrates & (F.octet_length("body") > 0)).select("label", "body", F.explode(starts).alias("at"))
              .select("label", F.substring("body", F.col("at"), F.lit(BLOCK)).alias("block")))
    counts = {row["label"]: row["count"] for row in blocks.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("block"), F.lit(1 << 20)) / float(1 << 20)
    sides = [[bytes(row["block"]) for row in blocks.where((F.col("label") == side) & (
        draw < SAMPLE_BLOCKS / counts.get(side, 1))).select("block").collect()] for side in (1, 0)]
    model = QualityModel(*map(_dictionary, sides))

    @F.pandas_udf("array<double>")
    def features(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizer = _Sizer(model)
        for batch in bodies:
            yield batch.map(sizer.features)

    seen = rows.where(calibrates).select(features("body").alias("x"), "label").toPandas()
    if seen.empty:
        return QualityModel(model.good, model.bad, (0.0,) * 6)
    weights = fit_logistic(np.array(seen["x"].tolist()), seen["label"].to_numpy(float))
    return QualityModel(model.good, model.bad, tuple(weights))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability (0 to 1) that the whole text in column ``text`` is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizer, weights = _Sizer(model), np.array(model.weights)
        for batch in bodies:
            x = np.array([sizer.features(body) for body in batch]).reshape(len(batch), -1)
            yield pd.Series(logistic(x @ weights[:-1] + weights[-1]) if len(batch) else [], dtype=float)

    return score(F.coalesce(F.col(text), F.lit("")).cast("binary"))
