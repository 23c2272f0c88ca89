"""Sizing and skew statistics of large sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative standard error, so a 5% error bound holds with a wide margin.
DISTINCT_LG_K = 14


def _sketch_input(df: DataFrame, column: str) -> F.Column:
    """The value the sketch hashes: integers as they are, anything else as text.

    The sketch ignores empty strings, so text gets a one-character prefix; the
    mapping stays one-to-one and the empty string counts as a value.
    """
    if isinstance(df.schema[column].dataType, (T.IntegerType, T.LongType)):
        return F.col(column)
    return F.concat(F.lit("\u0001"), F.col(column).cast("string"))


def distinct_estimates(df: DataFrame, table_name: str, columns: Sequence[str],
                       lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL values per column, ``(table_name, column_name, distinct_estimate)``.

    HLL sketches merge partially, so one pass over the table with fixed-size
    state per task gives every column's estimate. The sketch buffer is one
    binary value, which keeps the aggregation cheap per row even at high
    precision.
    """
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(c)
                   for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_estimate"))
        for c in columns]))
    return (agg.select(stacked.alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.column_name", "s.distinct_estimate"))


def heavy_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact share.

    Counting per key aggregates partially on every map task, so even a key
    holding a third of the rows adds one row per task to the shuffle. The
    total is a scalar subquery over the same per-key counts (their shuffle is
    reused), so no join and no single-task window is needed.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return (counts.select(key, (F.col("rows") / total).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))
