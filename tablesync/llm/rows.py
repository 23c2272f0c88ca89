"""Row numbers that tie an operator's decisions back to the documents they concern.

Ids can be null or repeated, so operators decide about rows. A row's number is
its place in the scan: the same files give the same numbers each time they are
read, also when a lost task is run again or executors come and go between two
reads. Pass documents as read from files (or from ``checkpoint()``), not as the
output of a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import scratch_dir

MIN_SPLITS = "spark.sql.files.minPartitionNum"


def _hold_splits(spark: SparkSession) -> None:
    """Keep files split alike in every scan: by default the splits follow the number of live cores."""
    if spark.conf.get(MIN_SPLITS, None) is None:
        spark.conf.set(MIN_SPLITS, str(spark.sparkContext.defaultParallelism))


def numbered(docs: DataFrame, **columns: Column) -> DataFrame:
    """The given expressions over ``docs``, one row each, with the row's number as ``row``."""
    _hold_splits(docs.sparkSession)
    return docs.select(F.monotonically_increasing_id().alias("row"),
                       *[expr.alias(name) for name, expr in columns.items()])


def _whole(docs: DataFrame) -> DataFrame:
    return numbered(docs, doc=F.struct("*"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose number is in ``dropped.row``."""
    return _whole(docs).join(dropped.select("row"), "row", "left_anti").select("doc.*")


def repeat_rows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` (``row``, ``copies`` of at least 1) says; others go."""
    return (_whole(docs).join(copies.select("row", "copies"), "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc.*"))


def stored(result: DataFrame, name: str) -> DataFrame:
    """``result`` written below the shared folder and read again, so that it is computed once and survives lost executors."""
    folder = scratch_dir(result.sparkSession, name)
    result.write.parquet(folder)
    return result.sparkSession.read.schema(result.schema).parquet(folder)
