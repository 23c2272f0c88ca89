"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split by successive stretches of their bytes until a group holds
one document or its texts have ended. Equality is decided by the bytes alone;
no digest takes part.

The first digit is the byte length with the first bytes, so every group ends at
one place and most documents are alone after one pass. Each later digit is
wider than the one before, so the number of passes grows with the logarithm of
the longest text that has a possible twin.

A pass counts each digit within its group (map-side combined, so thousands of
copies cost a row per task) and joins the counts back to the documents. The
counts are unique per key, so adaptive execution can split a group of copies
that is larger than a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.rows import numbered, without_rows

FIRST_BYTES = 64
GROWTH = 16


def exact_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Assign every row of ``docs`` to its group of equal texts.

    Returns ``row``, ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` (true for one row of the group) and ``text_sha256``.
    A null text equals an empty one. Null ids rank below all others; of rows that
    share the largest id, the last one read stays.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    open_rows = (numbered(docs, doc_id=F.col(doc_id), body=body)
                 .withColumn("size", F.octet_length("body"))
                 .withColumn("group", F.col("size").cast("long"))
                 .withColumn("text_sha256", F.lit(None).cast("string")))
    start, width, settled = 0, FIRST_BYTES, []
    while True:
        split = _split(open_rows, start, width).checkpoint()
        settled.append(split.where(F.col("body").isNull()).drop("body", "size"))
        open_rows = split.where(F.col("body").isNotNull())
        if open_rows.isEmpty():
            break
        start, width = start + width, width * GROWTH
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    return _elect(rows)


def _split(rows: DataFrame, start: int, width: int) -> DataFrame:
    """Split each group by ``width`` bytes from ``start``; drop the text of rows that are settled.

    A settled row is alone (null group) or its group's texts end within this digit.
    """
    rows = rows.withColumn("digit", F.substring("body", start + 1, width))
    counts = (rows.groupBy("group", "digit")
              .agg(F.min("row").alias("next"), F.count("*").alias("n")).where("n > 1").drop("n"))
    goes_on = F.col("next").isNotNull() & (F.col("size") > start + width)
    digest: Column = F.coalesce("text_sha256", F.sha2("body", 256))
    return (rows.join(counts, ["group", "digit"], "left")
            .select("row", "doc_id", "size", F.col("next").alias("group"), digest.alias("text_sha256"),
                    F.when(goes_on, F.col("body")).alias("body")))


def _elect(rows: DataFrame) -> DataFrame:
    """Choose the row that stays in each group; rows without a group stay."""
    groups = (rows.where(F.col("group").isNotNull()).groupBy("group")
              .agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("n")))
    alone = F.col("top").isNull()
    return (rows.join(groups, "group", "left")
            .select("row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("top.doc_id")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("row") == F.col("top.row"))).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return without_rows(docs, exact_groups(docs, text, doc_id).where(~F.col("kept")))
