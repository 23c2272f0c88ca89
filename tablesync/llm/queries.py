"""The text operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import (collocations, exact_dedup, html_text, labelled, mixing, nearest, packing, quality,
                            repeated_text, simhash, token_counts, toxicity, url_rules)

MIX_WEIGHTS = (5, 2, 1)
NEAR_WORDS = 3
NEAR_BITS = 2
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document's token ids, each in a sequence of power-of-two length."""
    pieces = packing.pack(_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being good, learned from two thirds of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = labelled.in_fold("doc_id", 3, 1)
    model = quality.train_quality(docs, labels.where(~held_out))
    return _predictions(docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score")))


def _predictions(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_groups(_table(spark, root, "documents")).drop("row")


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_groups(_table(spark, root, "documents"), NEAR_WORDS, NEAR_BITS)
    return groups.select("doc_id", "fingerprint", "component_id")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    taken = mixing.mix(_table(spark, root, "documents"), MIX_WEIGHTS)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = labelled.in_fold("doc_id", 5, 0)
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return _predictions(docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model).alias("score")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    return nearest.top_k(_table(spark, root, "embeddings"), "vec_id % 50 = 0")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages").select("page_id", "url", html_text.extracted_text().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return _table(spark, root, "documents").select("doc_id", token_counts.token_count(spark, pieces).alias("n_tokens"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL under the allow and block rules."""
    pages = _table(spark, root, "pages")
    return url_rules.judge(pages, url_rules.rule_table(pages, URL_RULES))


def cut_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    cut = repeated_text.cut_repeats(_table(spark, root, "documents"), 400)
    size = F.octet_length("body").cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    found = collocations.collocations(_table(spark, root, "documents"), 2000)
    return found.withColumn("rank", F.col("rank").cast("long"))
