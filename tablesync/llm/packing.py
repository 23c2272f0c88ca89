"""Packing by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then the binary digits of the rest. Each
piece is a sequence of its own, so no sequence crosses documents, and the
sequences of one length form a bucket that a trainer batches without padding.

Nothing needs the documents together, so packing is a single pass without a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabulary, written without backtracking.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
         r"|\s++$|\s+(?!\S)|\s")
RANKS = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none over ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 2048, end_id: int = 1,
         text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Cut every row of ``docs`` into sequences of power-of-two length up to ``max_tokens``.

    Returns per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length`` (also its bucket), ``token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0). Each document ends
    with ``end_id``, so a null or empty text gives one piece of one token.
    Repeated rows are packed each; ``sequence_id`` tells them apart.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(os.path.join(tokenizer_dir, RANKS)))

    @F.pandas_udf("array<struct<start: long, token_ids: binary, doc_tokens: long>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})

        def cut(body: str) -> list[dict]:
            ids = np.array([*encoding.encode_ordinary(body), end_id], "<u4")
            ends = np.cumsum(piece_lengths(len(ids), max_tokens))
            return [{"start": int(a), "token_ids": ids[a:b].tobytes(), "doc_tokens": len(ids)}
                    for a, b in zip([0, *ends], ends)]

        for batch in texts:
            yield batch.map(cut)

    return (docs.select(F.col(doc_id).alias("doc_id"), F.explode(pieces(F.coalesce(F.col(text), F.lit("")))).alias("piece"))
            .select("doc_id", "piece.start", (F.octet_length("piece.token_ids") / 4).cast("long").alias("length"),
                    "piece.token_ids", "piece.doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
