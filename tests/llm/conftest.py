"""Small made-up documents with the odd rows that every text operator must bear."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, score string"


@pytest.fixture()
def documents(spark):
    """Builds documents from (doc_id, text, source); three extra columns clash with operators' own names."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, s, None, 1, "x", None) for i, t, s in rows], SCHEMA).coalesce(2)
    return build


@pytest.fixture()
def odd(documents):
    """Null and repeated ids and texts, an empty text and a very long one."""
    return documents([(1, "a b c d", "s"), (1, "a b c d", "s"), (None, "a b c d", None), (2, None, None), (3, "", "s"),
                      (4, "word " * 60_000, "t"), (None, None, "t"), (5, "Straße\u00a0\U0001f600 <|endoftext|>", "t")])
