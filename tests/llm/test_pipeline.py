"""The corpus pipeline over small tables, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_pass_on_whole_documents(spark, work):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, SMALL).write.parquet(f"{work}/{step}")
        docs = spark.read.parquet(f"{work}/{step}")
        assert 0 < docs.count()
        if step < 3:
            assert docs.count() <= before and docs.columns == columns, name
    assert {"token_ids", "length"} <= set(docs.columns)


def test_odd_documents_pass_every_stage(spark, odd):
    docs = odd.drop("row", "kept", "score").checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, SMALL).checkpoint()
        assert docs.count() > 0, name
