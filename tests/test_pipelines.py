"""Sync pipelines: audit rows, skip after a rejected merge, user provisioning, resumed cycles."""

from __future__ import annotations

import pytest
from compare import data_dir
from tablesync.plans import jobs
from tablesync.plans.feeds import merge_spec
from tablesync.schemas import SOURCE_SCHEMAS
from tablesync.sources.tables import  read_table


def audit(df):
    return {r.feed: r for r in df.collect()}


class Stop(BaseException):
    """Stands for the process dying mid-cycle."""


def without_billing(spark, root, work):
    """The source tables copied to a folder of their own, less the billing master."""
    for name in SOURCE_SCHEMAS:
        if name != "billing_customer":
            read_table(spark, root, name).write.parquet(f"{work}/{name}.parquet")
    return work


def test_repaired_cycles_keep_succeeding_and_only_grow_by_null_keys(spark, work):
    rows = {(r.cycle, r.feed): r for r in jobs.repaired_sync_cycles(spark, data_dir("sf0.001"), work).collect()}
    assert len(rows) == 18
    links = jobs.extract_customer_links(spark, data_dir("sf0.001"))
    null_keys = links.where("customer_id IS NULL OR link_id IS NULL").count()
    for (cycle, feed), r in rows.items():
        if cycle > 1:
            assert r.target_rows == rows[cycle - 1, feed].target_rows + r.inserted
        if cycle > 1 and feed == "customer_links":
            assert r.inserted == null_keys
        if cycle > 1 and feed in ("survey", "corporate_customers"):
            assert r.inserted == 0
