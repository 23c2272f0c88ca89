"""Partitioned JDBC reads against an in-process embedded database (no server, no port)."""

from __future__ import annotations

import json
import uuid

import duckdb
import pytest
from tablesync.plans.feeds import merge_spec
from tablesync.plans.reports import column_profile


def _database(spark, rows, schema, key):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    df = spark.createDataFrame(rows, schema)
    df = df.toDF(*[c.upper() for c in df.columns])
    (df.write.format("jdbc").option("url", url).option("dbtable", "clients")
     .option("createTableColumnTypes", f"{key.upper()} VARCHAR(200)").save())
    return url


# Made-up client rows with padding, case, non-ASCII and long text.
ROWS = [(f"K{i:03d}" + (" " if i % 7 == 0 else ""), ("  Имя " * (i % 3)) + "x" * (600 if i % 11 == 0 else 3),
         i % 3) for i in range(60)] + [(" K999", None, 1), ("k001", "Ελλάδα", None)]
SCHEMA = "customer_id string, company_name string, status int"


def test_a_profile_counts_every_value_as_stored(spark):
    rows = [("a", 1), ("A", 1), ("a ", None), ("", 2), (None, 2), ("e\u0301", 2), ("\U0001f600", 2)]
    profile = column_profile(spark.createDataFrame(rows, "name string, n int"), "t").collect()
    assert {tuple(r) for r in profile} == {("t", "name", 7, 6, 6, 7), ("t", "n", 7, 6, 2, None)}
    nothing = column_profile(spark.createDataFrame([], "name string, n int"), "t").collect()
    assert {tuple(r) for r in nothing} == {("t", "name", 0, 0, 0, 0), ("t", "n", 0, 0, 0, None)}
