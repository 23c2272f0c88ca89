"""Sizing statistics checked against exact brute-force answers."""

from __future__ import annotations

import pytest
from compare import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import sketches
from tablesync.plans import jobs

AUDITED = {
    "equipment": ["link_record_id", "item_code"],
    "customer_link": ["cust_record_id"],
    "billing_customer_feed": ["customer_id"],
    "corp_client_service": ["circuit_id"],
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_distinct_audit_is_within_five_percent_of_exact(spark, scale):
    root = data_dir(scale)
    got = {(r.table_name, r.column_name): r.distinct_estimate
           for r in jobs.approx_distinct_keys_audit(spark, root).collect()}
    assert set(got) == {(t, c) for t, cols in AUDITED.items() for c in cols}
    for table, cols in AUDITED.items():
        exact = spark.read.parquet(f"{root}/{table}.parquet").agg(
            *[F.count_distinct(c).alias(c) for c in cols]).first()
        for c in cols:
            assert abs(got[(table, c)] - exact[c]) <= 0.05 * exact[c], (table, c, got[(table, c)], exact[c])


def test_distinct_estimates_count_empty_and_padded_text_and_skip_nulls(spark):
    # Made-up keys: the empty string, a padded copy of a key and NULLs must be
    # handled as exact text comparison would.
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    rows = [("", 1), ("a", 1), ("a ", None), ("a", 2), (None, 3), ("", None), ("b", 0)]
    df = spark.createDataFrame(rows, schema)
    got = {r.column_name: r.distinct_estimate for r in sketches.distinct_estimates(df, "t", ["k", "n"]).collect()}
    assert got == {"k": 4.0, "n": 4.0}


def test_distinct_estimates_of_an_empty_or_all_null_column_are_zero(spark):
    schema = T.StructType([T.StructField("k", T.StringType())])
    empty = sketches.distinct_estimates(spark.createDataFrame([], schema), "t", ["k"]).first()
    nulls = sketches.distinct_estimates(spark.createDataFrame([(None,), (None,)], schema), "t", ["k"]).first()
    assert (empty.distinct_estimate, nulls.distinct_estimate) == (0.0, 0.0)
