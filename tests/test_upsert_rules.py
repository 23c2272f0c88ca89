"""The merge rules, one small hand-built case each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesync.functions.keys import KeyCompare
from tablesync.functions.text import trim_spaces
from tablesync.operators.upsert import (
    MergeRejected,
    MergeSpec,
    conflicting_target_rows,
    merge_stats,
    same_name_assignments,
    upsert,
)
from tablesync.plans.feeds import merge_spec
from tablesync.schemas import schema_of

KV = schema_of("k string, v string")
KVX = schema_of("k string, v string, extra string")


def kv_spec(schema=KV, compare=KeyCompare.RTRIM, update=None, insert=None):
    return MergeSpec(schema, [("k", "k")],
                     update if update is not None else same_name_assignments(KV),
                     insert if insert is not None else same_name_assignments(KV), compare)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def frame(spark, data, schema=KV):
    return spark.createDataFrame(data, schema)


def test_match_overwrites_with_null(spark):
    out = upsert(frame(spark, [("1", "a")]), frame(spark, [("1", None)]), kv_spec())
    assert rows(out.table) == [("1", None)]


def test_unassigned_columns_keep_on_update_and_are_null_on_insert(spark):
    target = frame(spark, [("1", "a", "extra")], KVX)
    out = upsert(target, frame(spark, [("1", "b"), ("2", "c")]), kv_spec(KVX))
    assert rows(out.table) == sorted([("1", "b", "extra"), ("2", "c", None)], key=repr)


def test_target_only_rows_stay(spark):
    out = upsert(frame(spark, [("1", "a"), ("2", "b")]), frame(spark, [("2", "c"), ("3", "d")]), kv_spec())
    assert rows(out.table) == [("1", "a"), ("2", "c"), ("3", "d")]
    out = upsert(frame(spark, [("1", "a")]), frame(spark, []), kv_spec())
    assert rows(out.table) == [("1", "a")]


def test_null_keys_never_match(spark):
    out = upsert(frame(spark, [(None, "a")]), frame(spark, [(None, "b")]), kv_spec())
    assert rows(out.table) == [(None, "a"), (None, "b")]
    assert out.stats.inserted == 1 and out.stats.kept == 1


def test_several_source_rows_for_one_target_row_reject(spark):
    target, source = frame(spark, [("1", "a")]), frame(spark, [("1", "b"), ("1", "b")])
    with pytest.raises(MergeRejected):
        upsert(target, source, kv_spec())
    kept = upsert(target, source, kv_spec(), on_conflict="keep")
    assert kept.status == "rejected" and rows(kept.table) == [("1", "a")]
    assert [tuple(r) for r in conflicting_target_rows(target, source, kv_spec()).collect()] == [("1", 2)]


def test_repeated_new_keys_are_all_inserted(spark):
    out = upsert(frame(spark, []), frame(spark, [("1", "b"), ("1", "c")]), kv_spec())
    assert rows(out.table) == [("1", "b"), ("1", "c")]


def test_one_source_row_updates_every_matching_target_row(spark):
    out = upsert(frame(spark, [("1", "a"), ("1", "b")]), frame(spark, [("1", "c")]), kv_spec())
    assert rows(out.table) == [("1", "c"), ("1", "c")]
    assert out.stats.updated == 2


def test_matching_uses_staged_values_and_writes_cleansed_ones(spark):
    corp = schema_of("company_id string, company_name string, contact_person string, "
                     "contact_phone string, contact_email string, status int")
    spec = merge_spec("corporate_customers")
    target = spark.createDataFrame([("K1", "a", None, None, None, 1)], corp)
    leading = upsert(target, spark.createDataFrame([(" K1", "b", None, None, None, 1)], corp), spec)
    assert sorted(r.company_name for r in leading.table.collect()) == ["a", "b"]
    assert {r.company_id for r in leading.table.collect()} == {"K1"}
    trailing = upsert(target, spark.createDataFrame([("K1 ", "b", None, None, None, 1)], corp), spec)
    assert [(r.company_id, r.company_name) for r in trailing.table.collect()] == [("K1", "b")]


def test_update_and_insert_assignments_may_differ(spark):
    circ = schema_of("circuit_id string, company_id string, location_name string, address string")
    spec = merge_spec("corporate_circuits")
    source_schema = schema_of("company_id string, circuit_id string, location_name string, address string")
    target = spark.createDataFrame([("X1 ", None, "a", None)], circ)
    source = spark.createDataFrame([(None, "X1", "b", None), (None, "X2 ", "c", None)], source_schema)
    out = upsert(target, source, spec)
    assert sorted((r.circuit_id, r.location_name) for r in out.table.collect()) == [("X1 ", "b"), ("X2", "c")]


def test_identical_row_counts_as_updated(spark):
    out = upsert(frame(spark, [("1", "a")]), frame(spark, [("1", "a")]), kv_spec())
    assert rows(out.table) == [("1", "a")] and out.stats.updated == 1


def test_default_key_comparison_keeps_case(spark):
    out = upsert(frame(spark, [("K1", "a")]), frame(spark, [("k1", "b")]), kv_spec())
    assert rows(out.table) == [("K1", "a"), ("k1", "b")]


def test_caseless_comparison_keeps_stored_key(spark):
    spec = kv_spec(compare=KeyCompare.RTRIM_CASELESS, update={"v": F.col("v")})
    out = upsert(frame(spark, [("K1", "a")]), frame(spark, [("k1 ", "b")]), spec)
    assert rows(out.table) == [("K1", "b")]


def test_trimmed_source_keys_repair_padded_ids(spark):
    spec = kv_spec(update={"v": F.col("v")})
    spec = MergeSpec(spec.target_schema, spec.keys, spec.update, spec.insert, spec.compare,
                     source_key=trim_spaces)
    out = upsert(frame(spark, [("K1", "a")]), frame(spark, [(" K1", "b")]), spec)
    assert rows(out.table) == [("K1", "b")]


def test_dedupe_keeps_one_whole_row_per_key_and_all_null_keys(spark):
    spec = MergeSpec(KV, [("k", "k")], same_name_assignments(KV), same_name_assignments(KV),
                     dedupe=True)
    source = frame(spark, [("1", "b"), ("1 ", "c"), (None, "x"), (None, "y")])
    out = upsert(frame(spark, [("1", "a")]), source, spec)
    got = out.table.collect()
    keyed = [tuple(r) for r in got if r.k is not None]
    assert keyed in ([("1", "b")], [("1 ", "c")])
    assert sorted(r.v for r in got if r.k is None) == ["x", "y"]
    assert out.stats.updated == 1 and out.stats.inserted == 2


def test_stats_count_each_action(spark):
    target = frame(spark, [("1", "a"), ("2", "b"), (None, "n")])
    source = frame(spark, [("2", "x"), ("3", "y"), (None, "z")])
    stats = merge_stats(target, source, kv_spec())
    assert (stats.updated, stats.inserted, stats.kept, stats.conflicts) == (1, 2, 2, 0)
    assert stats.result_rows == 5
