"""Properties of the upsert, checked against a brute-force merge in plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tablesync.functions.keys import KeyCompare, compare_form
from tablesync.operators.upsert import MergeSpec, same_name_assignments, upsert
from tablesync.schemas import schema_of

KV = schema_of("k string, v string")


def spec() -> MergeSpec:
    return MergeSpec(KV, [("k", "k")], same_name_assignments(KV), same_name_assignments(KV))

keys = st.sampled_from(["a", "a ", "A", " a", "b", "b  ", None])
row = st.tuples(keys, st.sampled_from(["x", "y", None]))


def brute_force(target, source, fold=lambda k: k, keep_key=False):
    """The merge rules written out row by row: None when the merge is rejected."""
    def match(t, s):
        return (t[0] is not None and s[0] is not None
                and fold(t[0].rstrip(" ")) == fold(s[0].rstrip(" ")))
    out = []
    for t in target:
        hits = [s for s in source if match(t, s)]
        if len(hits) > 1:
            return None
        out.append(((t[0], hits[0][1]) if keep_key else hits[0]) if hits else t)
    out += [s for s in source if not any(match(t, s) for t in target)]
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=6), st.lists(row, max_size=6), st.integers(1, 4))
def test_upsert_equals_brute_force_for_any_partitioning(spark, target, source, parts):
    t = spark.createDataFrame(target, KV).repartition(parts)
    s = spark.createDataFrame(source, KV).repartition(parts)
    out = upsert(t, s, spec(), on_conflict="keep")
    want = brute_force(target, source)
    got = sorted(map(tuple, out.table.collect()), key=repr)
    if want is None:
        assert out.status == "rejected" and got == sorted(target, key=repr)
    else:
        assert got == sorted(want, key=repr)
        assert len(got) == len(target) + out.stats.inserted


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y"])),
                max_size=5, unique_by=lambda r: r[0]))
def test_rerun_with_unique_trimmed_keys_changes_nothing(spark, source):
    s = spark.createDataFrame(source, KV)
    first = upsert(spark.createDataFrame([], KV), s, spec()).table
    stored = spark.createDataFrame(first.collect(), KV)
    second = upsert(stored, s, spec()).table
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, stored.collect()))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=5), st.lists(row, max_size=5))
def test_caseless_upsert_equals_brute_force(spark, target, source):
    caseless = MergeSpec(KV, [("k", "k")], {"v": F.col("v")}, same_name_assignments(KV),
                         KeyCompare.RTRIM_CASELESS)
    out = upsert(spark.createDataFrame(target, KV), spark.createDataFrame(source, KV), caseless,
                 on_conflict="keep")
    want = brute_force(target, source, fold=str.lower, keep_key=True)
    got = sorted(map(tuple, out.table.collect()), key=repr)
    assert got == sorted(target if want is None else want, key=repr)


def test_letters_that_only_case_folding_equates_match_without_case(spark):
    pairs = [("\u017f1", "S1", True), ("\u00b5", "\u039c", True), ("\u03c2 ", "\u03a3", True), ("\u00df", "ss", False),
             (" a", "a", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    caseless = [compare_form(df[c], df.schema[c].dataType, KeyCompare.RTRIM_CASELESS) for c in ("a", "b")]
    for r in df.select("a", "same", (caseless[0] == caseless[1]).alias("joined")).collect():
        assert r.joined == r.same, r.a
