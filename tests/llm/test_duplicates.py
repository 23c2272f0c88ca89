"""Exact and near duplicates against brute force over small texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tablesync.llm import exact_dedup, simhash
from tablesync.llm.components import component_roots
from tablesync.llm.rows import numbered


def test_exact_groups_match_brute_force(documents):
    long = "x" * 70_000
    texts = ["", None, "a", "a", "a ", long, long, long + "y", long[:-1] + "z", "é", "e\u0301", "b" * 64, "b" * 64, "b" * 65]
    rows = {r["doc_id"]: r for r in exact_dedup.exact_groups(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (max(same), len(same), i == max(same))
        assert rows[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_one_row_of_repeated_rows_stays_and_columns_are_unchanged(odd):
    kept = exact_dedup.drop_exact_copies(odd)
    assert kept.schema == odd.schema
    left = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert Counter(t or "" for _, t in left) == Counter({r["text"] or "" for r in odd.collect()})
    assert (1, "a b c d") in left and (3, "") in left


def test_row_numbers_stay_when_the_number_of_cores_changes(spark, work):
    spark.range(400).repartition(8).write.parquet(f"{work}/ids")

    def rows():
        return {r["id"]: r["row"] for r in numbered(spark.read.parquet(f"{work}/ids"), id=F.col("id")).collect()}

    before = rows()
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        assert rows() == before
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_empty_tables_give_empty_results(odd):
    none = odd.limit(0)
    assert exact_dedup.drop_exact_copies(none).count() == 0
    assert simhash.drop_near_copies(none, 3, 2).count() == 0


def _fingerprint(text: str) -> int:
    words = text.lower().split(" ")
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    assert simhash.fingerprint(b" \t\n", 3) == 0
    for text in ("One", "one two", "one two three four Five", "a b a b a b a b"):
        assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == _fingerprint(text)
    assert simhash.fingerprint(b"One\x0b two\tthree", 3) == simhash.fingerprint(b"one two three", 3)
    assert simhash.fingerprint("É a b".encode(), 3) != simhash.fingerprint("é a b".encode(), 3)


@pytest.mark.parametrize("bits, crowd", [(1, 64), (1, 1), (2, 64), (2, 1), (3, 64), (3, 2), (4, 64), (4, 3)])
def test_links_connect_exactly_what_is_within_the_distance(spark, bits, crowd):
    rng = random.Random(5)
    codes = set()
    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(5):
            codes.add(code)
            code ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, bits + 1)))
    signed = {c: c - (1 << 64) if c >> 63 else c for c in codes}
    links = simhash.linked_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "code long"), bits, crowd)
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}

    group = {c: c for c in codes}  # brute force over all pairs
    for _ in codes:
        for a in codes:
            group[a] = min((group[b] for b in codes if (a ^ b).bit_count() <= bits), key=signed.get)
    assert {s: roots.get(s, s) for s in signed.values()} == {signed[c]: signed[g] for c, g in group.items()}


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 37) % 201 as a", "((id + 1) * 37) % 201 as b")
    found = component_roots(chain).collect()
    assert len(found) == 200 and {r["root"] for r in found} == {0}


def test_near_copies_share_the_smallest_id(documents, odd):
    text = " ".join(f"w{i}" for i in range(3000))
    docs = documents([(7, text, "s"), (3, text.upper(), "s"), (9, text.replace("\u0020", "\n"), "s"), (1, "other words here", "s")])
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_groups(docs, 3, 2).collect()}
    assert found == {7: 3, 3: 3, 9: 3, 1: 1}
    assert sorted(r["doc_id"] for r in simhash.drop_near_copies(docs, 3, 2).collect()) == [1, 3]
    groups = simhash.near_groups(odd, 3, 2).collect()
    assert len(groups) == odd.count()
    assert sum(r["kept"] for r in groups) == len({r["fingerprint"] for r in groups})
    assert {r["component_id"] for r in groups if r["fingerprint"] == "0" * 16} == {2}
