"""Packing, mixing and token counts: exact round trips, balance, and a reference tokenizer."""

from __future__ import annotations

import os
import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer, models

from tablesync.llm import mixing, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_join_to_the_tokenizers_ids(odd):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(odd, FOLDER).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 2048 and p["offset"] == 0 for p in pieces)
    texts = defaultdict(list)
    for row in odd.where("doc_id > 1").collect():
        texts[row["doc_id"]] = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
    for doc_id, ids in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        joined = b"".join(bytes(p["token_ids"]) for p in own)
        assert list(struct.unpack(f"<{len(ids)}I", joined)) == ids
        assert all(p["doc_tokens"] == len(ids) for p in own)
    assert sum(p["length"] for p in pieces if p["doc_id"] == 1) == 2 * next(p["doc_tokens"] for p in pieces if p["doc_id"] == 1)


@pytest.mark.parametrize("tokens", [1, 2, 3, 2047, 2048, 2049, 5000])
def test_lengths_are_powers_of_two_that_add_up(tokens):
    lengths = packing.piece_lengths(tokens, 2048)
    assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True)
    assert len(set(lengths) - {2048}) == len([n for n in lengths if n != 2048])


def _water_fill(sizes, weights, cap):
    """Targets by the literal procedure: share out, cap, share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while excess > 1e-9 and free:
        share = excess / sum(weight[s] for s in free)
        for s in free:
            target[s] += share * weight[s]
        excess = sum(max(0.0, target[s] - cap * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= cap * sizes[s]:
                target[s] = cap * sizes[s]
                free.discard(s)
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(2)
    for _ in range(4):
        sizes = {s: rng.choice([0, 3, 10, 50, 1000, 20_000]) for s in ["a", "B", "é", "c", "", None]} | {"d": 7}
        totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(totals, (5, 2, 1), 3).collect()}
        assert found == pytest.approx(_water_fill(sizes, (5, 2, 1), 3))


def test_mix_meets_targets_and_agrees_with_itself(documents):
    rng = random.Random(4)
    rows = [(i, "w " * min(3000, int(rng.paretovariate(1.1) * 20)), rng.choice("aaab") if i % 5 else None) for i in range(1500)]
    decide = lambda docs: {r["doc_id"]: r.asDict() for r in mixing.mix(docs, (5, 2, 1)).collect()}
    found = decide(documents(rows))
    assert len(found) == len(rows)
    assert {i: r["taken"] for i, r in found.items()} == {i: r["taken"] for i, r in decide(documents(rows[::-1])).items()}
    taken, target = defaultdict(int), {}
    for r in found.values():
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.01)


def test_many_parts_are_balanced_in_rounds(documents, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 50)
    rows = [(i, "w " * (1 + i % 97), "a" if i % 3 else "b") for i in range(900)]
    found = mixing.mix(documents(rows), (5, 1)).collect()
    assert len(found) == 900
    for source in "ab":
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)


def test_balance_keeps_both_sums():
    rng = random.Random(9)
    sizes = [float(rng.randint(1, 500)) for _ in range(300)]
    moved = mixing.balance([0.4] * 300, sizes, rng)
    assert sum(0 < p < 1 for p in moved) <= 2
    assert sum(moved) == pytest.approx(120)
    assert sum(p * s for p, s in zip(moved, sizes)) == pytest.approx(0.4 * sum(sizes))


def test_mixed_documents_keep_their_columns(odd):
    docs = mixing.mixed(odd, (5, 2, 1))
    assert docs.schema == odd.schema
    assert mixing.mixed(odd.limit(0), (5, 2, 1)).count() == 0


def test_token_counts_match_the_reference_segmentation(spark, odd):
    pieces = token_counts.read_pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    octets = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *octets, *pieces], 0, True))
    rng = random.Random(6)
    samples = ["", " ", "a  b\nc", "Ünï 梦 \U0001f600\U0001f600x", *("".join(rng.choices("the of an\n\té字 ", k=40)) for _ in range(200))]
    counter = token_counts.UnigramCounter(pieces)
    for text in samples:
        whole = "▁" + text.replace(" ", "▁") if text else ""
        assert counter.count(text) == len(reference.encode(whole).ids), repr(text)
    counts = odd.select(token_counts.token_count(spark, pieces).alias("n")).collect()
    assert len(counts) == odd.count() and min(r["n"] for r in counts) == 0


def test_ties_are_broken_as_the_reference_does():
    rng = random.Random(8)
    for _ in range(1500):
        texts = {"▁", *("".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(5)), "a", "b"}
        pieces = [(t, -float(rng.randint(1, 3) * len(t))) for t in sorted(texts)]
        word = "▁" + "".join(rng.choices("ab", k=8))
        reference = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
        assert token_counts.UnigramCounter(pieces).best(word) == len(reference.encode(word).ids)
