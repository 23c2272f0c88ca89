"""Trained scorers: accuracy on held-out texts and defined scores for odd ones. Texts written here are made up."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from tablesync.llm import labelled, quality, queries, toxicity

CALM = [a + b + c for a in ("ri", "fiel", "hou", "eve", "gree") for b in ("ver", "da", "se", "ni", "no") for c in ("n", "ly", "st", "r")]


def _texts(rng, label, mark):
    words = rng.choices(CALM, k=60)
    return " ".join(words) if label else mark(words, rng)


def _labelled(documents, spark, mark, name, value):
    rng = random.Random(3)
    rows = [(i, _texts(rng, i % 2, mark), "s") for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2 if value else 1 - i % 2) for i in range(240)], f"doc_id long, {name} int")
    return documents(rows), labels


def _accuracy(docs, labels, score, name):
    rows = docs.select("doc_id", score.alias("p")).join(labels, "doc_id").where("doc_id >= 160").collect()
    assert all(0 <= r["p"] <= 1 for r in rows)
    return sum((r["p"] >= 0.5) == r[name] for r in rows) / len(rows)


def test_quality_learns_from_compressed_sizes(documents, spark, odd):
    docs, labels = _labelled(documents, spark, lambda w, r: "!! ".join(w).upper(), "quality", True)
    model = quality.train_quality(docs, labels.where("doc_id < 160"))
    assert _accuracy(docs, labels, quality.quality_score(model), "quality") > 0.95
    scores = odd.select(quality.quality_score(model).alias("p")).collect()
    assert len(scores) == odd.count() and all(0 <= r["p"] <= 1 for r in scores)


@pytest.mark.parametrize("score, label, folds, fold", [(queries.score_quality, "quality", 3, 1), (queries.score_toxicity, "toxic", 5, 0)])
def test_either_label_is_found_in_held_out_documents(spark, score, label, folds, fold):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = score(spark, root).join(spark.read.parquet(f"{root}/labels.parquet").where(f"{label} is not null"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold) for r in rows)
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows)
    for value in (0, 1):
        found = [r["predicted"] == value for r in rows if r["held_out"] and r[label] == value]
        assert len(found) > 20 and sum(found) >= 0.9 * len(found), (value, sum(found), len(found))


def test_quality_without_labels_scores_everything_alike(documents, spark, odd):
    model = quality.train_quality(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["p"] for r in odd.select(quality.quality_score(model).alias("p")).collect()} == {0.5}


def test_toxicity_finds_terms_and_misspellings(documents, spark, odd):
    def abuse(words, rng):
        for _ in range(4):
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "nitwit"]))
        return " ".join(words)
    docs, labels = _labelled(documents, spark, abuse, "toxic", False)
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 160"))
    assert set(model.terms) == {"blockhead", "nitwit"}
    assert _accuracy(docs, labels, toxicity.toxicity_score(model), "toxic") > 0.95
    scores = odd.select(toxicity.toxicity_score(model).alias("p")).collect()
    assert len(scores) == odd.count() and all(r["p"] < 0.5 for r in scores)


def test_terms_are_learned_though_clean_texts_quote_them(documents, spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        words = rng.choices(CALM, k=60)
        for _ in range(3):
            # Made-up abuse in every second text, made-up quotations of it in the others.
            words.insert(rng.randrange(len(words)), "blockhead" if i % 2 else f'"{rng.choice(CALM)} blockhead"')
        rows.append((i, " ".join(words), "s"))
    docs, labels = documents(rows), spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 160"))
    assert "blockhead" in model.terms
    assert _accuracy(docs, labels, toxicity.toxicity_score(model), "toxic") > 0.95


def test_rare_terms_and_set_phrases_are_learned_from_many_texts(spark):
    rng = random.Random(6)
    # Made-up insults: one always follows the same word, the others are rare.
    rare = [a + b + "wit" for a in ("dim", "half", "nit", "fog", "mud") for b in ("ble", "ker", "sop", "tun")]
    rows = []
    for i in range(12_000):
        words = rng.choices(CALM, k=12)
        if i % 2:
            words[5:5] = ["you", "blockhead"] if i % 4 == 1 else [rng.choice(rare)]
        rows.append((" ".join(words), i % 2))
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "body string, label int"))
    lexicon = toxicity.Lexicon(terms)
    assert all(lexicon.find(word) == toxicity.EXACT for word in ["blockhead", *rare])
    assert not any(lexicon.find(word) == toxicity.EXACT for word in CALM)


def test_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]
    rng = random.Random(1)
    terms = ("abcab", "bcabca", "caacbb")
    lexicon = toxicity.Lexicon(terms)
    for _ in range(5000):
        word = "".join(rng.choices("abc", k=rng.randint(5, 8)))
        expected = (toxicity.EXACT if word.startswith(terms)
                    else toxicity.MISSPELLED if min(distance(word[:n], t) for t in terms for n in range(len(word) + 1)) == 1 else 0)
        assert lexicon.find(word) == expected, word


def test_misspelled_inflected_long_and_short_words_are_found():
    # Misspellings made up for the test.
    lexicon = toxicity.Lexicon(("idiot", "blockheaded", "scum", "git "))
    for word in ("idiiots", "idoitt", "idiotically", "blokheadednesses", "blockhaededly", "scuum", "skums", "git", "gitter"):
        expected = {"idiotically": toxicity.EXACT, "git": toxicity.EXACT, "scuum": toxicity.SHORT_MISSPELLED,
                    "skums": toxicity.SHORT_MISSPELLED, "idoitt": 0, "blockhaededly": 0, "gitter": 0}
        assert lexicon.find(word) == expected.get(word, toxicity.MISSPELLED), word


def test_quotations_are_told_from_abuse():
    lexicon = toxicity.Lexicon(("blockhead",))
    plain, quoted = toxicity.hits("you blockhead", lexicon), toxicity.hits('he was "a blockhead" to them', lexicon)
    assert plain[0] > 0 == plain[1] and quoted[1] > 0 == quoted[0]


def test_folds_follow_the_checksum_of_the_id(spark):
    ids = spark.range(50).select("id", labelled.in_fold("id", 5, 0).alias("held"))
    assert all(r["held"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in ids.collect())
