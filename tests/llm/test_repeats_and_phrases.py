"""Repeated text, collocations and the conversation trie against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tablesync.llm import collocations, prefix_trie, repeated_text

WORDS = r"[^\x20\x09-\x0D]+"


def _left_over(bodies, length):
    """Every body without the bytes in strings of ``length`` bytes that occur twice."""
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for body in bodies:
        gone = set()
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        out.append((bytes(b for i, b in enumerate(body) if i not in gone), runs))
    return out


@pytest.mark.parametrize("length", [12, 120])
def test_repeated_text_matches_brute_force(documents, length):
    draw = random.Random(length)

    def some(letters, most):
        return "".join(draw.choices(letters, k=draw.randint(0, most)))

    shared = [some("abcdé ", 300) for _ in range(12)]
    texts = [None, "", "a" * 100, "ab" * 60, "xyz" * 30 + "q", shared[0], shared[0], shared[0] + "!"]
    for _ in range(150):
        one, other = draw.choice(shared), draw.choice(shared)
        texts.append(one[draw.randint(0, len(one)):][:160] + some("abé", 30) + other[draw.randint(0, len(other)):][:160])
    rows = repeated_text.cut_repeats(documents([(i, t, "s") for i, t in enumerate(texts)]), length).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"]) // 2) for r in rows}
    assert got == dict(enumerate(_left_over([(t or "").encode() for t in texts], length)))


def test_passages_in_texts_of_several_pieces_are_found(documents):
    draw = random.Random(1)
    body = "".join(draw.choices("abcdefgh ", k=2_300_000))
    edge = repeated_text.PIECE
    passage = body[edge - 250:edge + 250]
    rows = repeated_text.cut_repeats(documents([(1, body, "s"), (2, "<" + passage + ">", "t"), (3, body[:399], "t")])).collect()
    removed = {r["doc_id"]: list(r["removed"]) for r in rows}
    assert removed == {1: [edge - 250, edge + 250], 2: [1, 501], 3: []}


def test_repeated_text_bears_odd_rows_and_empty_tables(odd):
    rows = repeated_text.cut_repeats(odd).collect()
    assert len(rows) == odd.count()
    assert {r["doc_id"]: len(r["kept"]) for r in rows}[4] == 0
    assert repeated_text.cut_repeats(odd.limit(0)).collect() == []


def _counted(rows):
    seen, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            seen.update((lang or "und", b" ".join(words[i:i + k]).decode()) for k in range(1, 5) for i in range(len(words) - k + 1))
    return seen, sizes


def _best(rows, least, most, share):
    seen, sizes = _counted(rows)
    frequent = {key: n for key, n in seen.items() if n >= least}
    covered, ranked = set(), defaultdict(list)
    for (lang, phrase), n in frequent.items():
        words = phrase.split(" ")
        inside = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {phrase}
        covered |= {(lang, p) for p in inside if 100 * n >= share * seen[lang, p]}
    for (lang, phrase), n in frequent.items():
        words = phrase.split(" ")
        cuts = [(seen[lang, " ".join(words[:k])], seen[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        if cuts and (lang, phrase) not in covered:
            score, k = min((2_000_000 * n // sum(cut), k) for k, cut in enumerate(cuts))
            ranked[lang].append((-score, -n, phrase.encode(), *cuts[k]))
    return {(lang, i, phrase.decode(), -n, l, r, sizes[lang], -score)
            for lang, found in ranked.items() for i, (score, n, phrase, l, r) in enumerate(sorted(found)[:most], 1)}


def _chatter(seed):
    draw = random.Random(seed)
    words = ["New", "york", "the", "é", "a", "of", "rare%d", "in the", "new york city", "a a a"]
    weights = [9, 9, 20, 3, 10, 10, 5, 6, 5, 3]
    texts = [" ".join(w.replace("%d", str(draw.random())) + draw.choice(["", "", "", ".", "\t"])
                      for w in draw.choices(words, weights, k=draw.randint(0, 60))) for _ in range(120)]
    rows = [(draw.choice(["en", "en", None]), text) for text in texts]
    return rows + [("en", None), (None, ""), ("de", "short"), ("en", rows[0][1]), ("en", rows[0][1])]


@pytest.mark.parametrize("shards, slots", [(1, 1 << 16), (3, 1 << 16), (4, 64)])
def test_collocations_match_brute_force(spark, shards, slots):
    rows = _chatter(shards)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, phrase string")
    got = {tuple(r) for r in collocations.collocations(docs, 25, 6, share=80, shards=shards).collect()}
    assert got == _best(rows, 6, 25, 80)
    # Few slots make phrases share them; every count must still cover each shard once.
    counts = collocations.phrase_counts(docs, 6, shards=shards, slots=slots).where("words > 0").collect()
    assert {(r["lang"], r["phrase"]): r["n"] for r in counts} == {k: n for k, n in _counted(rows)[0].items() if n >= 6}


def test_collocations_of_nothing_are_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def _trie(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(ids):
        path = tuple(t[2:] for t in sorted(said[conv]))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, convs in members.items():
        words = len(re.findall(WORDS, path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    return {(convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()) for path, convs in members.items()}


@pytest.mark.parametrize("height", [2, 3, 8])
def test_trie_matches_brute_force(spark, height):
    draw = random.Random(height)
    # Made-up chat turns. Few different texts make long shared beginnings; one conversation is much longer than the rest.
    turns = [(conv, turn if turn else None, draw.choice(["user", "user", None]), draw.choice(["hi there", "hi there", "", None, "go\non é"]))
             for conv in range(-3, 1200, 7) for turn in range(draw.choice([0, 1, 2, 3, 9]))]
    turns += [(5000, turn, "user", "hi there") for turn in range(70)] + [(5001, turn, "user", "hi there") for turn in range(70)]
    turns += [(5002, 1, "user", "again"), (5002, 1, "user", "again")]
    ids = {*range(-3, 1200, 7), 5000, 5001, 5002, 9000}
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, depth string")
    listed = spark.createDataFrame([(i,) for i in ids] * 2, "conv_id long")
    got = prefix_trie.prefix_trie(rows, listed, height).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _trie(turns, ids)


def test_trie_without_conversations_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).collect() == []
