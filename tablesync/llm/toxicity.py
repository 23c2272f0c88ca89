"""Toxicity scores from a learned lexicon, Levenshtein automata and context windows.

The lexicon holds word beginnings that toxic labelled texts use much more often
than clean ones, quotations apart. A word is looked up by running its Levenshtein automaton along the
lexicon's trie: both advance letter by letter, and a branch ends as soon as the
automaton has no state left. So a misspelled term is found without comparing the
word with every entry.

Each hit is weighed by the words around it: inside quotation marks or after a
word of reporting it may be a quotation, elsewhere it counts as abuse. A logistic
regression turns the hits of a text into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.labelled import fit_logistic, logistic, training_rows

WORD = re.compile(r"[^\W_]+")
STEM = 4
LONGEST_STEM = 12
LIFT = 5
# Least evidence for a term: counts that chance brings about less than once in a million beginnings.
EVIDENCE = 14.0
WINDOW = 60
REMEMBERED = 500_000
OPENING, CLOSING = "“„«\"", "”“»\""
# Words before a hit that mark it as reported speech, in English, German, French and Spanish.
REPORTING_WORDS = ("said", "says", "called", "quoted", "wrote", "word", "term", "sagte", "nannte", "schrieb", "wort",
                   "dit", "appelé", "écrit", "mot", "dijo", "llamó", "escribió", "palabra")
REPORTING = re.compile(rf"\b({'|'.join(REPORTING_WORDS)})\W*$", re.IGNORECASE)

# A misspelled term of up to ``STEM`` letters resembles many words, so those hits are weighed apart.
# Whole words shorter than that are terms too; they end with a space and are found only as they are.
EXACT, MISSPELLED, SHORT_MISSPELLED = 1, 2, 3
FEATURES = 6
END = " "


class Lexicon:
    """A trie of word beginnings that finds words exactly or within one edit."""

    def __init__(self, terms: tuple[str, ...]) -> None:
        self._root: dict = {}
        self._known: dict[str, int] = {}
        for term in terms:
            node = self._root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term

    def find(self, word: str) -> int:
        """How the word begins: ``EXACT`` with a term, else one edit from a term (``MISSPELLED``, for short terms
        ``SHORT_MISSPELLED``), else 0."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            found = self._known[word] = EXACT if self._leads(self._root, word + END) else self._near(word)
        return found

    def _near(self, word: str) -> int:
        """Walk trie and automaton together: without an edit so far, or on from the one edit."""
        longest = 0
        node = self._root
        for i in range(len(word) + 1):
            rest, after = word[i:], word[i + 1:]
            if rest:
                longest = max(longest, self._leads(node, after))  # a letter too many
            for letter, below in node.items():
                if letter > END:
                    longest = max(longest, self._leads(below, rest))  # one too few
                    if rest:
                        longest = max(longest, self._leads(below, after))  # another letter
            if longest > STEM:
                return MISSPELLED
            node = node.get(word[i]) if rest else None
            if node is None:
                break
        return SHORT_MISSPELLED if longest else 0

    @staticmethod
    def _leads(node: dict, rest: str) -> int:
        """The length of the longest term that a beginning of ``rest`` completes from ``node``, or 0."""
        longest = len(node.get("", ""))
        for letter in rest:
            node = node.get(letter)
            if node is None:
                break
            longest = len(node.get("", "")) or longest
        return longest


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a hit shows it as a quotation."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    opened = max(before.rfind(mark) for mark in OPENING)
    if opened >= 0 and any(mark in after for mark in CLOSING):
        inside = before[opened + 1:]
        if not any(mark in inside for mark in CLOSING):
            return True
    return bool(REPORTING.search(before))


def hits(text: str, lexicon: Lexicon) -> list[float]:
    """Log-scaled counts of exact, misspelled and short misspelled terms, each as abuse and as quotation."""
    lowered = text.lower()
    words = {word: kind for word in set(WORD.findall(lowered)) if (kind := lexicon.find(word))}
    counts = [0] * FEATURES
    if words:
        for match in WORD.finditer(lowered):
            if kind := words.get(match[0]):
                counts[2 * (kind - EXACT) + _quoted(lowered, *match.span())] += 1
    return np.log1p(counts).tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms and the weights of their hits."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]


def _first_uses(text: str) -> dict[tuple[str, bool], int]:
    """Each word's first use outside and first use inside a quotation, with a checksum of the words around it."""
    lowered = text.lower()
    marked = any(mark in lowered for mark in OPENING)
    uses: dict[tuple[str, bool], int] = {}
    before = ""
    matches = list(WORD.finditer(lowered))
    for match, after in zip_longest(matches, matches[1:]):
        use = match[0], (marked or before in REPORTING_WORDS) and _quoted(lowered, *match.span())
        if use not in uses:
            uses[use] = zlib.crc32(f"{before} {after[0] if after else ''}".encode())
        before = match[0]
    return uses


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200).to_pydict()
            uses = [(word, quoted, context, label) for body, label in zip(part["body"], part["label"])
                    for (word, quoted), context in _first_uses(body).items()]
            columns = zip(*uses) if uses else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.bool_(), pa.int64(), pa.int32()))],
                ["word", "quoted", "context", "label"])


def learn_terms(rows: DataFrame) -> tuple[str, ...]:
    """Word beginnings that mark toxic texts.

    ``rows`` has ``body`` and ``label``. A text counts once for a word, and texts with
    the same words before and after it count once together, so the copies of a passage
    don't add up. Uses inside and outside quotations are compared apart: clean texts that quote
    a term don't speak against it. A beginning can be a term if its contexts are ``LIFT`` times as
    frequent in toxic texts as in clean ones, and too many for chance. How many that
    takes doesn't grow with the number of texts, so rare terms are learned too.
    """
    contexts = (rows.select("body", "label").mapInArrow(_word_uses, "word string, quoted boolean, context long, label int")
                .groupBy("word", "quoted", "context")
                .agg(F.max("label").alias("toxic"), F.max(1 - F.col("label")).alias("clean"))
                .groupBy("word", "quoted").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint())
    share = F.lit(0.5)
    for every in contexts.groupBy("quoted").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect():
        of_kind = (every["toxic"] + 1) / (every["toxic"] + every["clean"] + 2)
        share = F.when(F.col("quoted") == every["quoted"], F.lit(of_kind)).otherwise(share)
    lengths = F.sequence(F.lit(STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))
    beginnings = F.when(F.length("word") < STEM, F.array(F.concat("word", F.lit(END)))).otherwise(
        F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n)))
    toxic, clean = F.col("toxic"), F.col("clean")
    lift = toxic / (clean + 0.5) * (1 - share) / share
    # How much likelier the counts are at the beginning's own share of toxic uses than at the share of all words.
    evidence = (toxic * F.log(toxic / (toxic + clean) / share)
                + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share))).otherwise(0.0))
    stems = (contexts.select("quoted", "toxic", "clean", F.explode(beginnings).alias("stem"))
             .groupBy("stem", "quoted").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((toxic > 0) & (lift >= LIFT) & (evidence >= EVIDENCE))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(evidence).alias("evidence")))
    return _complete({row["stem"]: (row["toxic"], row["evidence"]) for row in stems.collect()})


def _complete(stems: dict[str, tuple[int, float]]) -> tuple[str, ...]:
    """The shortest stems that tell toxic texts as well as their continuations do.

    ``stems`` has uses and evidence. A stem stays whole if it has 90% of the evidence of
    the best stems below it, and is lengthened as long as one continuation keeps 95% of
    its uses.
    """
    below: dict[str, float] = defaultdict(float)
    longer: dict[str, list[str]] = defaultdict(list)
    whole = set()
    for length in range(max(map(len, stems), default=0), 0, -1):
        for stem in sorted({s for s in (*stems, *below) if len(s) == length}):
            own = stems[stem][1] if stem in stems else 0.0
            if stem in stems:
                longer[stem[:-1]].append(stem)
                if own >= 0.9 * below[stem]:
                    whole.add(stem)
            below[stem[:-1]] += max(own, below[stem])
    terms = []
    for stem in sorted(whole):
        if any(stem[:n] in whole for n in range(1, len(stem))):
            continue
        uses = stems[stem][0]
        while following := [s for s in longer.get(stem, []) if stems[s][0] >= 0.95 * uses]:
            stem = following[0]
        terms.append(stem)
    return tuple(terms)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 20_000) -> ToxicityModel:
    """Learn lexicon and weights from about ``most`` labelled rows of either label at most.

    Copies of a text count once. Without toxic labels the lexicon is empty and every
    text gets the same low score.
    """
    rows = training_rows(docs, labels, label, most).distinct().checkpoint()
    terms = learn_terms(rows)

    @F.pandas_udf("array<double>")
    def features(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for batch in bodies:
            yield batch.map(lambda body: hits(body, lexicon))

    seen = rows.select(features("body").alias("x"), "label").toPandas()
    x = np.array(seen["x"].tolist()).reshape(len(seen), FEATURES)
    return ToxicityModel(terms, tuple(fit_logistic(x, seen["label"].to_numpy(float))))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The probability (0 to 1) that the whole text in column ``text`` is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, weights = Lexicon(model.terms), np.array(model.weights)
        for batch in bodies:
            x = np.array([hits(body, lexicon) for body in batch]).reshape(len(batch), FEATURES)
            yield pd.Series(logistic(x @ weights[:-1] + weights[-1]), dtype=float)

    return score(F.coalesce(F.col(text), F.lit("")))
