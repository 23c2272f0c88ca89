"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at each
character of a word, in one pass. Dynamic programming carries the best score and
the number of pieces of the best segmentation, nothing else.

Ties are decided as the ``tokenizers`` library decides them: of equally good
segmentations the one whose last piece starts first wins, and a character that is
no piece of its own may stand as unknown, ten points below the worst score. An
unknown character counts as its UTF-8 bytes, which such vocabularies hold as
pieces.

Words are counted one by one because no piece of such a vocabulary crosses a
word boundary; each task remembers the words it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model with their scores; control and byte pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class UnigramCounter:
    """Counts the pieces of the best unigram segmentation.

    The vocabulary must have the space sign as a piece, and in others only in front.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]]) -> None:
        texts = {piece for piece, _ in pieces}
        if SPACE not in texts or any(SPACE in piece.lstrip(SPACE) for piece in texts):
            raise ValueError("pieces of this vocabulary cross word boundaries")
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """The number of pieces of ``text``, its spaces written as the vocabulary writes them."""
        total = 0
        for word in _WORD.findall(SPACE + text.replace(" ", SPACE) if text else ""):
            pieces = self._known.get(word)
            if pieces is None:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                pieces = self._known[word] = self.best(word)
            total += pieces
        return total

    def best(self, word: str) -> int:
        """The number of pieces of one word's best segmentation."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self._automaton.iter(word):
            ending[end].append(match)
        best = [(0.0, 0)]  # per position: score and number of pieces
        for end, matches in enumerate(ending, 1):
            steps = [(end - length, score, 1) for length, score in sorted(matches, reverse=True)]
            if not any(length == 1 for length, _ in matches):
                steps.append((end - 1, self._unknown, len(word[end - 1].encode("utf-8", "replace"))))
            found = None
            for start, score, pieces in steps:
                if found is None or best[start][0] + score > found[0]:
                    found = (best[start][0] + score, best[start][1] + pieces)
            best.append(found)
        return best[-1][1]


def token_count(spark: SparkSession, pieces: Sequence[tuple[str, float]], text: str = "text") -> Column:
    """The number of tokens of the whole text in column ``text``; 0 for null and empty texts."""
    vocabulary = spark.sparkContext.broadcast(list(pieces))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(vocabulary.value)
        for batch in texts:
            yield batch.map(counter.count).astype("int64")

    return count(F.coalesce(F.col(text), F.lit("")))
