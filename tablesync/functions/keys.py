"""How business keys are compared when a staged feed is merged into a target.

Target databases compare text keys under a collation: trailing spaces never
count, and under the usual case-insensitive collation case does not count
either. Leading spaces always count. The comparison form is applied only inside
join and grouping conditions; the stored values stay as they are.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _folds_apart_from_lower() -> tuple[str, str]:
    """Letters whose simple case folding is not their lower case (such as long s), and what they fold to."""
    letters = [c for c in map(chr, range(0x80, 0x3000))
               if len(c.casefold()) == 1 and c.casefold().lower() != c.lower()]
    return "".join(letters), "".join(c.casefold() for c in letters)


FOLDED_FIRST = _folds_apart_from_lower()


class KeyCompare(str, Enum):
    """Key comparison modes for text keys."""

    EXACT = "exact"                     # character for character
    RTRIM = "rtrim"                     # trailing spaces ignored, case significant
    RTRIM_CASELESS = "rtrim_caseless"   # trailing spaces and case ignored


def compare_form(c: Column, data_type: T.DataType, mode: KeyCompare | str) -> Column:
    """The value a key column is compared by; non-text keys compare as they are.

    Case-insensitive comparison uses Spark's ``UTF8_LCASE`` collation, which
    equates characters by their lower-case form code point by code point, so
    joins and aggregations on it are collation-aware hash operations. Letters that
    case folding equates although their lower case differs are replaced first.
    """
    mode = KeyCompare(mode)
    if not isinstance(data_type, T.StringType) or mode is KeyCompare.EXACT:
        return c
    trimmed = F.rtrim(c)
    if mode is KeyCompare.RTRIM:
        return trimmed
    return F.collate(F.translate(trimmed, *FOLDED_FIRST), "UTF8_LCASE")


# Upper-case letters whose full lower-case mapping (used by ``lower``) differs from the simple,
# one-code-point mapping: capital sigma (full: final sigma at a word's end) and capital I with
# dot above (full: two code points). Each maps to its simple lower-case form first.
SIMPLE_LOWER_FIRST = ("\u03a3\u0130", "\u03c3\u0069")


def folded_text(c: Column) -> Column:
    """Trailing spaces removed and lower-cased by simple (code point by code point) case mapping."""
    upper, lower = SIMPLE_LOWER_FIRST
    return F.lower(F.translate(F.rtrim(c), upper, lower))
