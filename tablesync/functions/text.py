"""Text expressions with the exact semantics the sync targets expect.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the bounded text columns in the billing targets, in characters.
TARGET_TEXT_WIDTH = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay.

    Spark's one-argument ``trim`` removes exactly the space character, which is
    what a server-side ``rtrim(ltrim(x))`` does.
    """
    return F.trim(_col(c))


def rtrim_spaces(c: Column | str) -> Column:
    """Strip trailing U+0020 only."""
    return F.rtrim(_col(c))


def cut_text(c: Column | str, width: int = TARGET_TEXT_WIDTH) -> Column:
    """Silently keep the first ``width`` characters (Unicode code points).

    A cast to ``varchar(n)`` does not shorten text in Spark, so the cut is an
    explicit ``substring``. Shorter values and NULL pass unchanged.
    """
    return F.substring(_col(c), 1, width)


def concat_strict(*parts: Column | str) -> Column:
    """Concatenate, giving NULL when any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_col(p) for p in parts])


def link_label(name: Column | str, link_id: Column | str) -> Column:
    """The inventory label ``name (id)``; NULL when the name or the id is NULL."""
    return concat_strict(name, F.lit(" ("), link_id, F.lit(")"))


def contact_line(person: Column | str, number: Column | str) -> Column:
    """The inventory contact ``person number``; NULL when either part is NULL."""
    return concat_strict(person, F.lit(" "), number)
