"""Replacing all target rows of the keys that a source holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.keys import KeyCompare, compare_form


def replace_keys(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 compare: KeyCompare = KeyCompare.RTRIM) -> DataFrame:
    """``target`` with all rows of every key in ``source`` replaced by that key's source rows.

    NULL key parts equal each other. Both sides may repeat a key, so nothing is ever
    rejected, and replacing with the same source again changes nothing.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    forms = [compare_form(F.col(k), types[k], compare) for k in keys]
    fresh = source.select(*[form.alias(f"__k{i}") for i, form in enumerate(forms)]).distinct()
    same = [form.eqNullSafe(fresh[f"__k{i}"]) for i, form in enumerate(forms)]
    return target.join(fresh, same, "left_anti").unionByName(source.select(*target.columns))
