"""Column expressions used by the feeds and merges."""

from tablesync.functions.keys import KeyCompare, compare_form, folded_text
from tablesync.functions.text import (
    TARGET_TEXT_WIDTH,
    concat_strict,
    contact_line,
    cut_text,
    link_label,
    rtrim_spaces,
    trim_spaces,
)

__all__ = [
    "KeyCompare", "compare_form", "folded_text", "TARGET_TEXT_WIDTH", "concat_strict",
    "contact_line", "cut_text", "link_label", "rtrim_spaces", "trim_spaces",
]
