"""String predicates and measures used to clean and profile message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A body is blank when every character is at or below U+0020 (what Java's
# String.trim strips).  Spark's trim only removes spaces, so use a pattern:
# non-blank means "has some character above U+0020".
_NON_BLANK = r"[^\x00-\x20]"


def is_blank(text: Column) -> Column:
    """True when text is null, empty or only characters up to U+0020."""
    return text.isNull() | ~text.rlike(_NON_BLANK)


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def plain_label(label: Column) -> Column:
    """A label in lower case, without characters up to U+0020 at either end."""
    return F.lower(F.regexp_replace(label, r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
