"""Text cleaning and tokenizing as built-in column expressions.

Cleaning lower-cases first and then deletes every character that is not an ASCII letter
or ASCII whitespace; nothing is trimmed, and deletion inserts no space, so
``well-known`` becomes ``wellknown``. Tokens are the cleaned text split on runs of
whitespace with empty edge tokens kept, so ``""`` gives ``[""]``. Java's ``\\s`` is the
ASCII set space, tab, LF, vertical tab, form feed and CR, which is exactly the
whitespace these rules name. Everything here runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feature job's cleaning pattern: keep ASCII letters and whitespace, delete the rest. It is for
# lower-cased text; with A-Z in the class as well, Java takes about seven times as long.
STRIP_PATTERN = r"[^a-z\s]"
# Token separator: one or more ASCII whitespace characters.
SPLIT_PATTERN = r"\s+"
# A text that is empty or only whitespace.
BLANK_PATTERN = r"\A\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c, pattern: str = STRIP_PATTERN) -> Column:
    """Lower-case, then delete what ``pattern`` matches. Null stays null."""
    return F.regexp_replace(F.lower(_col(c)), pattern, "")


def tokenize(cleaned) -> Column:
    """Split cleaned text on whitespace runs, keeping empty edge tokens."""
    return F.split(_col(cleaned), SPLIT_PATTERN, -1)


def tokens(c, pattern: str = STRIP_PATTERN) -> Column:
    """``tokenize(clean(c))``."""
    return tokenize(clean(c, pattern))


def non_empty(token_array) -> Column:
    """The tokens that are not the empty string."""
    return F.filter(_col(token_array), lambda t: t != F.lit(""))


def is_blank(c) -> Column:
    """True for an empty or whitespace-only text, null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def normalized(c) -> Column:
    """Non-empty tokens of the cleaned text joined by single spaces."""
    return F.array_join(non_empty(tokens(c)), " ")
