"""Column functions for review text: blank tests, white-space stripping and tokens.

Every function takes and returns a ``Column`` and runs inside the JVM, so it
stays in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that count as white space when a batch member is stripped from
# both ends: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
STRIP_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A token is a maximal run of code points in Unicode categories L or N.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Longest text, in code points, that a single scoring request may carry.
MAX_REQUEST_CHARS = 5000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def n_chars(text: str | Column) -> Column:
    """Length in Unicode code points; null for null text."""
    return F.length(col_of(text))


def has_non_space(text: str | Column) -> Column:
    """True when the text holds a code point other than U+0020.

    This is the table job's notion of non-blank: tabs, newlines, U+00A0 or
    U+3000 alone still count as content.  Null text gives null.
    """
    return F.length(F.btrim(col_of(text), F.lit(" "))) > 0


def is_member_blank(text: str | Column) -> Column:
    """True when nothing is left after stripping ``STRIP_CLASS`` from both ends."""
    return col_of(text).rlike(rf"\A{STRIP_CLASS}*\z")


def tokens(text: str | Column) -> Column:
    """Lower-cased tokens of the text, in order; null for null text."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_PATTERN), 0)
