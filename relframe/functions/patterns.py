"""SQL ``LIKE`` patterns on lower-cased text.

``%`` matches any run of characters and ``_`` any one character; there is no escape
character, so a backslash is an ordinary character.  Spark's ``LIKE`` always has an
escape character, so one that does not occur in the pattern is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE_CANDIDATES = "\x01\x02\x03\x04\x05\x06\x07\x0e\x0f\x10\x11\x12\x13\x14\x15\x16"


def like(text: Column, pattern: str) -> Column:
    """``text LIKE pattern`` with no escape character."""
    escape = next(c for c in _ESCAPE_CANDIDATES if c not in pattern)
    return F.like(text, F.lit(pattern), F.lit(escape))


def lower_like(text: Column, pattern: str) -> Column:
    """Lower-case ``text`` (Unicode default mapping) and match it; the pattern is not lowered."""
    return like(F.lower(text), pattern)
