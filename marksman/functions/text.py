"""Text expressions.

Spark's ``trim`` removes only the ASCII space (U+0020) from both ends, which is
exactly the cleaning rule of the warehouse job: tabs and no-break spaces are kept
so that they stay visible to the validation step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: str | Column) -> Column:
    """Remove ASCII spaces from both ends; other white space stays."""
    return F.trim(_col(c))


def normalized_label(c: str | Column, trim: bool = True) -> Column:
    """Lower-case (Unicode rules) and, optionally, trim ASCII spaces."""
    lowered = F.lower(_col(c))
    return F.trim(lowered) if trim else lowered


def over_width(c: str | Column, width: int) -> Column:
    """True when the value has more than ``width`` code points; null is never too long."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(width), F.lit(False))


def strip_enclosing_quotes(c: str | Column) -> Column:
    """Drop one pair of double quotes that encloses the whole field."""
    return F.regexp_replace(_col(c), r'(?s)\A"(.*)"\z', "$1")
