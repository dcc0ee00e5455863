"""Missing-value tokens.

The exports write a missing cell either as a real null or as one of a fixed set of
placeholder texts. Every reader turns them into SQL NULL by exact match (no trimming),
before any cast, so that a rule like "price is missing" means the same thing everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder texts that mean "no value", matched exactly (case and blanks matter).
MISSING_TOKENS: tuple[str, ...] = ("", "N/A", "NA", "null", "NULL", "n/a", "NaN", "None")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the cell is null or a missing token."""
    col = _col(c)
    return col.isNull() | col.isin(*MISSING_TOKENS)


def present(c: str | Column) -> Column:
    """The cell's text, or NULL when it is a missing token."""
    col = _col(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)
