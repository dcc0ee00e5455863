"""Text keys and status spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the fulfilment feed's statuses, in path order.
FEED_STATUSES: tuple[str, ...] = ("Placed", "Shipped", "Delivered", "Cancelled", "Returned")
# Statuses the order export uses.
EXPORT_STATUSES: tuple[str, ...] = ("Delivered", "Cancelled", "Returned")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """Trimmed, lower-cased text: the key under which case and blank variants merge."""
    return F.lower(F.trim(_col(c)))


def canonical_status(c: str | Column, spellings: tuple[str, ...] = FEED_STATUSES) -> Column:
    """Map a status (trimmed, any case) to its canonical spelling; NULL when unknown or null."""
    key = fold_key(c)
    expr = None
    for s in spellings:
        expr = (F.when(key == s.lower(), F.lit(s)) if expr is None
                else expr.when(key == s.lower(), F.lit(s)))
    return expr
