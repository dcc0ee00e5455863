"""Calendar-date text checks.

A date text is valid only when it has the exact shape yyyy-MM-dd (four, two and two
digits) and names a real day; ``2024-02-30``, ``15/03/2024`` and ``20240105`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.missing import present

DATE_FORMAT = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parsed(text: Column, fmt: str) -> Column:
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, fmt))


def is_valid_date_text(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """For a present text: does it name a real date in the expected format? NULL if missing."""
    text = present(c)
    return F.when(text.isNotNull(), _parsed(text, fmt).isNotNull())


def lenient_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Parsed date, NULL when missing or invalid (for audits and quarantines)."""
    return _parsed(present(c), fmt)


def strict_date(c: str | Column, what: str, fmt: str = DATE_FORMAT) -> Column:
    """Parsed date; missing gives NULL; a present text that is not a date raises."""
    text = present(c)
    parsed = _parsed(text, fmt)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what}: not a valid date: "), text))
                  ).otherwise(parsed)
