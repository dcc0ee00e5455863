"""Strict casts from export text.

A present value that does not parse must stop the job rather than silently turn into
NULL (which a later "drop missing" rule would then discard as if it were missing).
The check is written out with ``try_cast`` plus ``raise_error`` so that it holds whether
or not the session runs in ANSI mode, and it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType

from shelfwise.functions.missing import present

MONEY = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)


def strict_cast(c: str | Column, to: DataType, what: str) -> Column:
    """Cast present text to ``to``; missing tokens give NULL; junk raises."""
    text = present(c)
    parsed = text.try_cast(to)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what}: not a valid {to.simpleString()}: "), text))
                  ).otherwise(parsed)


def strict_decimal(c: str | Column, what: str, to: DecimalType = MONEY) -> Column:
    return strict_cast(c, to, what)


def strict_long(c: str | Column, what: str) -> Column:
    return strict_cast(c, LongType(), what)


def strict_double(c: str | Column, what: str) -> Column:
    """Spark would also read ``4d``, ``nan`` and ``inf`` as doubles; here they are junk."""
    text = present(c)
    number = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(~number, F.raise_error(F.concat(F.lit(f"{what}: not a valid double: "), text))
                  ).otherwise(strict_cast(c, DoubleType(), what))


def cents(price: str | Column) -> Column:
    """A decimal(12,2) amount as exact whole cents (bigint).

    The product with a decimal(3,0) hundred stays within 18 digits, so Spark keeps it
    in a long instead of a BigDecimal.
    """
    col = F.col(price) if isinstance(price, str) else price
    return (col * F.lit(100).cast(DecimalType(3, 0))).cast(LongType())


def line_cents(quantity: str | Column, price: str | Column) -> Column:
    """quantity x price in whole cents; null when either is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q * cents(price)


def cents_to_double(total: str | Column) -> Column:
    """A sum of cents as a currency amount. Integer cents divide exactly into the
    nearest double, the same value an exact decimal sum converts to."""
    col = F.col(total) if isinstance(total, str) else total
    return col / F.lit(100.0)
