"""Money expressions.

Stored amounts are doubles.  Every amount is rounded half up to cents and
turned into a decimal before it is summed, so totals are exact and do not
depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal precisions of stored money: item price and freight, payment value.
ITEM_PRECISION = 10
PAYMENT_PRECISION = 12


def cents(c: str | Column, precision: int = ITEM_PRECISION) -> Column:
    """Round a double half up to cents, as ``decimal(precision, 2)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(DecimalType(precision, 2))


def as_decimal(c: str | Column, precision: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(DecimalType(precision, 2))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
