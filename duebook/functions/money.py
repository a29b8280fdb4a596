"""Exact decimal arithmetic on amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 4)
TOTAL = DecimalType(30, 4)

# Amounts up to one cent are rounding differences. A Decimal avoids floating-point comparison.
TOLERANCE = Decimal("0.01")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def is_material(amount: Column | str) -> Column:
    """Return whether the absolute amount exceeds the rounding tolerance."""
    return F.abs(amount) > TOLERANCE


def net_debit() -> Column:
    """Return a line's debit minus its credit."""
    return coalesce_zero("debit") - coalesce_zero("credit")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing high-precision decimals directly would keep as few as six decimal places.
    """
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
