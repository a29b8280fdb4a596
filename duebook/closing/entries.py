"""Proposed journal entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from duebook.functions.money import TOTAL


def build_balanced_entries(
    amounts: DataFrame, debited: Column, credited: Column
) -> DataFrame:
    """Expand each ``amount`` into two lines with an account ``role``, ``debit`` and ``credit``.

    A negative amount swaps debit and credit. The other columns of ``amounts`` identify the entry.
    """

    def build_line(role: Column, amount: Column) -> Column:
        debit, credit = (
            greatest(value, lit(0)).cast(TOTAL) for value in (amount, -amount)
        )
        return struct(role.alias("role"), debit.alias("debit"), credit.alias("credit"))

    lines = array(
        build_line(debited, col("amount")), build_line(credited, -col("amount"))
    )
    return amounts.select("*", inline(lines)).drop("amount")
