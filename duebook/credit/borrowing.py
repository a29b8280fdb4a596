"""Borrowing base calculation: the receivables that are eligible as loan collateral."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, floor, greatest, least, lit, when

from duebook.functions.buckets import age_in_days
from duebook.functions.money import TOTAL, total
from duebook.operators.frames import (
    broadcast_if_small,
    join_skewed,
    pin_as_table,
    union_by_name,
)
from duebook.plans.items import build_aging_items, join_reported_partners
from duebook.plans.rules import BASIC_RULES, PAYABLE, RECEIVABLE
from duebook.sources.books import PARTNER_KEY, Books

BORROWING_BASE_COLUMNS = (
    "gross",
    "aged",
    "cross_aged",
    "set_off",
    "concentration",
    "eligible",
)


@dataclass(frozen=True)
class LoanTerms:
    """Eligibility thresholds from the loan agreement.

    Excludes receivables that are undated or more than ``max_days`` overdue; all of a customer's
    receivables if those exceed ``cross_aging_percent`` of its gross balance; and any part of a
    customer's balance above ``concentration_percent`` of the ledger's otherwise eligible total.
    """

    max_days: int = 90
    cross_aging_percent: int = 50
    concentration_percent: int = 10


def compute_eligible_receivables(
    books: Books, as_of: date, terms: LoanTerms = LoanTerms()
) -> DataFrame:
    """Compute the gross amount, four deductions and eligible amount for each debtor company.

    Deductions apply in ``BORROWING_BASE_COLUMNS`` order, each capped at the remaining balance.
    ``set_off`` covers the customer's unapplied payments and what it is owed as a vendor.
    """

    def sum_where(condition: Column) -> Column:
        return total(when(condition, col("balance")))

    is_receivable = col("side") == RECEIVABLE
    is_debt = is_receivable & (col("balance") > 0)
    is_aged = col("date").isNull() | (age_in_days("date", as_of) > terms.max_days)
    payable_balance = greatest(sum_where(col("side") == PAYABLE), lit(0))
    partner_totals = (
        build_aging_items(books, BASIC_RULES)
        .groupBy(*PARTNER_KEY)
        .agg(
            sum_where(is_debt).alias("gross"),
            sum_where(is_debt & is_aged).alias("aged"),
            (payable_balance - sum_where(is_receivable & ~is_debt)).alias(
                "counterclaims"
            ),
        )
        .filter("gross > 0")
    )
    is_cross_aged = col("aged") * 100 > col("gross") * terms.cross_aging_percent
    customers = pin_as_table(
        join_reported_partners(partner_totals, books)
        .withColumn(
            "cross_aged", when(is_cross_aged, expr("gross - aged")).otherwise(0)
        )
        .withColumn("set_off", expr("least(counterclaims, gross - aged - cross_aged)"))
        .withColumn("rest", expr("gross - aged - cross_aged - set_off").cast(TOTAL))
    )
    max_share = Decimal(str(terms.concentration_percent)) / 100
    limits = customers.groupBy("ledger").agg(
        floor(total("rest") * max_share, 4).alias("most")
    )
    return (
        join_skewed(customers, broadcast_if_small(pin_as_table(limits)), ["ledger"])
        .withColumn("eligible", least("rest", "most"))
        .withColumn("concentration", col("rest") - col("eligible"))
        .select(
            *PARTNER_KEY, *(col(name).cast(TOTAL) for name in BORROWING_BASE_COLUMNS)
        )
    )


def certificates(customers: DataFrame, books: Books, as_of: date) -> DataFrame:
    """Sum :func:`compute_eligible_receivables` per ledger. Ledgers without debtors get zeros."""
    return (
        union_by_name([customers, books.accounts.select("ledger")])
        .groupBy("ledger", lit(as_of).alias("report_date"))
        .agg(
            count("partner_id").alias("customers"),
            *(total(c).alias(c) for c in BORROWING_BASE_COLUMNS),
        )
    )
