"""Write-off proposals for overdue receivables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from duebook.functions.buckets import age_in_days
from duebook.operators.frames import join_skewed
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import RECEIVABLE
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books


def propose_write_offs(
    books: Books,
    as_of: date,
    max_residual_share: Decimal = Decimal("0.02"),
    overdue_days: int = 365,
    inactive_days: int = 180,
) -> DataFrame:
    """Return the overdue receivable lines to write off, each with its ``reason``.

    A line is a ``remainder`` if its residual is at most ``max_residual_share`` of its debit.
    It is ``dormant`` if it is more than ``overdue_days`` overdue and its customer, if any, has
    made no payment for more than ``inactive_days``.
    """
    last_payments = (
        get_posted_lines(books, RECEIVABLE, move_type="entry")
        .filter((col("credit") > 0) & (col("date") <= as_of))
        .groupBy(*PARTNER_KEY)
        .agg(F.max("date").alias("last_payment"))
    )
    overdue_lines = (
        get_posted_lines(books, RECEIVABLE)
        .filter((col("amount_residual") > 0) & (col("date_maturity") < as_of))
        .withColumns(
            {
                "amount": col("amount_residual"),
                "days": age_in_days("date_maturity", as_of),
            }
        )
    )
    is_inactive = col("last_payment").isNull() | (
        age_in_days("last_payment", as_of) > inactive_days
    )
    reason = when(col("amount") <= col("debit") * max_residual_share, "remainder").when(
        (col("days") > overdue_days) & is_inactive, "dormant"
    )
    return (
        join_skewed(overdue_lines, last_payments, PARTNER_KEY, "left")
        .select(
            *LINE_KEY,
            "partner_id",
            "move_name",
            "days",
            "last_payment",
            "amount",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )
