"""First-in, first-out cash application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, least, struct, when

from duebook.functions.money import MONEY, TOTAL
from duebook.matching.open_amounts import get_open_receipts_and_debts
from duebook.operators.running import (
    WindowFrame,
    nearest,
    running_sum,
    with_running_aggregates,
)
from duebook.sources.books import PARTNER_KEY, Books

_CUSTOMER_ACCOUNT_KEY = [*PARTNER_KEY, "account_id"]


def apply_oldest_first(books: Books) -> DataFrame:
    """Allocate each customer's receipts to its debts in due-date order.

    Cumulative sums turn receipts and debts into intervals, and the amount allocated from a receipt
    to a debt is the length of their overlap. Every overlap begins at the start of one of the two
    intervals, so a single sorted pass finds them all without joining receipts to debts.
    """
    lines = (
        get_open_receipts_and_debts(books)
        .filter("partner_id IS NOT NULL")
        .withColumn("turn", expr("if(is_receipt, date, date_maturity)"))
        .select(*_CUSTOMER_ACCOUNT_KEY, "is_receipt", "turn", "line_id", "open_amount")
    )
    intervals = with_running_aggregates(
        lines,
        [*_CUSTOMER_ACCOUNT_KEY, "is_receipt"],
        [asc_nulls_last("turn"), "line_id"],
        end=running_sum(col("open_amount")),
    ).select(
        *_CUSTOMER_ACCOUNT_KEY,
        "is_receipt",
        (col("end") - col("open_amount")).cast(TOTAL).alias("start"),
        struct("line_id", "end").alias("stretch"),
    )
    forward_filled = with_running_aggregates(
        intervals,
        _CUSTOMER_ACCOUNT_KEY,
        ["start", "is_receipt"],
        receipt=nearest(when(col("is_receipt"), col("stretch")), WindowFrame.THROUGH),
        debt=nearest(when(~col("is_receipt"), col("stretch")), WindowFrame.THROUGH),
    )
    return forward_filled.filter("receipt.end > start AND debt.end > start").select(
        "ledger",
        col("receipt.line_id").alias("receipt_line_id"),
        col("debt.line_id").alias("debt_line_id"),
        "partner_id",
        (least("receipt.end", "debt.end") - col("start")).cast(MONEY).alias("amount"),
    )
