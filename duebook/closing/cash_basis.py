"""Cash-basis revenue, expense and tax, recognised when paid rather than when invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from duebook.functions.money import net_debit, share, total
from duebook.operators.frames import join_skewed
from duebook.plans.lines import get_posted_lines, get_posted_moves, with_side
from duebook.plans.rules import (
    BASIC_RULES,
    CUSTOMER_INVOICE,
    PAYABLE,
    RECEIVABLE,
    VENDOR_BILL,
    case_by_side,
    to_outstanding_amount,
)
from duebook.sources.books import LINE_KEY, MOVE_KEY, Books

_LIQUIDITY_ACCOUNT_TYPE = "liquidity"


def compute_monthly_realised_amounts(books: Books) -> DataFrame:
    """Return the invoiced amount ``realised`` through payments, per side, month and account.

    Before the join, payments are pre-aggregated by invoice and month, and invoice lines by invoice
    and account. Each invoice therefore produces (months x accounts) rows, regardless of how many
    lines and payments it has.
    """
    invoice_type = case_by_side(
        {RECEIVABLE: f"'{CUSTOMER_INVOICE}'", PAYABLE: f"'{VENDOR_BILL}'"}
    )
    billed_lines = (
        get_posted_lines(books)
        .withColumn(
            "billed", case_by_side({rule.side: rule.billed_in for rule in BASIC_RULES})
        )
        .filter((col("move_type") == invoice_type) & (col("billed") > 0))
        .select(*LINE_KEY, "side", "move_id", "billed")
    )
    monthly_payments = (
        join_skewed(_get_cash_payments(books), billed_lines, [*LINE_KEY, "side"])
        .groupBy(*MOVE_KEY, "side", "month")
        .agg(total("amount").alias("paid"))
    )
    invoice_totals = billed_lines.groupBy(*MOVE_KEY).agg(total("billed").alias("total"))
    account_amounts = (
        with_side(books.lines, books, how="left")
        .filter("side IS NULL")
        .groupBy(*MOVE_KEY, "account_id")
        .agg(total(-net_debit()).alias("earned"))
    )
    realised = share("paid", "total") * to_outstanding_amount(col("earned"))
    return (
        monthly_payments.join(invoice_totals, MOVE_KEY)
        .join(account_amounts, MOVE_KEY)
        .groupBy("ledger", "side", "month", "account_id")
        .agg(count("*").alias("invoices"), F.sum(realised).alias("realised"))
    )


def _get_cash_payments(books: Books) -> DataFrame:
    """Return each ``amount`` settled on a line by a posted move with a bank or cash line."""
    cash_moves = (
        with_side(books.lines, books, [_LIQUIDITY_ACCOUNT_TYPE])
        .select(*MOVE_KEY)
        .distinct()
    )
    posted_cash_moves = get_posted_moves(books).join(cash_moves, MOVE_KEY, "left_semi")
    payment_lines = (
        join_skewed(books.lines, posted_cash_moves, MOVE_KEY, "left_semi")
        .filter("date IS NOT NULL")
        .selectExpr(
            "ledger", "line_id AS paying_line_id", "trunc(date, 'month') AS month"
        )
    )
    stack_args = (
        f"'{rule.side}', {rule.billed_in}_line_id, {rule.paid_in}_line_id"
        for rule in BASIC_RULES
    )
    reconciliations = books.reconciliations.filter("amount > 0").selectExpr(
        "ledger",
        "amount",
        f"stack(2, {', '.join(stack_args)}) AS (side, line_id, paying_line_id)",
    )
    return reconciliations.join(payment_lines, ["ledger", "paying_line_id"])
