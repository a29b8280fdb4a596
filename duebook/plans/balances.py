"""Point-in-time line balances, reconstructed from dated changes instead of the stored residual."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from duebook.functions.buckets import age_in_days, bucket_index
from duebook.functions.dates import month_end, month_number
from duebook.functions.money import TOLERANCE, TOTAL, coalesce_zero, total
from duebook.plans.lines import get_posted_lines, join_reconciled_line
from duebook.plans.rules import CUSTOMER_INVOICE, RECEIVABLE
from duebook.sources.books import LINE_KEY, Books

_INVOICE_COLUMNS = [*LINE_KEY, "partner_id", "date", "date_maturity", "debit"]


def get_invoice_lines(books: Books) -> DataFrame:
    """Return the receivable lines of posted customer invoices that have a positive debit."""
    return get_posted_lines(books, RECEIVABLE, move_type=CUSTOMER_INVOICE).filter(
        "debit > 0"
    )


def get_collections(books: Books) -> DataFrame:
    """Return each reconciliation as a ``change`` to its debit line, on the ``day`` of its credit line."""
    dated_lines = books.lines.filter("date IS NOT NULL")
    return join_reconciled_line(
        books.reconciliations, "credit", dated_lines, "date"
    ).selectExpr(
        "ledger", "debit_line_id AS line_id", "credit_date AS day", "-amount AS change"
    )


def offsets(books: Books, end_date: date) -> DataFrame:
    """Return each reconciliation as a ``change`` to both its lines, on the ``day`` of the later line."""
    dated_lines = books.lines.filter(col("date") <= end_date)
    reconciliations = join_reconciled_line(
        join_reconciled_line(books.reconciliations, "debit", dated_lines, "date"),
        "credit",
        dated_lines,
        "date",
    )
    return reconciliations.selectExpr(
        "ledger",
        "greatest(debit_date, credit_date) AS day",
        "stack(2, debit_line_id, -amount, credit_line_id, amount) AS (line_id, change)",
    )


def build_balance_spans(
    lines: DataFrame, opening_balance_col: str, changes: DataFrame
) -> DataFrame:
    """Split each line's history, starting at its ``date``, into spans of constant ``balance``.

    A span runs from ``since`` (inclusive) to ``until`` (exclusive, null for the last span).
    Changes dated before the line take effect on the line's date. Changes are pre-aggregated per
    day, so a line's window partition has at most one row per calendar day, even for skewed lines.
    """
    line_window = Window.partitionBy(*LINE_KEY).orderBy("day")
    daily_changes = (
        changes.groupBy(*LINE_KEY, "day")
        .agg(total("change").alias("change"))
        .select(
            *LINE_KEY,
            "day",
            lag("day").over(line_window).alias("previous_day"),
            lead("day").over(line_window).alias("next_day"),
            F.sum("change").over(line_window).cast(TOTAL).alias("changed"),
        )
    )
    # A line's first change row (or its unmatched row, if it has no changes) also emits the opening span.
    is_opening_span = col("untouched")
    return (
        lines.join(daily_changes, LINE_KEY, "left")
        .withColumn("untouched", explode(lit([True, False])))
        .filter("if(untouched, previous_day IS NULL, day IS NOT NULL)")
        .select(
            *lines.columns,
            greatest("date", when(~is_opening_span, col("day"))).alias("since"),
            when(is_opening_span, col("day")).otherwise(col("next_day")).alias("until"),
            (
                col(opening_balance_col)
                + coalesce_zero(when(~is_opening_span, col("changed")))
            )
            .cast(TOTAL)
            .alias("balance"),
        )
        .filter("until IS NULL OR until > since")
    )


def build_unpaid_spans(books: Books) -> DataFrame:
    """Apply :func:`build_balance_spans` to every dated invoice line; ``balance`` is the unpaid amount."""
    invoices = (
        get_invoice_lines(books).filter("date IS NOT NULL").select(*_INVOICE_COLUMNS)
    )
    return build_balance_spans(invoices, "debit", get_collections(books))


def explode_month_ends(spans: DataFrame, months: range, width: int) -> DataFrame:
    """Explode each span into one row per ``month`` end it covers, with its aging ``bucket`` on that day.

    Lines without a due date are aged from their posting date.
    """
    first_month = greatest(month_number("since"), lit(months[0]))
    last_month = least(month_number("until") - 1, lit(months[-1]))
    age_days = age_in_days(coalesce("date_maturity", "date"), month_end(col("month")))
    return (
        spans.withColumn(
            "month",
            explode(when(first_month <= last_month, sequence(first_month, last_month))),
        )
        .withColumn("days", age_days)
        .withColumn("bucket", bucket_index(col("days"), width))
    )


def invoice_durations(spans: DataFrame, as_of: date) -> DataFrame:
    """Return ``settled`` status and ``duration`` at ``as_of`` for each invoice line dated by then.

    ``duration`` is the number of days until the line was first fully paid, or until ``as_of`` if it
    was not.
    """
    settled_on = F.min(when(col("balance") <= TOLERANCE, col("since")))
    return (
        spans.filter(col("since") <= as_of)
        .groupBy(*_INVOICE_COLUMNS)
        .agg(
            settled_on.isNotNull().alias("settled"),
            datediff(coalesce(settled_on, lit(as_of)), "date").alias("duration"),
        )
    )
