"""Payment reminders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from duebook.functions.buckets import age_in_days
from duebook.functions.money import TOLERANCE, total
from duebook.operators.frames import join_skewed, pin
from duebook.plans.items import join_reported_partners
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import CUSTOMER_INVOICE, RECEIVABLE
from duebook.sources.books import PARTNER_KEY, Books

# Maximum days overdue for the first and second reminders. Beyond that, the final one is sent.
FIRST_REMINDER_DAYS = 30
SECOND_REMINDER_DAYS = 60


def letters(books: Books, as_of: date) -> DataFrame:
    """Build one dunning letter per company whose overdue invoices exceed its open credits.

    ``invoices`` lists the overdue lines by due date. Each letter is a single row, so its lines
    must be collected into one array; this is done last, and only for companies that get a letter.
    """
    residual = col("amount_residual")
    is_overdue = (
        (col("move_type") == CUSTOMER_INVOICE)
        & (residual > TOLERANCE)
        & (col("date_maturity") < as_of)
    )
    lines = pin(
        get_posted_lines(books, RECEIVABLE)
        .filter(is_overdue | (residual < 0))
        .selectExpr(
            *PARTNER_KEY,
            "date_maturity AS due_date",
            "line_id",
            "move_name AS number",
            "amount_residual AS open_amount",
        )
    )
    amount = col("open_amount")
    overdue_partners = (
        lines.groupBy(*PARTNER_KEY)
        .agg(
            F.max(when(amount > 0, age_in_days("due_date", as_of))).alias(
                "oldest_days"
            ),
            total(when(amount > 0, amount)).alias("overdue"),
            total(when(amount < 0, -amount)).alias("credit_held"),
        )
        .filter("overdue > credit_held")
    )
    level = (
        when(col("oldest_days") <= FIRST_REMINDER_DAYS, 1)
        .when(col("oldest_days") <= SECOND_REMINDER_DAYS, 2)
        .otherwise(3)
    )
    recipients = join_reported_partners(overdue_partners, books).withColumns(
        {"partner_name": col("name"), "level": level}
    )
    invoice = struct("due_date", "line_id", "number", "open_amount")
    return (
        join_skewed(lines.filter(amount > 0), recipients, PARTNER_KEY)
        .groupBy(
            *PARTNER_KEY,
            "partner_name",
            "level",
            "oldest_days",
            "overdue",
            "credit_held",
        )
        .agg(sort_array(collect_list(invoice)).alias("invoices"))
    )
