"""Line-level worklists. Unlike the aging reports, they include individuals and missing partners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.buckets import age_in_days
from duebook.functions.money import TOTAL
from duebook.plans import items
from duebook.plans.lines import with_depot
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES
from duebook.sources.books import LINE_KEY, Books


def unapplied_payments(books: Books) -> DataFrame:
    """Return the basic reports' payment items with their ``gross`` and ``applied`` amounts."""
    payments = items.build_aging_items(books, BASIC_RULES).filter("kind = 'payment'")
    balance = (col("applied") - col("gross")).cast(TOTAL).alias("balance")
    return payments.select(
        "ledger",
        "side",
        "line_id",
        "partner_id",
        "date",
        "ref",
        "gross",
        "applied",
        balance,
    )


def open_items(books: Books, as_of: date) -> DataFrame:
    """Return the filtered reports' open items with move number, depot and days overdue."""
    return with_depot(items.open_items(books, FILTERED_RULES), books).select(
        *LINE_KEY,
        "side",
        "partner_id",
        col("ref").alias("move_name"),
        "depot_id",
        col("date").alias("due_date"),
        age_in_days("date", as_of).alias("days"),
        "balance",
    )
