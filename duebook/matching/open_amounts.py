"""Open receipts and debts, the inputs to cash application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.functions.money import is_material
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import RECEIVABLE
from duebook.sources.books import Books


def get_open_receipts_and_debts(books: Books) -> DataFrame:
    """Return open posted receivable lines with ``is_receipt`` and a positive ``open_amount``."""
    return (
        get_posted_lines(books, RECEIVABLE)
        .filter((col("amount_residual") != 0) & is_material("amount_residual"))
        .withColumns(
            {
                "is_receipt": col("amount_residual") < 0,
                "open_amount": F.abs("amount_residual"),
            }
        )
    )
