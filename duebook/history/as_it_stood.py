"""Point-in-time aging that excludes postings and settlements after the cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from duebook.functions.buckets import AMOUNT_COLUMNS, aged, bucket_totals
from duebook.functions.dates import closed_month_range, month_end
from duebook.functions.money import is_material, net_debit, coalesce_zero, total
from duebook.plans.balances import explode_month_ends, build_balance_spans, offsets
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import to_outstanding_amount
from duebook.sources.books import LINE_KEY, Books


def aging_at_cutoff(books: Books, width: int, cutoff: date) -> DataFrame:
    """Compute aging per side and partner as of ``cutoff``, including non-company partners."""
    settlements = (
        offsets(books, cutoff).groupBy(*LINE_KEY).agg(total("change").alias("change"))
    )
    open_lines = (
        _get_posted_lines_as_of(books, cutoff)
        .join(settlements, LINE_KEY, "left")
        .withColumn(
            "balance", to_outstanding_amount(col("amount") + coalesce_zero("change"))
        )
        .filter(is_material("balance"))
        .withColumn("date", coalesce("date_maturity", "date"))
    )
    return (
        aged(open_lines, cutoff, width)
        .groupBy("ledger", "side", "partner_id")
        .agg(*bucket_totals())
    )


def compute_month_end_trend(
    books: Books, width: int, as_of: date, months: int
) -> DataFrame:
    """Compute point-in-time aging per side for each of the last ``months`` month ends.

    The joins run once; each line is then exploded only to the month ends at which it was open.
    """
    spans = (
        build_balance_spans(
            _get_posted_lines_as_of(books, as_of), "amount", offsets(books, as_of)
        )
        .filter(is_material("balance"))
        .withColumn("balance", to_outstanding_amount(col("balance")))
    )
    return (
        explode_month_ends(spans, closed_month_range(as_of, months), width)
        .groupBy("ledger", "side", "month")
        .agg(count("*").alias("open_lines"), *bucket_totals())
        .withColumn("month_end", month_end(col("month")))
        .select("ledger", "side", "month_end", "open_lines", *AMOUNT_COLUMNS)
    )


def _get_posted_lines_as_of(books: Books, as_of: date) -> DataFrame:
    return (
        get_posted_lines(books)
        .filter(col("date") <= as_of)
        .select(
            *LINE_KEY,
            "side",
            "partner_id",
            "date",
            "date_maturity",
            net_debit().alias("amount"),
        )
    )
