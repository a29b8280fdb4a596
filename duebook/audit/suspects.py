"""Detection of likely data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    posexplode,
    unix_date,
    when,
)

from duebook.functions.money import MONEY
from duebook.functions.text import normalize_code
from duebook.operators.frames import join_skewed, pin
from duebook.operators.medians import compute_lower_medians
from duebook.operators.running import WindowFrame, running_min, with_running_aggregates
from duebook.plans.balances import get_invoice_lines
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import PAYABLE, VENDOR_BILL
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books

_DUPLICATE_BILL_KEY = [*PARTNER_KEY, "bill_number", "amount"]


def duplicate_bills(books: Books, within_days: int) -> DataFrame:
    """Return bill lines that duplicate a line of an earlier move.

    Duplicates share a vendor, bill number and amount, and are dated at most ``within_days`` apart.
    To avoid a pairwise self-join, each line is exploded into a candidate row for every day in that
    range on which the same bill occurs. A line's original is the lowest candidate line id on its
    own day that belongs to an earlier move.
    """
    bills = pin(
        get_posted_lines(books, PAYABLE, move_type=VENDOR_BILL)
        .filter("credit > 0 AND partner_id IS NOT NULL AND date IS NOT NULL")
        .withColumns({"bill_number": normalize_code("ref"), "amount": col("credit")})
        .filter("bill_number != ''")
        .select(
            *_DUPLICATE_BILL_KEY, "line_id", "move_id", unix_date("date").alias("day")
        )
    )
    date_window = (
        Window.partitionBy(*_DUPLICATE_BILL_KEY)
        .orderBy("day")
        .rangeBetween(-within_days, within_days)
    )
    candidate_days = (
        bills.groupBy(*_DUPLICATE_BILL_KEY, "day")
        .agg(F.min("move_id").alias("first_move"), F.max("move_id").alias("last_move"))
        .withColumn(
            "contested",
            F.min("first_move").over(date_window)
            < F.max("last_move").over(date_window),
        )
        .withColumn("nearby_days", collect_list("day").over(date_window))
        .filter("contested")
    )
    # Emit a probe row (offer = 0) for the line's own day and a candidate row for each day in range.
    # Probe rows sort first within a move, so a line never matches its own move.
    exploded = join_skewed(bills, candidate_days, [*_DUPLICATE_BILL_KEY, "day"]).select(
        *_DUPLICATE_BILL_KEY,
        "line_id",
        "move_id",
        posexplode(array_prepend("nearby_days", col("day"))).alias(
            "offer", "visited_day"
        ),
    )
    candidate_line_id = when(col("offer") > 0, col("line_id"))
    with_original = with_running_aggregates(
        exploded,
        [*_DUPLICATE_BILL_KEY, "visited_day"],
        ["move_id", "offer", "line_id"],
        original_line_id=running_min(candidate_line_id, WindowFrame.BEFORE),
    )
    return with_original.filter("offer = 0 AND original_line_id IS NOT NULL").select(
        *LINE_KEY, "original_line_id", "partner_id", "bill_number", "amount"
    )


def unusual_invoice_amounts(
    books: Books, min_invoices: int = 10, deviations: int = 10
) -> DataFrame:
    """Return invoice lines whose amount is a high outlier for their customer.

    A line is an outlier if it exceeds the customer's median by more than ``deviations`` median
    absolute deviations (MAD) and by more than the median itself. Both medians are exact.
    """
    invoices = pin(
        get_invoice_lines(books)
        .filter("partner_id IS NOT NULL")
        .select(*LINE_KEY, "partner_id", col("debit").alias("amount"))
    )
    medians = compute_lower_medians(
        invoices, PARTNER_KEY, col("amount"), "median_amount", min_invoices
    )
    with_median = pin(join_skewed(invoices, medians, PARTNER_KEY))
    excess = (col("amount") - col("median_amount")).cast(MONEY)
    median_deviations = compute_lower_medians(
        with_median, PARTNER_KEY, F.abs(excess), "median_deviation"
    )
    return (
        join_skewed(
            with_median.filter(excess > col("median_amount")),
            median_deviations,
            PARTNER_KEY,
        )
        .filter(excess > col("median_deviation") * deviations)
        .select(*LINE_KEY, "partner_id", "amount", "median_amount", "median_deviation")
    )
