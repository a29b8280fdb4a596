"""Line-level partner statements and monthly ledger roll-forwards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, greatest, least, lit, when

from duebook.functions.dates import (
    closed_month_range,
    month_end,
    month_number,
    month_start,
)
from duebook.functions.money import TOTAL, net_debit, coalesce_zero, share, total
from duebook.operators.frames import fill_missing_steps
from duebook.operators.running import row_number, running_sum, with_running_aggregates
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import PAYABLE, RECEIVABLE, case_by_side, to_outstanding_amount
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books


def partner_statement(books: Books) -> DataFrame:
    """Return every customer and vendor posting with its row number and running balance."""
    amount = to_outstanding_amount(net_debit()).cast(TOTAL).alias("amount")
    postings = (
        get_posted_lines(books)
        .filter("partner_id IS NOT NULL")
        .select(*LINE_KEY, "side", "partner_id", "date", "move_name", amount)
    )
    statement = with_running_aggregates(
        postings,
        [*PARTNER_KEY, "side"],
        ["date", "line_id"],
        position=row_number(),
        running_balance=running_sum(col("amount")),
    )
    balance = col("running_balance").cast(TOTAL)
    return statement.select(
        *LINE_KEY,
        "side",
        "partner_id",
        "position",
        "date",
        "move_name",
        "amount",
        balance,
    )


def days_outstanding(books: Books, as_of: date, months: int) -> DataFrame:
    """Compute the monthly roll-forward per side, with days sales or days payables outstanding."""
    period = closed_month_range(as_of, months)
    # Clamp postings outside the period into one overflow month at each end.
    month_before = period.start - 1
    month_after = period.stop
    clamped_month = least(
        greatest(month_number("date"), lit(month_before)), lit(month_after)
    )
    monthly_totals = (
        get_posted_lines(books)
        .filter("date IS NOT NULL")
        .groupBy("ledger", "side", clamped_month.alias("number"))
        .agg(
            total(case_by_side({RECEIVABLE: "debit", PAYABLE: "credit"})).alias(
                "billed"
            ),
            total(case_by_side({RECEIVABLE: "credit", PAYABLE: "debit"})).alias(
                "settled"
            ),
        )
    )
    net_change = col("billed") - col("settled")
    running_window = Window.partitionBy("ledger", "side").orderBy("number")
    days_in_month = dayofmonth(month_end(col("number")))
    outstanding_days = when(
        col("billed") > 0, share("closing", "billed") * days_in_month
    )
    return (
        fill_missing_steps(
            monthly_totals,
            ["ledger", "side"],
            "number",
            range(month_before, month_after),
        )
        .withColumns(
            {"billed": coalesce_zero("billed"), "settled": coalesce_zero("settled")}
        )
        .withColumn("closing", F.sum(net_change).over(running_window).cast(TOTAL))
        .filter(col("number") > month_before)
        .select(
            "ledger",
            "side",
            month_start(col("number")).alias("month"),
            (col("closing") - net_change).cast(TOTAL).alias("opening"),
            "billed",
            "settled",
            "closing",
            outstanding_days.alias("days_outstanding"),
        )
    )
