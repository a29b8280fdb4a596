"""Cash flow forecasts and vendor payment proposals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    when,
)

from duebook.functions.money import MONEY, TOLERANCE, TOTAL, coalesce_zero, total
from duebook.operators.frames import fill_missing_steps
from duebook.operators.running import running_sum, with_running_aggregates
from duebook.plans.items import join_reported_partners, open_items
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import FILTERED_RULES, PAYABLE, RECEIVABLE
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books


def build_due_calendar(books: Books, as_of: date, weeks: int) -> DataFrame:
    """Sum open amounts by due week after ``as_of`` and add the cumulative net amount.

    Week 0 holds items that are already due or undated; week ``weeks + 1`` holds all later items.
    """

    def sum_balance(side: str) -> Column:
        return total(when(col("side") == side, col("balance")))

    weeks_ahead = ceil(datediff("date", lit(as_of)) / 7).cast("int")
    week = least(greatest(weeks_ahead, lit(0)), lit(weeks + 1))
    weekly_totals = (
        open_items(books, FILTERED_RULES)
        .groupBy("ledger", week.alias("week"))
        .agg(
            sum_balance(RECEIVABLE).alias("due_in"),
            sum_balance(PAYABLE).alias("due_out"),
        )
    )
    window = Window.partitionBy("ledger").orderBy("week")
    return (
        fill_missing_steps(weekly_totals, ["ledger"], "week", range(weeks + 2))
        .withColumns(
            {"due_in": coalesce_zero("due_in"), "due_out": coalesce_zero("due_out")}
        )
        .withColumn(
            "cumulative_net", expr("sum(due_in - due_out)").over(window).cast(TOTAL)
        )
    )


def payment_proposal(books: Books, due_by: date) -> DataFrame:
    """Compute the amount to pay on each bill due by ``due_by``, net of the vendor's advances.

    A vendor's advances sort before its bills as negative amounts, so the running sum at a bill is
    the cumulative amount not covered by advances, including that bill.
    """
    residual = col("amount_residual")
    is_due = col("date_maturity").isNull() | (col("date_maturity") <= due_by)
    bills_and_advances = (
        join_reported_partners(get_posted_lines(books, PAYABLE), books)
        .filter((residual > 0) | ((residual < -TOLERANCE) & is_due))
        .selectExpr(
            *LINE_KEY,
            "partner_id",
            "date_maturity AS due_date",
            "-amount_residual AS open_amount",
            "amount_residual < 0 AS is_bill",
        )
    )
    running_totals = with_running_aggregates(
        bills_and_advances,
        PARTNER_KEY,
        ["is_bill", "due_date", "line_id"],
        uncovered=running_sum(col("open_amount")),
    )
    to_pay = least(greatest("uncovered", lit(0)), col("open_amount")).cast(MONEY)
    return running_totals.filter("is_bill").select(
        *LINE_KEY,
        "partner_id",
        "due_date",
        "open_amount",
        (col("open_amount") - to_pay).cast(MONEY).alias("set_off"),
        to_pay.alias("to_pay"),
    )


def sum_payments_by_vendor(proposal: DataFrame) -> DataFrame:
    """Aggregate a :func:`payment_proposal` into one transfer per vendor."""
    return proposal.groupBy(*PARTNER_KEY).agg(
        count("*").alias("bills"),
        total("set_off").alias("set_off"),
        total("to_pay").alias("to_pay"),
    )
