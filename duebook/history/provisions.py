"""Allowance for doubtful debts and late-payment interest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from duebook.functions.dates import closed_month_range
from duebook.functions.money import TOLERANCE, share, total
from duebook.plans.balances import explode_month_ends, build_unpaid_spans
from duebook.sources.books import LINE_KEY, Books


def doubtful_debt_allowance(
    books: Books, width: int, as_of: date, months: int, loss_horizon: int = 12
) -> DataFrame:
    """Estimate each bucket's allowance as its last month-end exposure times its loss rate.

    The loss rate is the share of a bucket's balance still unpaid ``loss_horizon`` month ends later,
    pooled over those of the last ``months`` month ends for which the outcome is known.
    """
    period = closed_month_range(as_of, months)
    horizon_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy("month")
        .rangeBetween(loss_horizon, loss_horizon)
    )
    is_current = col("month") == period[-1]
    has_known_outcome = col("month") <= period[-1] - loss_horizon
    return (
        explode_month_ends(
            build_unpaid_spans(books).filter("balance > 0"), period, width
        )
        .withColumn("lost", F.max("balance").over(horizon_window))
        .filter(col("balance") > TOLERANCE)
        .groupBy("ledger", "bucket")
        .agg(
            total(when(is_current, col("balance"))).alias("exposure"),
            share(
                total(when(has_known_outcome, col("lost"))),
                total(when(has_known_outcome, col("balance"))),
            ).alias("loss_rate"),
        )
        .filter("exposure > 0")
        .withColumn("allowance", col("exposure").cast("double") * col("loss_rate"))
    )


def late_interest(books: Books, as_of: date, yearly_rate: float) -> DataFrame:
    """Accrue simple interest on each invoice line's daily overdue balance through ``as_of``.

    Days are counted per constant-balance span, which avoids generating one row per day.
    """
    accrual_start = greatest(col("since"), greatest("date", "date_maturity") + 1)
    accrual_end = least(col("until") - 1, lit(as_of))
    return (
        build_unpaid_spans(books)
        .filter(col("date_maturity").isNotNull() & (col("balance") > TOLERANCE))
        .withColumn("days", datediff(accrual_end, accrual_start) + 1)
        .filter("days > 0")
        .groupBy(*LINE_KEY, "partner_id")
        .agg(
            F.sum("days").cast("int").alias("overdue_days"),
            total(col("balance") * col("days")).alias("amount_days"),
        )
        .withColumn("interest", col("amount_days").cast("double") * yearly_rate / 365)
    )
