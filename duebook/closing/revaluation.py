"""Revaluation of open foreign-currency items at the closing rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from duebook.closing.entries import build_balanced_entries
from duebook.functions.money import is_material, total
from duebook.plans.lines import get_posted_lines
from duebook.reports.consolidation import with_company_currency, with_exchange_rate
from duebook.sources.books import ACCOUNT_KEY, LINE_KEY, Books


def revalue_open_lines(books: Books, rates: DataFrame, as_of: date) -> DataFrame:
    """Return each open foreign-currency line's ``booked`` residual and ``revalued`` amount.

    The books store only home-currency amounts, so the transaction-currency ``deal_amount`` is
    derived from the rates on the line's date. It and ``revalued`` are null if a rate is missing.
    """

    def with_rates(df: DataFrame, prefix: str) -> DataFrame:
        with_historical_rate = with_exchange_rate(
            df, rates, col("date"), f"{prefix}_then"
        )
        return with_exchange_rate(
            with_historical_rate, rates, lit(as_of), f"{prefix}_now"
        )

    open_lines = (
        get_posted_lines(books)
        .filter((col("date") <= as_of) & is_material("amount_residual"))
        .filter("amount_residual != 0")
        .selectExpr(
            *LINE_KEY,
            "side",
            "account_id",
            "date",
            "currency_id AS deal",
            "amount_residual AS booked",
        )
    )
    foreign_lines = with_company_currency(open_lines, books).filter(
        "deal != currency_id"
    )
    lines = with_rates(
        with_rates(foreign_lines, "home").withColumn("currency_id", col("deal")), "deal"
    )
    historical_rate, closing_rate = (
        expr(f"double(deal_{suffix}) / double(home_{suffix})")
        for suffix in ("then", "now")
    )
    transaction_amount = when(closing_rate.isNotNull(), col("booked") / historical_rate)
    return lines.select(
        *(*LINE_KEY, "side", "account_id", "currency_id", "booked"),
        transaction_amount.alias("deal_amount"),
        (transaction_amount * closing_rate).alias("revalued"),
    )


def build_revaluation_entries(revalued: DataFrame) -> DataFrame:
    """Build unrealised gain or loss entries per account and currency from lines that have rates."""
    # Sum as decimals so that the result does not depend on row order.
    difference = expr("CAST(revalued - booked AS decimal(28,8))")
    amounts = (
        revalued.filter("revalued IS NOT NULL")
        .groupBy(*ACCOUNT_KEY, "side", "currency_id")
        .agg(total(difference).alias("amount"))
    )
    gain_loss_role = when(col("amount") < 0, "unrealised_loss").otherwise(
        "unrealised_gain"
    )
    return build_balanced_entries(amounts, debited=col("side"), credited=gain_loss_role)
