"""Consolidated aging across all ledgers, converted to the group currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from duebook.functions.buckets import aged
from duebook.functions.dates import month_number
from duebook.functions.money import MONEY, total
from duebook.operators.frames import broadcast_if_small
from duebook.plans.items import build_aging_items, join_reported_partners
from duebook.plans.rules import BASIC_RULES
from duebook.sources.books import ACCOUNT_KEY, Books

UNDATED_BUCKET = -1


def group_currency_aging(
    books: Books, rates: DataFrame, width: int, as_of: date
) -> DataFrame:
    """Aggregate balances by side and bucket, at both the closing rate and the posting-date rate.

    Items missing either rate are counted in ``unrated_items`` and excluded from both sums, so the
    two totals stay comparable.
    """
    items = with_company_currency(
        join_reported_partners(build_aging_items(books, BASIC_RULES), books), books
    )
    items = with_exchange_rate(items, rates, lit(as_of), "closing_rate")
    items = with_exchange_rate(items, rates, col("posting_date"), "posting_rate")
    has_both_rates = col("closing_rate").isNotNull() & col("posting_rate").isNotNull()

    def sum_converted_balance(rate_col: str) -> Column:
        return total(
            when(has_both_rates, F.round(col("balance") * col(rate_col), MONEY.scale))
        )

    bucket = coalesce("bucket", lit(UNDATED_BUCKET)).alias("bucket")
    by_bucket = aged(items, as_of, width).groupBy("side", bucket)
    return by_bucket.agg(
        count("*").alias("items"),
        count_if(~has_both_rates).alias("unrated_items"),
        sum_converted_balance("closing_rate").alias("at_closing_rate"),
        sum_converted_balance("posting_rate").alias("at_posting_rate"),
    )


def with_company_currency(items: DataFrame, books: Books) -> DataFrame:
    """Add each item's booking currency (``currency_id``), taken from its account's company."""
    accounts = books.accounts.select(*ACCOUNT_KEY, "company_id")
    with_company = items.join(broadcast_if_small(accounts), ACCOUNT_KEY, "left")
    return with_company.join(
        broadcast_if_small(books.companies), ["ledger", "company_id"], "left"
    )


def with_exchange_rate(
    df: DataFrame, rates: DataFrame, as_of: Column, rate_col: str
) -> DataFrame:
    """As-of join the latest positive rate for each row's ``currency_id`` on or before ``as_of``.

    If a date has multiple rates, the highest is used. Validity periods are binned by month, so the
    range join compares each row with only one month of rates and ``df`` does not need sorting.
    """
    daily_rates = (
        rates.filter("rate > 0")
        .groupBy("currency_id", "rate_date")
        .agg(F.max("rate").alias(rate_col))
    )
    currency_window = Window.partitionBy("currency_id")
    next_date = lead("rate_date").over(currency_window.orderBy("rate_date"))
    months = sequence(month_number("rate_date"), month_number("valid_to"))
    rate_periods = daily_rates.withColumn(
        "valid_to", coalesce(next_date - 1, "rate_date")
    ).select(
        col("currency_id").alias("rate_currency_id"),
        explode(months).alias("rate_month"),
        "rate_date",
        "valid_to",
        rate_col,
    )
    last_rate_dates = daily_rates.groupBy("currency_id").agg(
        F.max("rate_date").alias("last_rate_date")
    )

    # The latest rate never expires, so cap the lookup date at the last rate date.
    lookup_date = when(as_of > col("last_rate_date"), col("last_rate_date")).otherwise(
        as_of
    )
    join_conditions = [
        col("currency_id") == col("rate_currency_id"),
        month_number(lookup_date) == col("rate_month"),
        lookup_date.between(col("rate_date"), col("valid_to")),
    ]
    return (
        df.join(broadcast_if_small(last_rate_dates), "currency_id", "left")
        .join(broadcast_if_small(rate_periods), join_conditions, "left")
        .select(*df.columns, rate_col)
    )
