"""Ledger data profiling, for choosing bucket widths and limits and for detecting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from duebook.functions.buckets import age_in_days
from duebook.functions.dates import month_number, month_start
from duebook.operators.frames import broadcast_if_small, join_skewed, pin_as_table
from duebook.plans.items import open_items
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import FILTERED_RULES
from duebook.sources.books import PARTNER_KEY, Books

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_age_quantiles(
    books: Books, as_of: date, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate age and amount percentiles, independently, for open items with a non-null date.

    The sketch operates on doubles, so each amount estimate is mapped back to an exact decimal
    balance that produced it.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    group_cols = ["ledger", "side"]
    dated_items = open_items(books, FILTERED_RULES).filter("date IS NOT NULL")
    items = pin_as_table(dated_items.select(*group_cols, "date", "balance"))
    balance_as_double = col("balance").cast("double")
    estimates = items.groupBy(*group_cols).agg(
        percentile_approx(balance_as_double, fractions, _PERCENTILE_ACCURACY).alias(
            "estimates"
        )
    )
    exact_amounts = (
        F.min(when(balance_as_double == col("estimates")[i], col("balance")))
        for i in range(len(percentiles))
    )
    age = age_in_days("date", as_of)
    quantiles = (
        join_skewed(items, broadcast_if_small(pin_as_table(estimates)), group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_count"),
            percentile_approx(age, fractions, _PERCENTILE_ACCURACY).alias("days"),
            array(*exact_amounts).alias("amount"),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    return quantiles.select(
        "ledger",
        "side",
        "line_count",
        inline(arrays_zip("percentile", "days", "amount")),
    ).select("ledger", "side", "percentile", "line_count", "days", "amount")


def estimate_active_partners(books: Books) -> DataFrame:
    """Estimate distinct partners with postings per month and over the trailing 12 months.

    The trailing count merges the monthly HyperLogLog sketches, so each line is read only once.
    """
    monthly_sketches = (
        get_posted_lines(books)
        .filter("date IS NOT NULL AND partner_id IS NOT NULL")
        .groupBy("ledger", "side", month_number("date").alias("number"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("partner_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    trailing_year_window = (
        Window.partitionBy("ledger", "side").orderBy("number").rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "ledger",
        "side",
        month_start(col("number")).alias("month"),
        "line_count",
        hll_sketch_estimate("sketch").alias("month_partners"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_year_window)).alias(
            "year_partners"
        ),
    )


def find_heavy_hitter_partners(books: Books, min_share: float = 0.004) -> DataFrame:
    """Return partners that account for at least ``min_share`` of lines with a non-null partner.

    The counts are exact. They are partially aggregated before the shuffle, and the grand total
    reuses the shuffle output.
    """
    partner_lines = books.lines.filter("partner_id IS NOT NULL")
    counts = partner_lines.groupBy(*PARTNER_KEY).agg(
        count("*").alias("estimated_lines")
    )
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("estimated_lines")).scalar()
    )
    return counts_with_total.filter(
        col("estimated_lines") >= col("total_lines") * min_share
    )
