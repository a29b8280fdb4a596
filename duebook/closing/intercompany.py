"""Intercompany matching and elimination between the ledgers of a group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    least,
    lit,
    nullif,
    sort_array,
    when,
)

from duebook.closing.entries import build_balanced_entries
from duebook.functions.money import TOTAL, is_material, total
from duebook.functions.text import normalize_code
from duebook.plans.rules import PAYABLE, RECEIVABLE, SIDES, case_by_side
from duebook.reports.consolidation import with_exchange_rate

_TRADE_KEY = ["seller", "buyer", "number", "currency_id"]


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the intercompany lines that fail validation, each with its ``reason``."""
    return lines.withColumn("reason", _invalid_reason()).filter("reason IS NOT NULL")


def match_trades(lines: DataFrame, rates: DataFrame, as_of: date) -> DataFrame:
    """Return both sides' totals, match status and eliminations per document open on ``as_of``.

    Both sides are summed in one aggregation instead of being joined, so a skewed key, such as a
    standing agreement with a large share of all lines, is partially aggregated before the shuffle.
    """
    is_booked = col("date") <= as_of
    trade_totals = (
        lines.filter(_invalid_reason().isNull())
        .withColumns(
            {
                "seller": case_by_side({RECEIVABLE: "ledger", PAYABLE: "other_ledger"}),
                "buyer": case_by_side({RECEIVABLE: "other_ledger", PAYABLE: "ledger"}),
                "number": nullif(normalize_code("document"), lit("")),
            }
        )
        .groupBy(*_TRADE_KEY)
        .agg(
            *(
                total(when(is_booked, case_by_side({side: "amount"}))).alias(side)
                for side in SIDES
            ),
            total(case_by_side({RECEIVABLE: "amount", PAYABLE: "-amount"})).alias(
                "final_gap"
            ),
            least(*(count_if(col("side") == side) for side in SIDES)).alias(
                "fewer_lines"
            ),
        )
        .filter(is_material(RECEIVABLE) | is_material(PAYABLE))
    )
    is_unidentified = col("number").isNull() | col("currency_id").isNull()
    status = (
        when(is_unidentified, "unidentified")
        .when(~is_material(col(RECEIVABLE) - col(PAYABLE)), "matched")
        .when(col("fewer_lines") == 0, "one_sided")
        .when(~is_material("final_gap"), "in_transit")
        .otherwise("different")
    )
    # The median of both totals and 0 is the total closer to zero, or 0 if their signs differ.
    matched_amount = sort_array(array(RECEIVABLE, PAYABLE, lit(0)))[1]
    eliminated = when(is_unidentified, 0).otherwise(matched_amount)
    # With a higher precision, Spark would round the product before the explicit rounding here.
    converted = F.round(eliminated.cast("decimal(25,4)") * col("rate"), TOTAL.scale)
    return with_exchange_rate(trade_totals, rates, lit(as_of), "rate").select(
        *_TRADE_KEY,
        status.alias("status"),
        *SIDES,
        eliminated.alias("eliminated"),
        converted.cast(TOTAL).alias("group_eliminated"),
    )


def build_elimination_entries(trades: DataFrame) -> DataFrame:
    """Build one entry per seller, buyer and currency that eliminates their matched balance."""
    amounts = trades.groupBy("seller", "buyer", "currency_id").agg(
        total("eliminated").alias("amount"),
        F.sum("group_eliminated").alias("group_eliminated"),
    )
    return build_balanced_entries(
        amounts, debited=lit(PAYABLE), credited=lit(RECEIVABLE)
    )


def _invalid_reason() -> Column:
    return (
        when(col("date").isNull(), "undated")
        .when(col("other_ledger").isNull(), "no_other_ledger")
        .when(col("other_ledger") == col("ledger"), "own_ledger")
        .when(~col("side").isin(*SIDES).eqNullSafe(True), "unknown_side")
    )
