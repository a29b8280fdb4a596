"""Match each receipt to the debt that is nearest in amount.

A debt is a candidate if it belongs to the same customer, is not dated after the receipt, and is
within a tolerance of the receipt amount. A range join would be quadratic for a large customer, so
the two range conditions are handled in turn, and candidates are counted without materializing them:

1. Dates. Each customer's receipt dates are numbered and grouped into the nested blocks of a binary
   indexed (Fenwick) tree. A debt updates, and a receipt queries, O(log n) blocks. The two share
   exactly one block if the debt is not dated after the receipt.
2. Amounts. Within a block, debts are sorted by amount together with three markers per receipt: the
   lower bound, the receipt amount, and the upper bound. Running aggregates at the markers give the
   number of debts in range and the nearest debt on either side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, struct, when

from duebook.functions.money import MONEY
from duebook.matching.open_amounts import get_open_receipts_and_debts
from duebook.operators.frames import join_skewed, pin
from duebook.operators.running import (
    WindowFrame,
    running_min,
    running_sum,
    with_running_aggregates,
)
from duebook.sources.books import PARTNER_KEY, Books

# Tie-break order for rows of equal amount, chosen so that both bounds are inclusive.
_LOWEST, _DEBT, _OWN, _HIGHEST = range(4)


def match_nearest_amount(books: Books, tolerance: Decimal) -> DataFrame:
    """Return each receipt's nearest debt and number of ``candidates``. Ties go to the oldest."""
    lines = pin(
        get_open_receipts_and_debts(books)
        .filter("partner_id IS NOT NULL AND date IS NOT NULL")
        .select(*PARTNER_KEY, "line_id", "date", "is_receipt", "open_amount")
    )
    marker = col("mark")
    amount = col("open_amount")
    markers = when(col("is_receipt"), lit([_LOWEST, _OWN, _HIGHEST])).otherwise(
        lit([_DEBT])
    )
    factor = 1 + when(marker == _LOWEST, -tolerance).when(
        marker == _HIGHEST, tolerance
    ).otherwise(0)
    with_markers = _explode_date_blocks(lines).withColumn("mark", explode(markers))

    def build_debt_struct(sort_key: Column) -> Column:
        return when(
            marker == _DEBT,
            struct(sort_key.alias("rank"), "date", "line_id", "open_amount"),
        )

    with_nearest_debts = with_running_aggregates(
        with_markers.withColumn("at", amount * factor),
        [*PARTNER_KEY, "block"],
        ["at", "mark", "line_id"],
        debts=running_sum((marker == _DEBT).cast("int")),
        below=running_min(build_debt_struct(-amount), WindowFrame.BEFORE),
        above=running_min(build_debt_struct(amount), WindowFrame.AFTER),
    )

    def build_candidate(side: str) -> Column:
        difference = (
            (col(f"{side}.open_amount") - amount).cast(MONEY).alias("difference")
        )
        candidate = struct(
            F.abs(difference).alias("gap"),
            f"{side}.date",
            f"{side}.line_id",
            difference,
        )
        return when((marker == _OWN) & col(side).isNotNull(), candidate)

    signed_count = when(marker == _HIGHEST, col("debts")).when(
        marker == _LOWEST, -col("debts")
    )
    return (
        with_nearest_debts.filter("is_receipt")
        .groupBy("ledger", col("line_id").alias("receipt_line_id"), "partner_id")
        .agg(
            F.min(least(build_candidate("below"), build_candidate("above"))).alias(
                "best"
            ),
            F.sum(signed_count).alias("candidates"),
        )
        .filter("candidates > 0")
        .withColumn("debt_line_id", col("best.line_id"))
        .select(
            "ledger",
            "receipt_line_id",
            "partner_id",
            "debt_line_id",
            "best.difference",
            "candidates",
        )
    )


def _explode_date_blocks(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per Fenwick tree ``block`` that it updates or queries.

    Debts dated after the customer's last receipt are dropped. ``slot`` counts the customer's
    receipt dates up to the line's date: inclusive for a receipt, exclusive for a debt. A debt is
    eligible if its slot is lower than the receipt's, that is, if the receipt has a 1 in the most
    significant bit where the slots differ. That bit and the higher bits identify the block.
    """
    customer_window = Window.partitionBy(*PARTNER_KEY)
    customer_dates = (
        lines.groupBy(*PARTNER_KEY, "date")
        .agg(F.max(col("is_receipt").cast("int")).alias("has_receipt"))
        .withColumn(
            "so_far", F.sum("has_receipt").over(customer_window.orderBy("date"))
        )
        .withColumn("receipt_days", F.sum("has_receipt").over(customer_window))
        .filter("so_far - has_receipt < receipt_days")
    )
    return (
        join_skewed(lines, customer_dates, [*PARTNER_KEY, "date"])
        .withColumn("slot", expr("if(is_receipt, so_far, so_far - has_receipt)"))
        .withColumn("bit", expr("explode(sequence(0, length(bin(receipt_days)) - 1))"))
        .withColumn("block", expr("shiftleft(shiftright(slot, bit) | 1, bit)"))
        .filter("(bit_get(slot, bit) = 1) = is_receipt AND block <= receipt_days")
        .select(*lines.columns, "block")
    )
