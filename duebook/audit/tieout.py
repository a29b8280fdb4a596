"""Tie-outs of the aging reports against the ledger and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from duebook.functions.money import TOTAL, net_debit, total
from duebook.operators.frames import union_by_name
from duebook.plans.items import build_aging_items, join_reported_partners
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES, to_outstanding_amount
from duebook.sources.books import PARTNER_KEY, Books

_PARTNER_SIDE_KEY = ["ledger", "side", "partner_id"]


def aging_tieout(books: Books) -> DataFrame:
    """Compare ledger and item balances per partner class. The reports include only one class."""
    amounts = union_by_name(
        [
            get_posted_lines(books).select(
                *_PARTNER_SIDE_KEY,
                to_outstanding_amount(net_debit()).alias("ledger_balance"),
            ),
            build_aging_items(books, BASIC_RULES).select(
                *_PARTNER_SIDE_KEY, col("balance").alias("item_balance")
            ),
        ]
    )
    balance_aggs = [
        total(name).alias(name) for name in ("ledger_balance", "item_balance")
    ]
    partner_class = (
        when(col("partner_id").isNull(), "none")
        .when(col("known").isNull(), "unknown")
        .when(col("is_company").isNull(), "unflagged")
        .when(col("is_company"), "company")
        .otherwise("individual")
    )
    return (
        amounts.groupBy(*_PARTNER_SIDE_KEY)
        .agg(*balance_aggs)
        .join(books.partners.withColumn("known", lit(True)), PARTNER_KEY, "left")
        .groupBy("ledger", "side", partner_class.alias("partner_class"))
        .agg(*balance_aggs)
        .withColumn("difference", expr("item_balance - ledger_balance").cast(TOTAL))
    )


def variant_differences(books: Books) -> DataFrame:
    """Return companies whose basic and filtered reports differ when no filters are applied."""
    items = union_by_name(
        build_aging_items(books, rules).select(
            *_PARTNER_SIDE_KEY, col("balance").alias(variant)
        )
        for variant, rules in (("basic", BASIC_RULES), ("filtered", FILTERED_RULES))
    )
    mismatches = (
        items.groupBy(*_PARTNER_SIDE_KEY)
        .agg(
            count("basic").alias("basic_items"),
            count("filtered").alias("filtered_items"),
            total("basic").alias("basic_balance"),
            total("filtered").alias("filtered_balance"),
        )
        .withColumn("difference", expr("filtered_balance - basic_balance").cast(TOTAL))
        .filter("basic_items != filtered_items OR difference != 0")
    )
    return join_reported_partners(mismatches, books).select(*mismatches.columns)
