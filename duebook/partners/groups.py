"""Aging per corporate group, and per firm across ledgers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, size, when

from duebook.functions.buckets import (
    AMOUNT_COLUMNS,
    age_in_days,
    aged,
    amount_totals,
    bucket_totals,
)
from duebook.functions.money import MONEY, total
from duebook.operators.graphs import find_hierarchy_roots
from duebook.partners.duplicates import resolve_identities
from duebook.plans.items import build_aging_items
from duebook.plans.rules import RECEIVABLE_BASIC
from duebook.reports.consolidation import with_company_currency, with_exchange_rate
from duebook.sources.books import PARTNER_KEY, Books


def find_ultimate_parents(books: Books) -> DataFrame:
    """Return each partner's ``root_id``: the root of its hierarchy, or the lowest id in a cycle."""
    edges = books.partners.selectExpr(
        "ledger", "partner_id AS node", "parent_id AS parent"
    )
    return find_hierarchy_roots(edges, ["ledger"]).withColumnsRenamed(
        {"node": "partner_id", "root": "root_id"}
    )


def compute_group_aging(books: Books, bucket_width: int, as_of: date) -> DataFrame:
    """Compute receivable aging per ultimate parent, including its subsidiaries and contacts."""
    root_names = books.partners.selectExpr(
        "ledger", "partner_id AS root_id", "name AS root_name"
    )
    return (
        aged(build_aging_items(books, [RECEIVABLE_BASIC]), as_of, bucket_width)
        .groupBy(*PARTNER_KEY)
        .agg(*bucket_totals())
        .join(find_ultimate_parents(books), PARTNER_KEY)
        .groupBy("ledger", "root_id")
        .agg(count("*").alias("members"), *amount_totals())
        .join(root_names, ["ledger", "root_id"])
        .select("ledger", "root_id", "root_name", "members", *AMOUNT_COLUMNS)
    )


def compute_firm_exposure(books: Books, rates: DataFrame, as_of: date) -> DataFrame:
    """Compute each firm's outstanding balance across its records and ledgers, in the group currency.

    Items without an exchange rate on ``as_of`` are counted but excluded from the totals.
    """
    items = with_company_currency(build_aging_items(books, [RECEIVABLE_BASIC]), books)
    converted_balance = F.round(col("balance") * col("closing_rate"), MONEY.scale)
    return (
        with_exchange_rate(items, rates, lit(as_of), "closing_rate")
        .groupBy(*PARTNER_KEY)
        .agg(
            count_if(converted_balance.isNull()).alias("unrated_items"),
            total(when(age_in_days("date", as_of) > 0, converted_balance)).alias(
                "overdue"
            ),
            total(converted_balance).alias("balance"),
        )
        .join(resolve_identities(books), PARTNER_KEY)
        .groupBy("identity_ledger", "identity_partner_id")
        .agg(
            count("*").alias("records"),
            size(collect_set("ledger")).alias("ledger_count"),
            F.sum("unrated_items").alias("unrated_items"),
            total("overdue").alias("overdue"),
            total("balance").alias("balance"),
        )
    )
