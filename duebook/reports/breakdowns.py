"""Aging grouped by depot, tag, currency or account, replacing one filtered call per value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, when

from duebook.functions.buckets import AMOUNT_COLUMNS, aged, amount_totals, bucket_totals
from duebook.plans.filters import ALL_IDS
from duebook.plans.items import (
    build_aging_items,
    build_aging_items_by_currency,
    join_reported_partners,
)
from duebook.plans.lines import with_depot
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES
from duebook.sources.books import PARTNER_KEY, Books


def aging_by_depot(books: Books, width: int, as_of: date) -> DataFrame:
    """Return filtered-report totals per depot. Payments are counted once, under a null depot."""
    items = with_depot(build_aging_items(books, FILTERED_RULES), books).withColumn(
        "depot_id", when(col("kind") == "open", col("depot_id"))
    )
    return (
        _aggregate_by_company_partner(items, books, width, as_of, "kind", "depot_id")
        .groupBy("ledger", "side", "kind", "depot_id")
        .agg(F.sum("items").alias("items"), *amount_totals())
    )


def aging_by_tag(books: Books, width: int, as_of: date) -> DataFrame:
    """Return filtered-report totals per partner tag.

    Untagged partners are grouped under null. A partner with several tags counts towards each.
    """
    tags = books.partner_tags.dropna().distinct()
    return (
        _aggregate_by_company_partner(
            build_aging_items(books, FILTERED_RULES), books, width, as_of
        )
        .join(tags, PARTNER_KEY, "left")
        .groupBy("ledger", "side", "category_id")
        .agg(count("*").alias("partners"), *amount_totals())
    )


def aging_by_currency(books: Books, width: int, as_of: date) -> DataFrame:
    """Return the filtered summaries for each currency filter value. Amounts are not converted."""
    items = build_aging_items_by_currency(books, FILTERED_RULES).filter(
        col("currency_id") != ALL_IDS
    )
    totals = _aggregate_by_company_partner(items, books, width, as_of, "currency_id")
    return totals.select("ledger", "side", "currency_id", "partner_id", *AMOUNT_COLUMNS)


def aging_account_rollup(books: Books, width: int, as_of: date) -> DataFrame:
    """Roll up basic-report totals at three levels: account and kind, account, and side."""
    group_keys = ["ledger", "side", "account_id", "kind"]
    level = (
        when(grouping("account_id") == 1, "side")
        .when(grouping("kind") == 1, "account")
        .otherwise("kind")
    )
    return (
        _aggregate_by_company_partner(
            build_aging_items(books, BASIC_RULES),
            books,
            width,
            as_of,
            "account_id",
            "kind",
        )
        .groupingSets([group_keys, group_keys[:3], group_keys[:2]], *group_keys)
        .agg(
            level.alias("level"),
            F.sum("items").alias("items"),
            count_distinct("partner_id").alias("partners"),
            *amount_totals(),
        )
        .select("level", *group_keys, "items", "partners", *AMOUNT_COLUMNS)
    )


def _aggregate_by_company_partner(
    items: DataFrame, books: Books, width: int, as_of: date, *group_keys: str
) -> DataFrame:
    """Pre-aggregate items per company partner so high-volume partners do not skew later joins."""
    totals = (
        aged(items, as_of, width)
        .groupBy(*PARTNER_KEY, "side", *group_keys)
        .agg(count("*").alias("items"), *bucket_totals())
    )
    return join_reported_partners(totals, books)
