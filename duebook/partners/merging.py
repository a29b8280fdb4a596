"""Merge a firm's duplicate records within each ledger, so its aging appears on a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, nullif

from duebook.functions.money import TOTAL, coalesce_zero, total
from duebook.operators.frames import (
    broadcast_if_small,
    join_skewed,
    pin_as_table,
    union_by_name,
)
from duebook.partners.duplicates import resolve_identities
from duebook.sources.books import PARTNER_KEY, Books

MERGES_TABLE = "merges"

_LEDGER_FIRM_KEY = ["ledger", "identity_ledger", "identity_partner_id"]


def merges(books: Books) -> DataFrame:
    """Map each duplicate company record to its ``survivor_id``, the firm's lowest id in the ledger."""
    matched_records = pin_as_table(resolve_identities(books).filter("members > 1"))
    survivor_ids = matched_records.groupBy(*_LEDGER_FIRM_KEY).agg(
        F.min("partner_id").alias("survivor_id")
    )
    duplicates = join_skewed(matched_records, survivor_ids, _LEDGER_FIRM_KEY).filter(
        "partner_id != survivor_id"
    )
    return duplicates.select(*PARTNER_KEY, "survivor_id")


def build_merged_tables(books: Books) -> dict[str, DataFrame]:
    """Return partners, tags and lines with :func:`merges` applied, plus the mapping as ``MERGES_TABLE``.

    Survivors keep their own values, except that a self-referencing parent is set to null. If the
    mapping is small enough to broadcast, the lines are rewritten without a shuffle.
    """
    merge_mapping = pin_as_table(merges(books))
    lookup = broadcast_if_small(merge_mapping)

    def remap_to_survivors(df: DataFrame, id_col: str) -> DataFrame:
        id_mapping = lookup.withColumnRenamed("partner_id", id_col)
        joined = join_skewed(df, id_mapping, ["ledger", id_col], "left")
        return joined.withColumn(id_col, coalesce("survivor_id", id_col)).drop(
            "survivor_id"
        )

    duplicate_ids = lookup.selectExpr("ledger", "partner_id AS id")
    surviving_partners = join_skewed(
        books.table("partners"), duplicate_ids, ["ledger", "id"], "left_anti"
    )
    parent_id = nullif("parent_id", "id")
    return {
        "partners": remap_to_survivors(surviving_partners, "parent_id").withColumn(
            "parent_id", parent_id
        ),
        "partner_tags": remap_to_survivors(
            books.table("partner_tags"), "partner_id"
        ).distinct(),
        "move_lines": remap_to_survivors(books.table("move_lines"), "partner_id"),
        MERGES_TABLE: merge_mapping,
    }


def survivors(merged_books: Books, merge_mapping: DataFrame) -> DataFrame:
    """Return each partner in the merged books with its record, tag and line counts and total residual."""
    related_rows = union_by_name(
        [
            merge_mapping.selectExpr(
                "ledger", "survivor_id AS partner_id", "true AS is_member"
            ),
            merged_books.partner_tags,
            merged_books.lines.select(*PARTNER_KEY, "line_id", "amount_residual"),
        ]
    )
    partner_stats = related_rows.groupBy(*PARTNER_KEY).agg(
        *(count(name).alias(name) for name in ("is_member", "category_id", "line_id")),
        total("amount_residual").alias("residual"),
    )
    return merged_books.partners.join(partner_stats, PARTNER_KEY, "left").select(
        *PARTNER_KEY,
        "name",
        "parent_id",
        (coalesce_zero("is_member") + 1).alias("members"),
        coalesce_zero("category_id").alias("tag_count"),
        coalesce_zero("line_id").alias("line_count"),
        coalesce_zero("residual").cast(TOTAL).alias("residual"),
    )
