"""Streaming per-partner balances that support updates and retractions of individual lines.

A streaming sum cannot retract its input. A stateful step upstream therefore tracks each line's
last contribution and, when it changes, emits a retraction of the old value along with the new one.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    struct,
    substr,
    to_json,
    unix_date,
)

from duebook.changes.merge import get_latest_changes
from duebook.changes.summary import sum_buckets_by_partner, join_company_names
from duebook.functions.money import MONEY, TOTAL, is_material, coalesce_zero, total
from duebook.operators.frames import union_by_name
from duebook.plans import items
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import RECEIVABLE_BASIC, to_outstanding_amount
from duebook.reports.aging import SUMMARY_COLUMNS
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books
from duebook.sources.tables import StoredTable, get_schema_ddl
from duebook.streaming.revisions import track_revisions
from duebook.streaming.runner import (
    StreamingResult,
    stage_batch_facts,
    upsert_streaming_aggregate,
)

# Change IDs are offset to be positive and zero-padded to this width, so they sort correctly as strings.
_RANK_DIGITS = 20


def receivable_summary(
    books: Books, folder: str, width: int, as_of: date, every: str | None = None
) -> StreamingResult:
    """Maintain the receivable summary of all lines streamed so far.

    Open items are final on arrival. A payment item is updated whenever an invoice reconciled with
    it arrives. Until the payment's own line arrives, it has no partner and is excluded from totals.
    """
    rules = [RECEIVABLE_BASIC]
    owner_label = to_json(struct("partner_id", unix_date("date").alias("day"))).alias(
        "label"
    )

    def build_facts(batch_books: Books) -> DataFrame:
        payment_legs = items.payment_legs(batch_books, rules, owner_label).select(
            *LINE_KEY,
            coalesce("label", lit("")).alias("label"),
            (coalesce_zero("applied") - coalesce_zero("gross")).alias("amount"),
        )
        # A receipt's gross leg already carries its owner label, so only other credited lines need a lookup.
        credited_line_keys = books.reconciliations.selectExpr(
            "ledger", "credit_line_id AS line_id"
        )
        line_owners = credited_line_keys.join(
            items.get_non_payment_lines(batch_books, rules), LINE_KEY
        ).select(*LINE_KEY, owner_label)
        payment_totals = (
            union_by_name([payment_legs.filter("line_id IS NOT NULL"), line_owners])
            .groupBy(*LINE_KEY)
            .agg(F.max("label").alias("label"), total("amount").alias("amount"))
        )
        open_item_totals = (
            items.open_items(batch_books, rules)
            .groupBy("ledger", owner_label)
            .agg(total("balance").alias("amount"), count("*").alias("items"))
        )
        return union_by_name([payment_totals, open_item_totals])

    upstream_query, facts = stage_batch_facts(
        books, "move_lines", build_facts, folder, every
    )
    open_item_facts = facts.filter("line_id IS NULL").dropDuplicates(
        ["ledger", "label", "batch"]
    )
    payment_revisions = (
        track_revisions(
            facts.filter("line_id IS NOT NULL").dropDuplicates([*LINE_KEY, "batch"])
        )
        .filter(is_material("amount"))
        .withColumns({"amount": _signed_amount("amount"), "items": col("sign")})
    )
    balance_deltas = (
        union_by_name([open_item_facts, payment_revisions])
        .withColumn("owner", from_json("label", "partner_id bigint, day int"))
        .selectExpr("*", "owner.partner_id", "date_from_unix_date(owner.day) AS date")
        .withColumnRenamed("amount", "balance")
    )
    result = upsert_streaming_aggregate(
        upstream_query,
        sum_buckets_by_partner(balance_deltas, width, as_of),
        PARTNER_KEY,
        folder,
        every,
        shown_if="items > 0",
        finish=lambda updates: join_company_names(updates, books),
    )
    return replace(
        result, read=lambda: result.read().select("ledger", *SUMMARY_COLUMNS)
    )


def open_balances(
    books: Books, folder: str, every: str | None = None
) -> StreamingResult:
    """Maintain each partner's open line count and residual from the stored lines and the change feed.

    A line's label is the rank of its latest change, followed by its contribution as JSON if it is open.
    """
    group_keys = ["ledger", "side", "partner_id"]

    def get_contributions(lines: DataFrame) -> DataFrame:
        contribution = struct(
            "side",
            "partner_id",
            to_outstanding_amount(col("amount_residual")).alias("residual"),
        )
        return (
            get_posted_lines(books.replacing(move_lines=lines))
            .filter(is_material("amount_residual"))
            .select(*LINE_KEY, to_json(contribution).alias("share"))
        )

    def encode_labels(df: DataFrame, rank_expr: str) -> DataFrame:
        label_expr = f"lpad(string({rank_expr}), {_RANK_DIGITS}, '0') || ifnull(share, '{{}}') AS label"
        return df.selectExpr(
            *LINE_KEY, label_expr, f"CAST(0 AS {TOTAL.simpleString()}) AS amount"
        )

    def build_facts(batch_books: Books) -> DataFrame:
        latest_changes = get_latest_changes(batch_books.table("line_changes"))
        changed_lines = latest_changes.withColumnRenamed("id", "line_id")
        return encode_labels(
            changed_lines.join(
                get_contributions(latest_changes.filter("NOT deleted")),
                LINE_KEY,
                "left",
            ),
            f"change_id + {2**63 + 1}BD",
        )

    upstream_query, changes = stage_batch_facts(
        books, "line_changes", build_facts, folder, every
    )
    snapshot_table = StoredTable(
        books.spark, f"{folder}/opening", get_schema_ddl(changes)
    )
    if not snapshot_table.exists():
        snapshot_table.replace(
            encode_labels(get_contributions(books.table("move_lines")), "0")
        )
    snapshot_stream = books.spark.readStream.schema(snapshot_table.schema).parquet(
        snapshot_table.current_folder()
    )
    contribution_schema = (
        f"side string, partner_id bigint, residual {MONEY.simpleString()}"
    )
    totals = (
        track_revisions(union_by_name([snapshot_stream, changes]).drop("batch"))
        .withColumn(
            "share",
            from_json(substr("label", lit(_RANK_DIGITS + 1)), contribution_schema),
        )
        .select("ledger", "share.*", "sign")
        .filter("side IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.sum("sign").alias("open_lines"),
            total(_signed_amount("residual")).alias("residual"),
        )
    )
    return upsert_streaming_aggregate(
        upstream_query, totals, group_keys, folder, every, shown_if="open_lines > 0"
    )


def _signed_amount(amount_col: str) -> Column:
    return expr(f"if(sign > 0, {amount_col}, -{amount_col})")
