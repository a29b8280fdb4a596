"""Match payments to their reconciliations across two streams, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros

from duebook.functions.money import TOLERANCE, TOTAL, coalesce_zero, total
from duebook.operators.frames import union_by_name
from duebook.plans.lines import get_posted_moves, get_lines_on_sides
from duebook.plans.rules import PAYABLE, RECEIVABLE
from duebook.sources.books import LINE_KEY, MOVE_KEY, Books
from duebook.streaming.runner import (
    StreamingResult,
    stage_stream_rows,
    upsert_streaming_aggregate,
)


def unapplied_vendor_payments(
    books: Books, folder: str, every: str | None = None
) -> StreamingResult:
    """Track the posted payable lines whose debit and reconciliations do not net to zero.

    The streams are unioned and aggregated per line, which avoids buffering them for a stream-stream
    join. ``move_id`` stays null until the line itself has arrived.
    """
    payable_lines = get_lines_on_sides(books, PAYABLE).select(
        *LINE_KEY, "move_id", "partner_id", coalesce_zero("debit").alias("gross")
    )
    applications = books.reconciliations.filter("debit_line_id IS NOT NULL").selectExpr(
        "ledger", "debit_line_id AS line_id", "amount", "true AS is_application"
    )
    net_balances = (
        union_by_name([payable_lines, applications])
        .groupBy(*LINE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("move_id", "partner_id", "gross")),
            total("amount").alias("applied"),
            count("is_application").alias("applications"),
        )
        .withColumn("balance", (col("applied") - col("gross")).cast(TOTAL))
    )
    return upsert_streaming_aggregate(
        None,
        net_balances,
        LINE_KEY,
        folder,
        every,
        f"abs(balance) > {TOLERANCE}",
        _make_posted_lines_filter(books),
    )


def unmatched_receipts(
    books: Books,
    folder: str,
    every: str | None = None,
    grace_period: timedelta = timedelta(hours=72),
    num_salts: int = 8,
) -> StreamingResult:
    """Flag each receipt that was not fully applied within ``grace_period`` of being entered.

    An alert is stored as soon as its receipt arrives and removed once on-time reconciliations
    cover it. While the streams are running, act only on alerts whose ``deadline`` has passed.

    One query joins the two streams and a second aggregates the matches. The join is salted: each
    receipt is replicated ``num_salts`` times to spread its reconciliations across tasks. Neither
    ``num_salts`` nor ``grace_period`` may change between runs that use the same ``folder``.
    """
    # Use microseconds, since a day interval would follow DST changes in the session time zone.
    deadline = timestamp_micros(
        unix_micros("created_at") + grace_period // timedelta(microseconds=1)
    )
    receipt_cols = ("move_id", "partner_id", "created_at", "credit")
    receipts = (
        get_lines_on_sides(books, RECEIVABLE)
        .filter("credit > 0 AND created_at IS NOT NULL")
        .select(*LINE_KEY, *receipt_cols)
    )
    applications = books.reconciliations.selectExpr(
        "ledger",
        "credit_line_id AS line_id",
        f"pmod(hash(debit_line_id, created_at, amount), {num_salts}) AS salt",
        "created_at AS matched_at",
        "amount",
    ).dropna()
    on_time_applications = (
        receipts.selectExpr(
            *LINE_KEY, "created_at", f"explode(sequence(0, {num_salts - 1})) AS salt"
        )
        .join(applications, [*LINE_KEY, "salt"])
        .filter(col("matched_at").between(col("created_at"), deadline))
        .select(*LINE_KEY, "amount")
    )
    upstream_query, facts = stage_stream_rows(
        union_by_name([receipts, on_time_applications]), folder, every
    )
    unapplied_amount = (col("credit") - col("applied_in_time")).cast(TOTAL)
    receipt_balances = (
        facts.groupBy(*LINE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in receipt_cols),
            total("amount").alias("applied_in_time"),
        )
        .withColumns({"unapplied": unapplied_amount, "deadline": deadline})
        .drop("credit")
    )
    return upsert_streaming_aggregate(
        upstream_query,
        receipt_balances,
        LINE_KEY,
        folder,
        every,
        f"unapplied > {TOLERANCE}",
        _make_posted_lines_filter(books),
    )


def _make_posted_lines_filter(books: Books) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters updated lines to those of posted moves.

    The static table goes on the left because a join runs in its left side's session. A stateful
    query's session has adaptive execution disabled and would send all lines of a large move to one task.
    """
    return (
        lambda updates: get_posted_moves(books)
        .select(*MOVE_KEY)
        .join(updates, MOVE_KEY)
        .drop("move_id")
    )
