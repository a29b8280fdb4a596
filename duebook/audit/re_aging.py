"""Re-aging detection: due date changes that reduce the reported age of open, overdue debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from duebook.functions.buckets import age_in_days, bucket_index
from duebook.functions.dates import utc_day
from duebook.functions.money import TOLERANCE
from duebook.operators.frames import union_by_name
from duebook.operators.running import (
    WindowFrame,
    nearest,
    row_number,
    with_running_aggregates,
)
from duebook.plans.lines import get_posted_moves, get_lines_on_sides, with_side
from duebook.plans.rules import RECEIVABLE
from duebook.sources.books import LINE_KEY, MOVE_KEY, Books

_TRACKED_COLUMNS = ("move_id", "account_id", "date_maturity", "amount_residual")


def detect_re_aging(books: Books, width: int) -> DataFrame:
    """Return changes that postponed or removed the due date of an overdue, open, posted receivable.

    Deletes are ignored, so deleting and reinserting a line does not evade detection. A redelivered
    change is compared with its first delivery, so it is not reported twice. ``times`` is the
    running count of re-aging events per line.
    """
    changes = books.table("line_changes").filter("op != 'delete'")
    original_lines = (
        get_lines_on_sides(books, RECEIVABLE)
        .filter(col("amount_residual") > TOLERANCE)
        .join(changes.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi")
        .select(*LINE_KEY, *_TRACKED_COLUMNS)
    )
    change_day = utc_day("changed_at").alias("day")
    versions = union_by_name(
        [
            original_lines,
            changes.select(
                *LINE_KEY, *_TRACKED_COLUMNS, "change_id", "partner_id", change_day
            ),
        ]
    )
    postponed = (
        with_running_aggregates(
            versions,
            LINE_KEY,
            ["change_id"],
            old=nearest(struct(*_TRACKED_COLUMNS), WindowFrame.BEFORE),
        )
        .filter(f"old.amount_residual > {TOLERANCE} AND amount_residual > {TOLERANCE}")
        .selectExpr(
            *(
                "change_id",
                *LINE_KEY,
                "partner_id",
                "day",
                "old.move_id",
                "old.account_id",
            ),
            "amount_residual AS amount",
            "old.date_maturity AS old_due",
            "date_maturity AS new_due",
        )
        .filter("old_due < day AND (new_due IS NULL OR new_due > old_due)")
    )
    re_aged = with_side(postponed, books, [RECEIVABLE]).join(
        get_posted_moves(books), MOVE_KEY, "left_semi"
    )
    bucket_columns = (
        bucket_index(age_in_days(f"{prefix}_due", col("day")), width).alias(
            f"{prefix}_bucket"
        )
        for prefix in ("old", "new")
    )
    return with_running_aggregates(
        re_aged, LINE_KEY, ["change_id"], times=row_number()
    ).select(
        "change_id",
        *LINE_KEY,
        "partner_id",
        "amount",
        "old_due",
        "new_due",
        *bucket_columns,
        "times",
    )
