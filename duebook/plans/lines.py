"""Helpers that join journal lines to their account, move and depot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from duebook.operators.bitmaps import bitmap_might_contain
from duebook.operators.frames import broadcast_if_small, estimate_size_bytes
from duebook.plans.rules import SIDES
from duebook.sources.books import ACCOUNT_KEY, MOVE_KEY, Books


def with_side(
    lines: DataFrame, books: Books, sides: Sequence[str] = SIDES, how: str = "inner"
) -> DataFrame:
    """Add the ``side`` of each line's account. An inner join keeps only lines on these sides."""
    accounts = books.accounts.selectExpr(*ACCOUNT_KEY, "internal_type AS side")
    return lines.join(
        broadcast_if_small(accounts.filter(col("side").isin(*sides))), ACCOUNT_KEY, how
    )


def get_lines_on_sides(books: Books, *sides: str) -> DataFrame:
    """Return lines on the given sides (default: receivable and payable), with a ``side`` column."""
    return with_side(books.lines, books, sides or SIDES)


def get_side_or_referenced_lines(
    books: Books, referenced_ids: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Return the ``move_lines`` that are on the given sides or listed in ``referenced_ids``.

    ``referenced_ids`` identifies lines by ``ledger`` and ``id``. ``is_named`` flags those lines and
    may include false positives. Duplicate accounts or referenced ids do not duplicate output rows.
    """
    accounts = books.accounts.filter(col("internal_type").isin(*sides)).select(
        *ACCOUNT_KEY
    )
    is_on_side = struct(*ACCOUNT_KEY).isin(broadcast_if_small(accounts))
    return (
        books.table("move_lines")
        .withColumn(
            "is_named",
            bitmap_might_contain(referenced_ids, estimate_size_bytes(referenced_ids)),
        )
        .filter(is_on_side | col("is_named"))
    )


def get_posted_moves(books: Books, move_type: str | None = None) -> DataFrame:
    """Return posted moves, optionally filtered by ``move_type``."""
    moves = books.moves.filter("state = 'posted'")
    return moves if move_type is None else moves.filter(col("move_type") == move_type)


def get_posted_lines(
    books: Books, *sides: str, move_type: str | None = None
) -> DataFrame:
    """Return :func:`get_lines_on_sides` for posted moves only, including the move's columns.

    Accounts are joined first because that filters out most lines without a shuffle.
    """
    return get_lines_on_sides(books, *sides).join(
        get_posted_moves(books, move_type), MOVE_KEY
    )


def with_depot(df: DataFrame, books: Books) -> DataFrame:
    """Add ``depot_id``: the move's ``warehouse_id`` if the ledger has that depot, otherwise null."""
    depots = books.depots.select(
        "ledger", "depot_id", col("depot_id").alias("warehouse_id")
    )
    return df.join(broadcast_if_small(depots), ["ledger", "warehouse_id"], "left")


def join_reconciled_line(
    reconciliations: DataFrame,
    end: str,
    lines: DataFrame,
    *columns: str,
    how: str = "inner",
) -> DataFrame:
    """Join reconciliations to their ``debit`` or ``credit`` line, adding ``<end>_<column>``."""
    prefixed_lines = lines.select(
        "ledger", *(col(name).alias(f"{end}_{name}") for name in ("line_id", *columns))
    )
    return reconciliations.join(prefixed_lines, ["ledger", f"{end}_line_id"], how)
