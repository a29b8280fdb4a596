"""Archive old, fully settled entries from the live books without changing any report."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit, when

from duebook.operators.bitmaps import (
    prefilter_by_keys,
    build_id_bitmap,
    with_membership_flag,
)
from duebook.operators.frames import join_skewed, pin_as_table, union_by_name
from duebook.operators.graphs import connected_components
from duebook.plans.items import build_aging_items_staged
from duebook.plans.lines import get_side_or_referenced_lines, join_reconciled_line
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES
from duebook.session import setting
from duebook.sources.books import LINE_KEY, MOVE_KEY, Books
from duebook.sources.tables import StoredTable, get_schema_ddl

LIVE, ARCHIVE = "live", "archive"

_SPLIT_TABLES = ("moves", "move_lines", "reconciliations")
_ITEM_COLUMNS = [
    *LINE_KEY,
    "move_id",
    "side",
    "kind",
    "partner_id",
    "date",
    "ref",
    "balance",
]
# Allow more concurrent writers than ``store`` partitions so tasks can skip the pre-write sort.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class ArchiveError(RuntimeError):
    """Raised when reports on the live rows would differ from reports on the full books."""


def archive_settled(books: Books, path: str, until: date) -> dict[str, DataFrame]:
    """Write moves, lines and reconciliations under ``path``, partitioned by ``store``.

    Moves linked by reconciliations, directly or transitively, are archived together or not at all.
    The three tables are committed atomically through a manifest, and only after validating that
    the live rows produce the same aging items. Returns the tables as written.
    """
    links = books.reconciliations
    references = links.selectExpr(
        "ledger", "explode(array(debit_line_id, credit_line_id)) AS id"
    )
    # Netting and linking make four passes, none of which needs the revenue, tax and bank lines.
    lines = pin_as_table(
        get_side_or_referenced_lines(books, references).drop("created_at")
    )
    items = pin_as_table(_get_report_items(books.replacing(move_lines=lines)))
    # Join both ends to the same lookup so that Spark scans and shuffles it only once.
    line_to_move = lines.filter("is_named").selectExpr(
        "ledger", "id AS line_id", "move_id AS owner"
    )
    for end in ("debit", "credit"):
        links = join_reconciled_line(links, end, line_to_move, "owner", how="left")
    links = pin_as_table(links)
    archived_bitmap = _materialize_packed_move_ids(
        _archivable(books.lines, books.moves, links, items, until)
    )

    def with_store(df: DataFrame, move_id_col: str) -> DataFrame:
        store = when(col("is_archived"), ARCHIVE).otherwise(LIVE)
        return with_membership_flag(
            df, move_id_col, archived_bitmap, "is_archived"
        ).withColumn("store", store)

    column_renames = {
        "debit_line_id": "debit_move_id",
        "credit_line_id": "credit_move_id",
    }
    output_dfs = (
        with_store(books.table("moves"), "id"),
        with_store(books.table("move_lines"), "move_id"),
        with_store(links, "debit_owner").withColumnsRenamed(column_renames),
    )
    folders = {}
    for name, df in zip(_SPLIT_TABLES, output_dfs, strict=True):
        table = StoredTable(
            books.spark, f"{path}/{name}", _schema_with_store(books, name)
        )
        with setting(books.spark, _UNSORTED_WRITE_CONF):
            table.replace(df.select(*table.columns), partition_by=["store"])
        folders[name] = table.current_folder()

    _validate_aging_unchanged(
        items,
        _get_report_items(_filter_books_by_store(books, _copies(books, folders), LIVE)),
    )
    references = (lit(folder).alias(name) for name, folder in folders.items())
    _get_manifest_table(books, path).replace(books.spark.range(1).select(*references))
    return _copies(books, folders)


def open_store(books: Books, path: str, store: str = LIVE) -> Books:
    """Return ``books`` with the live or archived rows from the last committed run at ``path``."""
    return _filter_books_by_store(
        books,
        _copies(books, _get_manifest_table(books, path).read().first().asDict()),
        store,
    )


def summarize_moves_by_store(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each move's ``store``, line count and count of reconciliations debiting its lines."""
    lines = tables["move_lines"]
    debit_line_ids = tables["reconciliations"].selectExpr(
        "ledger", "debit_move_id AS id"
    )
    link_counts = debit_line_ids.groupBy("ledger", "id").agg(count("*").alias("links"))
    debited_lines = prefilter_by_keys(lines, debit_line_ids).join(
        link_counts, ["ledger", "id"]
    )
    counts = (
        union_by_name(
            [
                lines.selectExpr(*MOVE_KEY, "true AS is_line"),
                debited_lines.select(*MOVE_KEY, "links"),
            ]
        )
        .groupBy(*MOVE_KEY)
        .agg(count("is_line").alias("line_count"), F.sum("links").alias("link_count"))
    )
    moves = tables["moves"].selectExpr("ledger", "id AS move_id", "store")
    return moves.join(counts, MOVE_KEY, "left").fillna(0, ["line_count", "link_count"])


def _archivable(
    lines: DataFrame, moves: DataFrame, links: DataFrame, items: DataFrame, until: date
) -> DataFrame:
    """Return the keys of moves that are closed and linked only to other closed moves.

    A move is closed if it exists in ``moves``, has no aging items, and all its lines are settled
    and dated on or before ``until``. Connected components are computed over closed moves only; an
    edge to any other move excludes the whole component.
    """
    is_settled = ((col("date") <= until) & (col("amount_residual") == 0)).eqNullSafe(
        True
    )
    flag_dfs = [
        lines.select(*MOVE_KEY, is_settled.alias("is_closed")),
        items.select(*MOVE_KEY, lit(False).alias("is_closed")),
        moves.select(*MOVE_KEY, lit(True).alias("is_known")),
    ]
    is_closed = bool_and("is_closed") & bool_or("is_known")
    move_status = (
        union_by_name(flag_dfs).groupBy(*MOVE_KEY).agg(is_closed.alias("is_closed"))
    )
    closed_moves = pin_as_table(move_status.filter("is_closed").select(*MOVE_KEY))

    closed_bitmap = _materialize_packed_move_ids(closed_moves)
    edges = links.selectExpr("ledger", "debit_owner AS a", "credit_owner AS b")
    for node in ("a", "b"):
        edges = with_membership_flag(edges, node, closed_bitmap, "is_closed")
        edges = edges.withColumn(node, when(col("is_closed"), col(node))).drop(
            "is_closed"
        )
    edges = pin_as_table(edges.dropna("all", subset=["a", "b"]).distinct())
    components = connected_components(edges.dropna(), ["ledger"])
    move_components = components.selectExpr(
        "ledger", "node AS move_id", "component AS chain"
    )
    boundary_edges = edges.filter("a IS NULL OR b IS NULL")
    boundary_moves = boundary_edges.selectExpr(
        "ledger", "coalesce(a, b) AS move_id", "true AS is_exposed"
    )
    # A move with no closed neighbour forms its own component.
    component_id = coalesce(F.max("chain"), "move_id").alias("chain")
    members = pin_as_table(
        union_by_name([closed_moves, move_components, boundary_moves])
        .groupBy(*MOVE_KEY)
        .agg(component_id, bool_or("is_exposed").alias("is_exposed"))
    )
    excluded_components = (
        members.filter("is_exposed").select("ledger", "chain").distinct()
    )
    return join_skewed(
        members, excluded_components, ["ledger", "chain"], "left_anti"
    ).select(*MOVE_KEY)


def _materialize_packed_move_ids(moves: DataFrame) -> DataFrame:
    return pin_as_table(build_id_bitmap(moves, *MOVE_KEY))


def _get_report_items(books: Books) -> DataFrame:
    """Return the aging items of all four detail reports, for every partner."""
    basic, filtered = build_aging_items_staged(books, BASIC_RULES, FILTERED_RULES)
    return union_by_name(
        items.select(lit(items is filtered).alias("filtered"), *_ITEM_COLUMNS)
        for items in (basic, filtered)
    )


def _validate_aging_unchanged(whole: DataFrame, live: DataFrame) -> None:
    signed_rows = union_by_name(
        [whole.withColumn("n", lit(1)), live.withColumn("n", lit(-1))]
    )
    count_diffs = signed_rows.groupBy(*whole.columns).agg(
        F.sum("n").alias("times_lost")
    )
    if mismatch := count_diffs.filter("times_lost != 0").first():
        raise ArchiveError(
            f"archiving would change the aging, for example by {mismatch.asDict()}"
        )


def _schema_with_store(books: Books, name: str) -> str:
    return f"{get_schema_ddl(books.table(name))}, store string"


def _get_manifest_table(books: Books, path: str) -> StoredTable:
    schema = ", ".join(f"{name} string" for name in _SPLIT_TABLES)
    return StoredTable(books.spark, f"{path}/manifest", schema)


def _copies(books: Books, folders: Mapping[str, str]) -> dict[str, DataFrame]:
    return {
        name: books.spark.read.schema(_schema_with_store(books, name)).parquet(folder)
        for name, folder in folders.items()
    }


def _filter_books_by_store(
    books: Books, tables: Mapping[str, DataFrame], store: str
) -> Books:
    filtered_tables = {
        name: df.filter(col("store") == store) for name, df in tables.items()
    }
    return books.replacing(**filtered_tables)
