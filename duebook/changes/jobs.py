"""Change feed jobs. Each job reads its input tables from ``data_dir`` and writes to ``out_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.merge import LineStore
from duebook.changes.summary import SUMMARY_TABLES, MaterializedSummary
from duebook.changes.versions import build_residual_history
from duebook.period import BUCKET_WIDTH, CLOSE_DATE
from duebook.session import resolve_output_folder
from duebook.sources.books import Books
from duebook.sources.files import compute_listing_digest
from duebook.sources.tables import publish_table


def line_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the ``current_lines`` table and return the merged lines."""
    books = Books.from_folder(spark, data_dir)
    store = LineStore(spark, f"{resolve_output_folder(spark, out_dir)}/current_lines")
    store.start_from(books.table("move_lines"))
    store.merge(books.table("line_changes"))
    return store.lines()


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
    continues: bool = False,
) -> DataFrame:
    """Refresh the materialized summary from the change feed and return the per-partner diff.

    An extract is identified by its file listing. A new extract is scanned once to check whether it
    equals the previous extract with its changes applied. Set ``continues`` to assume that it does
    and skip the scan.
    """
    books = Books.from_folder(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/refreshed_summary/{as_of}-width-{width}"
    summary = MaterializedSummary(books, path, width, as_of)
    extract_id = compute_listing_digest(
        spark, [f"{data_dir}/{name}.parquet" for name in SUMMARY_TABLES]
    )
    version = summary.bring_up_to_date(
        books.table("line_changes"), extract_id, continues
    )
    return summary.movements(version)


def residual_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the residual and due date history of each changed line to ``residual_history``."""
    history = build_residual_history(
        Books.from_folder(spark, data_dir).table("line_changes")
    )
    return publish_table(
        history, f"{resolve_output_folder(spark, out_dir)}/residual_history"
    )
