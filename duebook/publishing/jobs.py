"""Loading and publishing jobs. Each reads from ``data_dir`` and writes under ``out_dir``."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duebook.period import BUCKET_WIDTH, CLOSE_DATE, LAST_YEAR_END
from duebook.plans.rules import BASIC_RULES
from duebook.publishing import archive, export, intake, masking, snapshots, warehouse
from duebook.reports.aging import build_summary_rows
from duebook.session import resolve_output_folder
from duebook.sources.books import Books
from duebook.sources.tables import publish_tables_atomically

# The last three days of the period, followed by a rerun of the middle day.
CLOSING_REPORT_DATES = tuple(
    CLOSE_DATE - timedelta(days=days_back) for days_back in (2, 1, 0, 1)
)


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables against their declared schemas and return their control totals."""
    return intake.compute_control_totals(intake.load_books(spark, data_dir))


def bucketed_store_aging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Write the books bucketed by their join keys and return both summaries from that copy."""
    books = Books.from_folder(spark, data_dir)
    bucketed_books = warehouse.write_bucketed_tables(
        books, resolve_output_folder(spark, out_dir), buckets, database
    )
    return build_summary_rows(bucketed_books, BASIC_RULES, width, as_of)


def line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined lines to ``checked_lines`` and return the quarantined ones."""
    path = f"{resolve_output_folder(spark, out_dir)}/checked_lines"
    _, quarantined = intake.quarantine_lines(Books.from_folder(spark, data_dir), path)
    return quarantined.selectExpr(
        "ledger", "id AS line_id", "reasons", "amount_residual"
    )


def aging_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_dates: Sequence[date] = CLOSING_REPORT_DATES,
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Publish both summaries for each date to ``aging_snapshots`` and return the full history."""
    path = f"{resolve_output_folder(spark, out_dir)}/aging_snapshots"
    snapshots.publish_snapshots(
        Books.from_folder(spark, data_dir), path, report_dates, width
    )
    return snapshots.read_snapshots(spark, path)


def aging_export_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Export both detail reports as CSV to ``aging_export`` and read the export back."""
    path = f"{resolve_output_folder(spark, out_dir)}/aging_export"
    return export.export_details(
        Books.from_folder(spark, data_dir), path, width, as_of
    ).read()


def settled_moves_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: date = LAST_YEAR_END,
) -> DataFrame:
    """Write live and archive partitions to ``parted`` and return each move's ``store``."""
    path = f"{resolve_output_folder(spark, out_dir)}/parted"
    tables = archive.archive_settled(Books.from_folder(spark, data_dir), path, until)
    return archive.summarize_moves_by_store(tables)


def masked_books_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a masked copy of the books to ``masked_books`` and return its lines.

    Names, tax numbers and free text are masked. The same ``secret`` always produces the same
    aliases. If it is omitted, a random secret is generated for this run and then discarded.
    """
    key = secrets.token_hex() if secret is None else secret
    tables = masking.mask_tables(Books.from_folder(spark, data_dir), key)
    folder = publish_tables_atomically(
        spark, tables, f"{resolve_output_folder(spark, out_dir)}/masked_books"
    )
    return masking.join_partner_aliases(Books.from_folder(spark, folder))
