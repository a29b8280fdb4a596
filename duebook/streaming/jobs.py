"""Streaming jobs. Each processes the files available in ``data_dir`` and returns its stored result.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.period import BUCKET_WIDTH, CLOSE_DATE
from duebook.session import resolve_output_folder
from duebook.streaming import activity, balances, payments
from duebook.streaming.runner import open_streaming_books

_LINE_AND_RECONCILIATION_TABLES = ("move_lines", "reconciliations")


def stream_receivable_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Incrementally update the receivable summary from the streamed lines."""
    books = open_streaming_books(
        spark, data_dir, "move_lines", files_per_batch=files_per_batch
    )
    folder = (
        f"{resolve_output_folder(spark, out_dir)}/live_summary/{as_of}-width-{width}"
    )
    return balances.receivable_summary(books, folder, width, as_of).final()


def stream_open_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each partner's open residual from the change feed."""
    books = open_streaming_books(
        spark, data_dir, "line_changes", files_per_batch=files_per_batch
    )
    return balances.open_balances(
        books, f"{resolve_output_folder(spark, out_dir)}/open_balances"
    ).final()


def stream_payment_netting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find vendor payments that are not fully applied, from the streamed lines and reconciliations."""
    books = open_streaming_books(
        spark,
        data_dir,
        *_LINE_AND_RECONCILIATION_TABLES,
        files_per_batch=files_per_batch,
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/payment_netting"
    return payments.unapplied_vendor_payments(books, folder).final()


def stream_unmatched_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find customer receipts that were not fully applied within three days of being entered."""
    books = open_streaming_books(
        spark,
        data_dir,
        *_LINE_AND_RECONCILIATION_TABLES,
        files_per_batch=files_per_batch,
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/unmatched_receipts"
    return payments.unmatched_receipts(books, folder).final().drop("deadline")


def stream_daily_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute daily totals of postings to receivable and payable accounts."""
    books = open_streaming_books(
        spark, data_dir, "move_lines", files_per_batch=files_per_batch
    )
    return activity.daily_postings(
        books, f"{resolve_output_folder(spark, out_dir)}/daily_postings"
    ).final()


def stream_credit_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag customers invoiced more than their full credit limit within a seven-day window."""
    books = open_streaming_books(
        spark, data_dir, "move_lines", files_per_batch=files_per_batch
    )
    return activity.credit_alerts(
        books, f"{resolve_output_folder(spark, out_dir)}/credit_alerts"
    ).final()


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count deduplicated ledger edits per hour, to help detect bulk updates and deletes."""
    books = open_streaming_books(
        spark, data_dir, "line_changes", files_per_batch=files_per_batch
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/change_activity"
    return activity.count_hourly_edits(books, folder).final()
