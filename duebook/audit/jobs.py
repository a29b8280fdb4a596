"""Audit jobs. Each job reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.audit import integrity, re_aging, sampling, suspects, tieout
from duebook.period import BUCKET_WIDTH
from duebook.sources.books import Books


def aging_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie out the aging to the ledger balance, showing the amounts that the reports exclude."""
    return tieout.aging_tieout(Books.from_folder(spark, data_dir))


def variant_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partners whose results differ between the basic and filtered reports."""
    return tieout.variant_differences(Books.from_folder(spark, data_dir))


def residual_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose stored residual is inconsistent with their reconciliations."""
    return integrity.find_stale_residuals(Books.from_folder(spark, data_dir))


def reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reconciliations with missing lines, invalid amounts, mismatched legs or duplicates."""
    return integrity.find_invalid_reconciliations(Books.from_folder(spark, data_dir))


def unbalanced_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted journal entries that are unbalanced or have no lines."""
    return integrity.unbalanced_moves(Books.from_folder(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate customer invoice numbers."""
    return integrity.find_invoice_numbering_errors(Books.from_folder(spark, data_dir))


def late_postings(spark: SparkSession, data_dir: str, grace_days: int = 5) -> DataFrame:
    """Summarize the lines posted to each month after it closed."""
    return integrity.late_postings(Books.from_folder(spark, data_dir), grace_days)


def duplicate_bills(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find likely duplicate vendor bills."""
    return suspects.duplicate_bills(Books.from_folder(spark, data_dir), within_days)


def unusual_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice amounts that are high outliers for their customer."""
    return suspects.unusual_invoice_amounts(Books.from_folder(spark, data_dir))


def confirmation_sample(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Draw a monetary-unit sample of open receivables for customer confirmation."""
    return sampling.monetary_unit_sample(Books.from_folder(spark, data_dir), points)


def re_aging_audit(
    spark: SparkSession, data_dir: str, width: int = BUCKET_WIDTH
) -> DataFrame:
    """Find changes that postponed or removed the due date of an overdue receivable."""
    return re_aging.detect_re_aging(Books.from_folder(spark, data_dir), width)
