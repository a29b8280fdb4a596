"""Cash application jobs. They read the tables in ``data_dir`` and never post proposed matches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from duebook.matching import by_amount, by_number, clusters, lump_sums, oldest_first
from duebook.sources.books import Books


def fifo_cash_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each customer's unapplied receipts to its oldest debts first."""
    return oldest_first.apply_oldest_first(Books.from_folder(spark, data_dir))


def reference_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unapplied receipts to the open invoices listed in their payment reference."""
    return by_number.match_by_move_number(Books.from_folder(spark, data_dir))


def amount_matching(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Match each unapplied receipt to the customer's open debt that is nearest in amount."""
    return by_amount.match_nearest_amount(
        Books.from_folder(spark, data_dir), Decimal(str(tolerance))
    )


def receipt_subset_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lump-sum receipt to open invoices that sum to it, using no invoice twice."""
    return lump_sums.split_lump_sums(Books.from_folder(spark, data_dir))


def reconciliation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invoices and payments linked by reconciliations, and flag the settled clusters."""
    return clusters.find_reconciliation_clusters(Books.from_folder(spark, data_dir))
