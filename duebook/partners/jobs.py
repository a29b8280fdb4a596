"""Job entry points for partner records. Each job reads its input tables from ``data_dir``."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from duebook.partners import duplicates, groups, merging
from duebook.period import BUCKET_WIDTH, CLOSE_DATE
from duebook.session import resolve_output_folder
from duebook.sources.books import Books
from duebook.sources.tables import publish_tables_atomically


def partner_group_aging(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Roll up receivable aging to each ultimate parent."""
    return groups.compute_group_aging(Books.from_folder(spark, data_dir), width, as_of)


def partner_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company records to firms by tax number or name, within and across ledgers."""
    return duplicates.resolve_identities(Books.from_folder(spark, data_dir))


def firm_exposure(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Compute each firm's outstanding balance across its records and ledgers, in the group currency."""
    books = Books.from_folder(spark, data_dir)
    return groups.compute_firm_exposure(books, books.table("currency_rates"), as_of)


def similar_partner_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of company records with identical or similar names."""
    return duplicates.find_similar_names(
        Books.from_folder(spark, data_dir), Decimal(str(threshold))
    )


def partner_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write books deduplicated by firm and ledger to ``merged_partners``; return the surviving partners."""
    tables = merging.build_merged_tables(Books.from_folder(spark, data_dir))
    folder = publish_tables_atomically(
        spark, tables, f"{resolve_output_folder(spark, out_dir)}/merged_partners"
    )
    merge_mapping = spark.read.parquet(f"{folder}/{merging.MERGES_TABLE}.parquet")
    return merging.survivors(Books.from_folder(spark, folder), merge_mapping)
