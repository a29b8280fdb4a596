"""Historical reporting jobs. Each job reads its input tables from ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.history import as_it_stood, collection, provisions, statements
from duebook.period import BUCKET_WIDTH, CLOSE_DATE, HISTORY_MONTHS, LAST_YEAR_END
from duebook.sources.books import Books


def aging_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    cutoff: date = LAST_YEAR_END,
) -> DataFrame:
    """Compute aging per partner as of ``cutoff``, ignoring later postings and settlements."""
    return as_it_stood.aging_at_cutoff(
        Books.from_folder(spark, data_dir), width, cutoff
    )


def month_end_aging_trend(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute point-in-time aging for each past month end."""
    return as_it_stood.compute_month_end_trend(
        Books.from_folder(spark, data_dir), width, as_of, months
    )


def bucket_roll_rates(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute the monthly rates at which open invoices change aging bucket or get paid."""
    return collection.bucket_roll_rates(
        Books.from_folder(spark, data_dir), width, as_of, months
    )


def overdue_roll_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute the newly overdue and recovered amounts for each month."""
    return collection.overdue_roll_forward(
        Books.from_folder(spark, data_dir), as_of, months
    )


def doubtful_debt_allowance(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Estimate the allowance per bucket from the historical share still unpaid after a year."""
    books = Books.from_folder(spark, data_dir)
    return provisions.doubtful_debt_allowance(books, width, as_of, months)


def late_interest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSE_DATE,
    yearly_rate: float = 0.08,
) -> DataFrame:
    """Compute the late-payment interest accrued on each invoice."""
    return provisions.late_interest(
        Books.from_folder(spark, data_dir), as_of, yearly_rate
    )


def partner_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement of account with a running balance for every customer and vendor."""
    return statements.partner_statement(Books.from_folder(spark, data_dir))


def days_outstanding(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute the monthly roll-forward of receivables and payables, with days outstanding."""
    return statements.days_outstanding(
        Books.from_folder(spark, data_dir), as_of, months
    )


def payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment delay statistics for each customer and vendor."""
    return collection.payment_delay(Books.from_folder(spark, data_dir))


def collection_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Compute the share of each monthly invoice cohort collected after 0 to 12 months."""
    return collection.collection_cohorts(Books.from_folder(spark, data_dir), as_of)


def payment_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Estimate the probability that an invoice is still unpaid after a given number of days."""
    return collection.compute_survival_curve(Books.from_folder(spark, data_dir), as_of)
