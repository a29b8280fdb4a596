"""Credit control and treasury jobs. Each reads the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.credit import borrowing, cash, dunning, exposure, write_offs
from duebook.period import CLOSE_DATE
from duebook.session import resolve_output_folder
from duebook.sources.books import Books
from duebook.sources.tables import publish_table, publish_tables_atomically


def partner_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each partner's receivable balance against its payable balance."""
    return exposure.compute_net_positions(Books.from_folder(spark, data_dir))


def top_overdue_partners(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE, count: int = 20
) -> DataFrame:
    """List the partners with the largest overdue amounts for follow-up."""
    return exposure.get_top_overdue_partners(
        Books.from_folder(spark, data_dir), as_of, count
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all debtors by balance to show the concentration of credit risk."""
    return exposure.concentration(Books.from_folder(spark, data_dir))


def credit_limit_breaches(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """List every period in which a customer exceeded its credit limit."""
    return exposure.find_credit_limit_breaches(
        Books.from_folder(spark, data_dir), as_of
    )


def write_off_proposals(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Propose write-offs for small residuals and long-overdue debts of inactive customers."""
    return write_offs.propose_write_offs(Books.from_folder(spark, data_dir), as_of)


def cash_due_calendar(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE, weeks: int = 13
) -> DataFrame:
    """Return the cash inflows and outflows due in each of the coming weeks."""
    return cash.build_due_calendar(Books.from_folder(spark, data_dir), as_of, weeks)


def dunning_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Write one reminder per overdue customer to ``dunning_letters``; return them with line IDs."""
    letters = dunning.letters(Books.from_folder(spark, data_dir), as_of)
    published = publish_table(
        letters, f"{resolve_output_folder(spark, out_dir)}/dunning_letters"
    )
    return published.withColumn("line_ids", col("invoices.line_id")).drop("invoices")


def vendor_payment_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Write bills due within a week to ``payment_proposal`` and transfers to ``payment_totals``."""
    folder = resolve_output_folder(spark, out_dir)
    proposal = cash.payment_proposal(
        Books.from_folder(spark, data_dir), as_of + timedelta(weeks=1)
    )
    published = publish_table(
        proposal, f"{folder}/payment_proposal", partition_by=["ledger"]
    )
    publish_table(
        cash.sum_payments_by_vendor(published),
        f"{folder}/payment_totals",
        partition_by=["ledger"],
    )
    return published


def borrowing_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = CLOSE_DATE,
    max_days: int = 90,
    cross_aging_percent: int = 50,
    concentration_percent: int = 10,
) -> DataFrame:
    """Write each ledger's certificate to ``borrowing_base`` and return the per-customer rows."""
    books = Books.from_folder(spark, data_dir)
    terms = borrowing.LoanTerms(max_days, cross_aging_percent, concentration_percent)
    customers = borrowing.compute_eligible_receivables(books, as_of, terms)
    totals = borrowing.certificates(customers, books, as_of)
    tables = {"customers": customers, "certificates": totals}
    folder = publish_tables_atomically(
        spark, tables, f"{resolve_output_folder(spark, out_dir)}/borrowing_base"
    )
    return spark.read.parquet(f"{folder}/customers.parquet")
