"""Reporting jobs. Each reads the tables in ``data_dir`` and by default covers every ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.buckets import AMOUNT_COLUMNS
from duebook.functions.money import TOTAL
from duebook.period import BUCKET_WIDTH, CLOSE_DATE
from duebook.plans.filters import Filters, IdList
from duebook.plans.rules import BASIC_RULES, RECEIVABLE_BASIC, SIDES
from duebook.reports import (
    aging,
    breakdowns,
    consolidation,
    profile,
    requests,
    worklists,
)
from duebook.reports.aging import ALL_LEDGERS, DETAIL_COLUMNS, Ledgers
from duebook.reports.sql_functions import install_sql_functions
from duebook.session import resolve_output_folder
from duebook.sources.books import Books
from duebook.sources.tables import publish_table

# Default filters for the filtered reports; callers can override each one.
STANDARD_FILTERS = {
    "tag_ids": (1, 101, 102),
    "account_ids": (1, 3),
    "depot_ids": (1, 2, 6),
    "currency_id": 1,
}
KEY_PARTNER_IDS = tuple(range(1, 11))


def receivable_detail(spark: SparkSession, data_dir: str, **arguments) -> DataFrame:
    """Return open customer invoices and unapplied receipts, itemized across six aging buckets."""
    return aging.receivable_detail(
        Books.from_folder(spark, data_dir), **_with_default_arguments(arguments)
    )


def payable_detail(spark: SparkSession, data_dir: str, **arguments) -> DataFrame:
    """Return open vendor bills and unapplied payments, itemized across six aging buckets."""
    return aging.payable_detail(
        Books.from_folder(spark, data_dir), **_with_default_arguments(arguments)
    )


def receivable_summary(spark: SparkSession, data_dir: str, **arguments) -> DataFrame:
    """Return each customer's outstanding balance by aging bucket."""
    return aging.receivable_summary(
        Books.from_folder(spark, data_dir), **_with_default_arguments(arguments)
    )


def payable_summary(spark: SparkSession, data_dir: str, **arguments) -> DataFrame:
    """Return the outstanding balance owed to each vendor by aging bucket."""
    return aging.payable_summary(
        Books.from_folder(spark, data_dir), **_with_default_arguments(arguments)
    )


def receivable_detail_filtered(
    spark: SparkSession, data_dir: str, **arguments
) -> DataFrame:
    """Return receivable items filtered by tag, account, depot and currency."""
    books = Books.from_folder(spark, data_dir)
    return aging.receivable_detail_filtered(books, **_filtered(arguments))


def payable_detail_filtered(
    spark: SparkSession, data_dir: str, **arguments
) -> DataFrame:
    """Return payable items filtered by tag, account, depot and currency."""
    books = Books.from_folder(spark, data_dir)
    return aging.payable_detail_filtered(books, **_filtered(arguments))


def receivable_summary_filtered(
    spark: SparkSession, data_dir: str, **arguments
) -> DataFrame:
    """Return receivable balances per customer, filtered by tag, account, depot and currency."""
    books = Books.from_folder(spark, data_dir)
    return aging.receivable_summary_filtered(books, **_filtered(arguments))


def payable_summary_filtered(
    spark: SparkSession, data_dir: str, **arguments
) -> DataFrame:
    """Return payable balances per vendor, filtered by tag, account, depot and currency."""
    books = Books.from_folder(spark, data_dir)
    return aging.payable_summary_filtered(books, **_filtered(arguments))


def multi_ledger_report(
    spark: SparkSession,
    data_dir: str,
    ledgers: Ledgers = ("coast", "north", "kiosk", "upland", "coast"),
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Concatenate the receivable summaries of the given ledgers, with continuous row numbers."""
    books = Books.from_folder(spark, data_dir)
    return aging.build_numbered_summary(books, RECEIVABLE_BASIC, ledgers, width, as_of)


def detail_print_order(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return the receivable detail with row numbers in report order, for printing or pagination."""
    return aging.build_numbered_detail(
        Books.from_folder(spark, data_dir), RECEIVABLE_BASIC, width, as_of
    )


def selected_partners_aging(
    spark: SparkSession,
    data_dir: str,
    partner_ids: IdList = KEY_PARTNER_IDS,
    width: int = 15,
    as_of: date = date(2024, 3, 31),
) -> DataFrame:
    """Return the receivable and payable detail for the given partners."""
    books = Books.from_folder(spark, data_dir)
    detail_df = aging.build_detail_rows(
        books, BASIC_RULES, width, as_of, Filters.of(partner_ids)
    )
    return detail_df.select("ledger", "side", *DETAIL_COLUMNS)


def sql_table_functions(
    spark: SparkSession,
    data_dir: str,
    ledgers: Sequence[str] = (ALL_LEDGERS,),
    width: int = 45,
    as_of: date = date(2024, 5, 31),
) -> DataFrame:
    """Register the eight reports as SQL table functions and aggregate each by ledger in SQL."""
    install_sql_functions(Books.from_folder(spark, data_dir))
    sum_exprs = ", ".join(
        f"CAST(sum({name}) AS {TOTAL.simpleString()}) AS {name}"
        for name in AMOUNT_COLUMNS
    )
    report_types = ("detail", "summary", "detail_filtered", "summary_filtered")
    totals_query = " UNION ALL ".join(
        f"""SELECT '{side}_{report_type}' AS report, ledger, count(*) AS row_count,
                   count(DISTINCT partner_id) AS partners, {sum_exprs}
            FROM {side}_{report_type}(split(:ledgers, ','), :width, :as_of)
            GROUP BY ledger""" for side in SIDES for report_type in report_types
    )
    return spark.sql(
        totals_query,
        args={"ledgers": ",".join(ledgers), "width": width, "as_of": as_of},
    )


def report_request_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a batch of filtered summary requests, writing invalid ones to ``rejected_requests``."""
    books = Books.from_folder(spark, data_dir)
    requests_df = books.table("report_requests")
    publish_table(
        requests.rejected_requests(requests_df),
        f"{resolve_output_folder(spark, out_dir)}/rejected_requests",
    )
    return requests.answer_requests(books, requests_df)


def unapplied_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments not fully applied, with gross and applied amounts, for all partners."""
    return worklists.unapplied_payments(Books.from_folder(spark, data_dir))


def open_items(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return open invoices and bills with move number, depot and days overdue, for all partners."""
    return worklists.open_items(Books.from_folder(spark, data_dir), as_of)


def aging_by_depot(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return aging by depot, counting unapplied payments only once."""
    return breakdowns.aging_by_depot(Books.from_folder(spark, data_dir), width, as_of)


def aging_by_tag(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return aging by partner tag, for comparing sectors and regions."""
    return breakdowns.aging_by_tag(Books.from_folder(spark, data_dir), width, as_of)


def aging_by_currency(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return aging by transaction currency and partner."""
    return breakdowns.aging_by_currency(
        Books.from_folder(spark, data_dir), width, as_of
    )


def aging_account_rollup(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return aging by control account and item kind, with subtotals."""
    return breakdowns.aging_account_rollup(
        Books.from_folder(spark, data_dir), width, as_of
    )


def group_currency_aging(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return consolidated aging in the group currency, at closing and posting rates."""
    books = Books.from_folder(spark, data_dir)
    return consolidation.group_currency_aging(
        books, books.table("currency_rates"), width, as_of
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Estimate age and amount percentiles of open items."""
    return profile.estimate_age_quantiles(Books.from_folder(spark, data_dir), as_of)


def approx_active_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers and vendors per month and trailing 12 months."""
    return profile.estimate_active_partners(Books.from_folder(spark, data_dir))


def approx_heavy_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: partners that account for a large share of journal lines."""
    return profile.find_heavy_hitter_partners(Books.from_folder(spark, data_dir))


def _with_default_arguments(arguments: dict) -> dict:
    return {
        "ledgers": ALL_LEDGERS,
        "width": BUCKET_WIDTH,
        "as_of": CLOSE_DATE,
        **arguments,
    }


def _filtered(arguments: dict) -> dict:
    return _with_default_arguments({**STANDARD_FILTERS, **arguments})
