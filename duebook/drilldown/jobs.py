"""One job per step of the report pipeline, in processing order.

When an invoice is missing from a report or a balance looks wrong, these jobs show the step at
which it was dropped or changed. They reuse the reports' transformations and apply the basic rules
unless they demonstrate a filter or state otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count

from duebook.functions.buckets import aged, bucket_columns
from duebook.functions.money import TOTAL, is_material, total
from duebook.functions.text import display_name
from duebook.period import BUCKET_WIDTH, CLOSE_DATE
from duebook.plans import filters, items, lines, rules
from duebook.plans.filters import Filters, IdList
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES
from duebook.reports import aging
from duebook.reports.jobs import KEY_PARTNER_IDS, STANDARD_FILTERS
from duebook.sources.books import LINE_KEY, MOVE_KEY, PARTNER_KEY, Books

_LINE_SIDE_COLUMNS = [*LINE_KEY, "side"]
_ITEM_COLUMNS = [*_LINE_SIDE_COLUMNS, "kind", "partner_id", "date", "ref", "balance"]


def ledger_scan(
    spark: SparkSession, data_dir: str, table: str = "move_lines"
) -> DataFrame:
    """Read a table as the reports do: validated against its schema, with its declared types."""
    return Books.from_folder(spark, data_dir).table(table)


def join_line_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its account's side, or null if it has none."""
    books = Books.from_folder(spark, data_dir)
    return lines.with_side(books.lines, books, how="left").select(
        *_LINE_SIDE_COLUMNS, "account_id"
    )


def filter_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines on receivable and payable accounts."""
    ar_ap_lines = lines.get_lines_on_sides(Books.from_folder(spark, data_dir))
    return ar_ap_lines.select(
        *_LINE_SIDE_COLUMNS, "partner_id", "debit", "credit", "amount_residual"
    )


def filter_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves that count as posted."""
    moves = lines.get_posted_moves(Books.from_folder(spark, data_dir))
    return moves.select(*MOVE_KEY, "move_name", "move_type")


def join_line_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted receivable and payable lines with their move's number and type."""
    posted_lines = lines.get_posted_lines(Books.from_folder(spark, data_dir))
    return posted_lines.select(*_LINE_SIDE_COLUMNS, "move_id", "move_name", "move_type")


def join_move_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every move with its depot, or null if the ledger has no matching depot."""
    books = Books.from_folder(spark, data_dir)
    return lines.with_depot(books.moves, books).select(
        *MOVE_KEY, "warehouse_id", "depot_id"
    )


def residual_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receivable and payable lines whose residual exceeds the rounding tolerance."""
    ar_ap_lines = lines.get_lines_on_sides(Books.from_folder(spark, data_dir))
    return ar_ap_lines.filter(is_material("amount_residual")).select(
        *_LINE_SIDE_COLUMNS, "amount_residual"
    )


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that count as payments, regardless of their move's type or state."""
    payments = items.get_payment_lines(Books.from_folder(spark, data_dir), BASIC_RULES)
    return payments.select(*_LINE_SIDE_COLUMNS, "move_id", "partner_id", "date", "ref")


def gross_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross amount of each payment line."""
    payments = items.get_payment_lines(Books.from_folder(spark, data_dir), BASIC_RULES)
    return payments.select(*_LINE_SIDE_COLUMNS, "currency_id", "gross")


def join_reconciliation_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliations whose counterpart line qualifies under the filtered payment rules."""
    return items.get_applied_amounts(Books.from_folder(spark, data_dir), FILTERED_RULES)


def applied_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount applied from each line in the filtered reports."""
    applied = join_reconciliation_line(spark, data_dir)
    return applied.groupBy(*_LINE_SIDE_COLUMNS).agg(total("applied").alias("applied"))


def union_payment_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the gross and applied amounts netted by the filtered reports."""
    return items.payment_legs(Books.from_folder(spark, data_dir), FILTERED_RULES)


def net_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered reports' net payment balances, including IDs with no matching line."""
    books = Books.from_folder(spark, data_dir)
    return (
        items.payment_legs(books, FILTERED_RULES)
        .groupBy(*_LINE_SIDE_COLUMNS)
        .agg(total("gross").alias("gross"), total("applied").alias("applied"))
        .withColumn("balance", (col("applied") - col("gross")).cast(TOTAL))
        .filter(is_material("balance"))
    )


def join_payment_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the netted payments, posted or not, with their line's partner, date and reference."""
    candidates = items.build_item_candidates(
        Books.from_folder(spark, data_dir), BASIC_RULES
    )
    payments = candidates.filter(col("kind") == "payment")
    return payments.select(*_LINE_SIDE_COLUMNS, "partner_id", "date", "ref", "balance")


def unapplied_payment_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment items, which are aged from their posting date."""
    return union_aging_items(spark, data_dir).filter(col("kind") == "payment")


def open_customer_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open items of the basic receivable report: customer invoices only."""
    books = Books.from_folder(spark, data_dir)
    return items.open_items(books, [rules.RECEIVABLE_BASIC]).select(*_ITEM_COLUMNS)


def open_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open items of the filtered receivable report: any positive residual."""
    books = Books.from_folder(spark, data_dir)
    return items.open_items(books, [rules.RECEIVABLE_FILTERED]).select(*_ITEM_COLUMNS)


def open_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open items of both payable reports."""
    books = Books.from_folder(spark, data_dir)
    return items.open_items(books, [rules.PAYABLE_BASIC]).select(*_ITEM_COLUMNS)


def union_aging_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of open items and payment items for all partners."""
    return items.build_aging_items(
        Books.from_folder(spark, data_dir), BASIC_RULES
    ).select(*_ITEM_COLUMNS)


def signed_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's reported balance alongside its line's stored residual."""
    all_items = items.build_aging_items(Books.from_folder(spark, data_dir), BASIC_RULES)
    return all_items.select(*_LINE_SIDE_COLUMNS, "kind", "amount_residual", "balance")


def home_currency(
    spark: SparkSession,
    data_dir: str,
    currency_id: int = STANDARD_FILTERS["currency_id"],
) -> DataFrame:
    """Count null-currency lines per ledger and flag whether the currency filter includes them."""
    books = Books.from_folder(spark, data_dir)
    null_currency_lines = filters.with_currency_ids(
        lines.get_lines_on_sides(books).filter("currency_id IS NULL"), books
    )
    is_home = array_contains("currency_ids", currency_id).alias("is_home")
    return null_currency_lines.groupBy("ledger", is_home).agg(
        count("*").alias("line_count")
    )


def filter_currency(
    spark: SparkSession,
    data_dir: str,
    currency_id: int = STANDARD_FILTERS["currency_id"],
) -> DataFrame:
    """Return the items with only the currency filter applied."""
    return _get_filtered_items(spark, data_dir, Filters.of(currency_id=currency_id))


def filter_accounts(
    spark: SparkSession,
    data_dir: str,
    account_ids: IdList = STANDARD_FILTERS["account_ids"],
) -> DataFrame:
    """Return the items with only the account filter applied."""
    return _get_filtered_items(spark, data_dir, Filters.of(account_ids=account_ids))


def filter_depots(
    spark: SparkSession,
    data_dir: str,
    depot_ids: IdList = STANDARD_FILTERS["depot_ids"],
) -> DataFrame:
    """Return the items with only the depot filter applied. It never excludes payments."""
    return _get_filtered_items(spark, data_dir, Filters.of(depot_ids=depot_ids))


def filter_partners(
    spark: SparkSession, data_dir: str, partner_ids: IdList = KEY_PARTNER_IDS
) -> DataFrame:
    """Return the items with only the partner filter applied."""
    return _get_filtered_items(spark, data_dir, Filters.of(partner_ids=partner_ids))


def filter_company_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners included in reports: companies only."""
    return filters.get_reported_partners(Books.from_folder(spark, data_dir))


def semi_join_partner_tags(
    spark: SparkSession, data_dir: str, tag_ids: IdList = STANDARD_FILTERS["tag_ids"]
) -> DataFrame:
    """Return the companies that match the tag filter."""
    return filters.get_reported_partners(
        Books.from_folder(spark, data_dir), Filters.of(tag_ids=tag_ids)
    )


def partner_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's stored name (detail sort key) and display name (summary sort key)."""
    partners = Books.from_folder(spark, data_dir).partners
    return partners.select(
        *PARTNER_KEY, "name", display_name("name").alias("partner_name")
    )


def join_item_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that belong to a company, with the company's stored name."""
    books = Books.from_folder(spark, data_dir)
    return items.join_reported_partners(
        items.build_aging_items(books, BASIC_RULES), books
    ).select(*_ITEM_COLUMNS, "name")


def age_in_days(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each item with its age on the report date."""
    return aged(union_aging_items(spark, data_dir), as_of, BUCKET_WIDTH).drop("bucket")


def aging_buckets(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return each item with its balance in the matching aging bucket column."""
    aged_items = aged(union_aging_items(spark, data_dir), as_of, width)
    return aged_items.select(
        *_LINE_SIDE_COLUMNS, "kind", "days", *bucket_columns(), "balance"
    )


def partner_totals(
    spark: SparkSession,
    data_dir: str,
    width: int = BUCKET_WIDTH,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Return the unsorted rows of both basic summary reports."""
    return aging.build_summary_rows(
        Books.from_folder(spark, data_dir), BASIC_RULES, width, as_of
    )


def sort_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered rows of the basic payable detail report."""
    books = Books.from_folder(spark, data_dir)
    return aging.build_numbered_detail(
        books, rules.PAYABLE_BASIC, BUCKET_WIDTH, CLOSE_DATE
    )


def sort_detail_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered rows of the filtered receivable detail report, with no filters set."""
    books = Books.from_folder(spark, data_dir)
    return aging.build_numbered_detail(
        books, rules.RECEIVABLE_FILTERED, BUCKET_WIDTH, CLOSE_DATE
    )


def sort_summary(
    spark: SparkSession, data_dir: str, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return the numbered rows of the basic payable summary report for all ledgers."""
    books = Books.from_folder(spark, data_dir)
    return aging.build_numbered_summary(
        books, rules.PAYABLE_BASIC, aging.ALL_LEDGERS, BUCKET_WIDTH, as_of
    )


def _get_filtered_items(
    spark: SparkSession, data_dir: str, report_filters: Filters
) -> DataFrame:
    return items.build_aging_items(
        Books.from_folder(spark, data_dir), FILTERED_RULES, report_filters
    ).select(*_ITEM_COLUMNS)
