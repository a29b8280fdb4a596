"""The eight aging reports: receivable or payable, detail or summary, basic or filtered.

All take the same arguments:

``ledgers``
    Ledger names, as a sequence or a comma-separated string, or :data:`ALL_LEDGERS`. Each entry
    is reported separately, in list order, so a ledger that is listed twice appears twice.
``width``
    The width of an age bucket in days; 0 is allowed.
``as_of``
    The reference date for computing ages. It is not a cut-off: reports always cover the currently
    open items. Use :mod:`duebook.history.as_it_stood` for point-in-time aging.
``partner_ids``, ``tag_ids``, ``account_ids``, ``depot_ids``, ``currency_id``
    Optional filters; see :meth:`duebook.plans.filters.Filters.of`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    desc_nulls_first,
    explode,
    when,
)

from duebook.functions.buckets import (
    AMOUNT_COLUMNS,
    aged,
    bucket_columns,
    bucket_totals,
)
from duebook.functions.text import display_name
from duebook.operators.running import row_number, with_running_aggregates
from duebook.plans.filters import NO_FILTERS, Filters, IdList
from duebook.plans.items import build_aging_items, join_reported_partners
from duebook.plans.rules import (
    PAYABLE_BASIC,
    PAYABLE_FILTERED,
    RECEIVABLE_BASIC,
    RECEIVABLE_FILTERED,
    ReportRules,
)
from duebook.sources.books import PARTNER_KEY, Books

ALL_LEDGERS = "*"

DETAIL_COLUMNS = ("partner_id", "partner_name", "days", "date", "ref", *AMOUNT_COLUMNS)
SUMMARY_COLUMNS = ("partner_id", "partner_name", *AMOUNT_COLUMNS)

Ledgers = Sequence[str] | str


def receivable_detail(
    books: Books, ledgers: Ledgers, width: int, as_of: date, partner_ids: IdList = None
) -> DataFrame:
    """Return open customer invoices and unapplied receipts.

    Rows are sorted by raw partner name, then by date descending.
    """
    return _build_detail_report(
        books, RECEIVABLE_BASIC, ledgers, width, as_of, Filters.of(partner_ids)
    )


def payable_detail(
    books: Books, ledgers: Ledgers, width: int, as_of: date, partner_ids: IdList = None
) -> DataFrame:
    """Return open vendor bills and unapplied payments.

    Rows are sorted by raw partner name, then by date descending.
    """
    return _build_detail_report(
        books, PAYABLE_BASIC, ledgers, width, as_of, Filters.of(partner_ids)
    )


def receivable_summary(
    books: Books, ledgers: Ledgers, width: int, as_of: date, partner_ids: IdList = None
) -> DataFrame:
    """Aggregate :func:`receivable_detail` per customer, sorted by upper-cased name."""
    return _build_summary_report(
        books, RECEIVABLE_BASIC, ledgers, width, as_of, Filters.of(partner_ids)
    )


def payable_summary(
    books: Books, ledgers: Ledgers, width: int, as_of: date, partner_ids: IdList = None
) -> DataFrame:
    """Aggregate :func:`payable_detail` per vendor, sorted by upper-cased name."""
    return _build_summary_report(
        books, PAYABLE_BASIC, ledgers, width, as_of, Filters.of(partner_ids)
    )


def receivable_detail_filtered(
    books: Books,
    ledgers: Ledgers,
    width: int,
    as_of: date,
    partner_ids: IdList = None,
    tag_ids: IdList = None,
    account_ids: IdList = None,
    depot_ids: IdList = None,
    currency_id: int | None = None,
) -> DataFrame:
    """Return positive receivable residuals and posted unapplied receipts matching the filters."""
    filters = Filters.of(partner_ids, tag_ids, account_ids, depot_ids, currency_id)
    return _build_detail_report(
        books, RECEIVABLE_FILTERED, ledgers, width, as_of, filters
    )


def payable_detail_filtered(
    books: Books,
    ledgers: Ledgers,
    width: int,
    as_of: date,
    partner_ids: IdList = None,
    tag_ids: IdList = None,
    account_ids: IdList = None,
    depot_ids: IdList = None,
    currency_id: int | None = None,
) -> DataFrame:
    """Return open vendor bills and unapplied payments matching the filters."""
    filters = Filters.of(partner_ids, tag_ids, account_ids, depot_ids, currency_id)
    return _build_detail_report(books, PAYABLE_FILTERED, ledgers, width, as_of, filters)


def receivable_summary_filtered(
    books: Books,
    ledgers: Ledgers,
    width: int,
    as_of: date,
    partner_ids: IdList = None,
    tag_ids: IdList = None,
    account_ids: IdList = None,
    depot_ids: IdList = None,
    currency_id: int | None = None,
) -> DataFrame:
    """Aggregate :func:`receivable_detail_filtered` per customer, sorted by upper-cased name."""
    filters = Filters.of(partner_ids, tag_ids, account_ids, depot_ids, currency_id)
    return _build_summary_report(
        books, RECEIVABLE_FILTERED, ledgers, width, as_of, filters
    )


def payable_summary_filtered(
    books: Books,
    ledgers: Ledgers,
    width: int,
    as_of: date,
    partner_ids: IdList = None,
    tag_ids: IdList = None,
    account_ids: IdList = None,
    depot_ids: IdList = None,
    currency_id: int | None = None,
) -> DataFrame:
    """Aggregate :func:`payable_detail_filtered` per vendor, sorted by upper-cased name."""
    filters = Filters.of(partner_ids, tag_ids, account_ids, depot_ids, currency_id)
    return _build_summary_report(
        books, PAYABLE_FILTERED, ledgers, width, as_of, filters
    )


def build_detail_rows(
    books: Books,
    rules: Sequence[ReportRules],
    width: int,
    as_of: date,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Build unsorted detail rows for one or both sides, keeping all item columns."""
    _validate_arguments(width, as_of)
    items = aged(
        join_reported_partners(
            build_aging_items(books, rules, filters), books, filters
        ),
        as_of,
        width,
    )
    return items.select(
        "*", display_name("name").alias("partner_name"), *bucket_columns()
    )


def build_summary_rows(
    books: Books,
    rules: Sequence[ReportRules],
    width: int,
    as_of: date,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Build unsorted summary rows for one or both sides, including the ``side`` column."""
    return summarize(
        build_aging_items(books, rules, filters), books, width, as_of, filters
    )


def summarize(
    items: DataFrame,
    books: Books,
    width: int,
    as_of: date,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Aggregate items per partner and side.

    Aggregation happens before the partner join so that high-volume partners do not skew it.
    """
    _validate_arguments(width, as_of)
    totals = (
        aged(items, as_of, width).groupBy(*PARTNER_KEY, "side").agg(*bucket_totals())
    )
    partner_totals = join_reported_partners(totals, books, filters).withColumn(
        "partner_name", display_name("name")
    )
    return partner_totals.select("ledger", "side", *SUMMARY_COLUMNS)


def build_numbered_detail(
    books: Books, rule: ReportRules, width: int, as_of: date
) -> DataFrame:
    """Build a detail report with a per-ledger row number, ``position``, in report order."""
    output_columns = ["partner_id", "partner_name", "date", "ref", "balance"]
    details = build_detail_rows(books, [rule], width, as_of).select(
        "ledger", "name", "line_id", *output_columns
    )
    numbered = with_running_aggregates(
        details, ["ledger"], _detail_sort_keys(), position=row_number()
    )
    return numbered.select("ledger", "position", *output_columns).orderBy(
        "ledger", "position"
    )


def build_numbered_summary(
    books: Books, rule: ReportRules, ledgers: Ledgers, width: int, as_of: date
) -> DataFrame:
    """Build one combined summary of several ledgers with a global row number, ``position``."""
    ledger_names = _parse_ledger_names(ledgers)
    summary = _repeat_per_ledger_entry(
        build_summary_rows(_filter_ledgers(books, ledger_names), [rule], width, as_of),
        ledger_names,
    )
    numbered = with_running_aggregates(
        summary, [], ["entry", *_summary_sort_keys()], position=row_number()
    )
    return numbered.select("position", *SUMMARY_COLUMNS).orderBy("position")


def _build_detail_report(
    books: Books,
    rule: ReportRules,
    ledgers: Ledgers,
    width: int,
    as_of: date,
    filters: Filters,
) -> DataFrame:
    ledger_names = _parse_ledger_names(ledgers)
    details = _repeat_per_ledger_entry(
        build_detail_rows(
            _filter_ledgers(books, ledger_names), [rule], width, as_of, filters
        ),
        ledger_names,
    )
    return details.orderBy("entry", *_detail_sort_keys()).select(
        "ledger", *DETAIL_COLUMNS
    )


def _build_summary_report(
    books: Books,
    rule: ReportRules,
    ledgers: Ledgers,
    width: int,
    as_of: date,
    filters: Filters,
) -> DataFrame:
    ledger_names = _parse_ledger_names(ledgers)
    summary = _repeat_per_ledger_entry(
        build_summary_rows(
            _filter_ledgers(books, ledger_names), [rule], width, as_of, filters
        ),
        ledger_names,
    )
    return summary.orderBy("entry", *_summary_sort_keys()).select(
        "ledger", *SUMMARY_COLUMNS
    )


def _detail_sort_keys() -> list[Column | str]:
    """Return the sort keys: name, date, then tie-breakers.

    The tie-breakers also let a sort spread one partner's rows across partitions.
    """
    tie_breakers = ["partner_id", asc_nulls_last("ref"), "balance", "line_id"]
    return [asc_nulls_last("name"), desc_nulls_first("date"), *tie_breakers]


def _summary_sort_keys() -> list[Column | str]:
    return [asc_nulls_last("partner_name"), "partner_id"]


def _validate_arguments(width: int, as_of: date) -> None:
    if isinstance(width, bool) or not isinstance(width, int) or width < 0:
        raise ValueError(
            f"the bucket width must be a whole number of days from 0, got {width!r}"
        )
    if isinstance(as_of, datetime) or not isinstance(as_of, date):
        raise ValueError(f"the report date must be a date, got {as_of!r}")


def _parse_ledger_names(ledgers: Ledgers) -> list[str] | None:
    """Return the ledger names with surrounding spaces stripped, or None for all ledgers."""
    raw_names = ledgers.split(",") if isinstance(ledgers, str) else ledgers or []
    ledger_names = [name.strip(" ") for name in raw_names]
    if not any(ledger_names):
        raise ValueError(f"at least one ledger must be named, got {ledgers!r}")
    return None if ledger_names == [ALL_LEDGERS] else ledger_names


def _filter_ledgers(books: Books, ledger_names: list[str] | None) -> Books:
    return books if ledger_names is None else books.only(ledger_names)


def _repeat_per_ledger_entry(
    df: DataFrame, ledger_names: list[str] | None
) -> DataFrame:
    """Repeat each report row once per listing of its ledger, adding the sort key ``entry``."""
    if ledger_names is None:
        return df.withColumn("entry", col("ledger"))
    entries = array(
        *(when(col("ledger") == name, index) for index, name in enumerate(ledger_names))
    )
    return df.withColumn("entry", explode(array_compact(entries)))
