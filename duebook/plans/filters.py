"""Optional filters for the aging reports. A disabled filter adds nothing to the query plan."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr

from duebook.operators.frames import broadcast_if_small
from duebook.plans.lines import with_depot
from duebook.sources.books import ACCOUNT_KEY, PARTNER_KEY, Books

# Sentinel id meaning "no filter".
ALL_IDS = 0

IdList = Iterable[int] | int | None
Ids = tuple[int, ...] | None


@dataclass(frozen=True)
class Filters:
    """The ids to filter a report by. None disables a filter; an empty tuple matches nothing."""

    partner_ids: Ids = None
    tag_ids: Ids = None
    account_ids: Ids = None
    depot_ids: Ids = None
    currency_id: int | None = None

    @classmethod
    def of(
        cls,
        partner_ids: IdList = None,
        tag_ids: IdList = None,
        account_ids: IdList = None,
        depot_ids: IdList = None,
        currency_id: int | None = None,
    ) -> Filters:
        """Normalize filter arguments. A single 0 disables a filter, as does any depot list containing 0."""
        normalized_depot_ids = _ids(depot_ids)
        return cls(
            _ids(partner_ids),
            _ids(tag_ids),
            _ids(account_ids),
            (
                None
                if normalized_depot_ids is None or ALL_IDS in normalized_depot_ids
                else normalized_depot_ids
            ),
            None if currency_id in (None, ALL_IDS) else operator.index(currency_id),
        )


NO_FILTERS = Filters()


def _ids(raw_ids: IdList) -> Ids:
    if raw_ids is None:
        return None
    id_list = list(raw_ids) if isinstance(raw_ids, Iterable) else [raw_ids]
    if id_list == [ALL_IDS]:
        return None
    return tuple(
        sorted({operator.index(value) for value in id_list if value is not None})
    )


def filter_by_partners(df: DataFrame, partner_ids: Ids) -> DataFrame:
    """Keep rows for the given partners."""
    return (
        df if partner_ids is None else df.filter(col("partner_id").isin(*partner_ids))
    )


def filter_by_accounts(df: DataFrame, books: Books, account_ids: Ids) -> DataFrame:
    """Keep rows on the given accounts. Ids missing from the ledger's chart of accounts match nothing."""
    if account_ids is None:
        return df
    selected_accounts = books.accounts.filter(
        col("account_id").isin(*account_ids)
    ).select(*ACCOUNT_KEY)
    return df.join(broadcast_if_small(selected_accounts), ACCOUNT_KEY, "left_semi")


def filter_by_depots(items: DataFrame, books: Books, depot_ids: Ids) -> DataFrame:
    """Keep open items for the given depots, and all payment items, since payments have no depot."""
    if depot_ids is None:
        return items
    condition = (col("kind") == "payment") | col("depot_id").isin(*depot_ids)
    return with_depot(items, books).filter(condition).drop("depot_id")


def filter_by_tags(partners: DataFrame, books: Books, tag_ids: Ids) -> DataFrame:
    """Keep partners that have at least one of the given tags, without duplicating rows."""
    if tag_ids is None:
        return partners
    matching_tags = books.partner_tags.filter(col("category_id").isin(*tag_ids))
    return partners.join(matching_tags, PARTNER_KEY, "left_semi")


def get_reported_partners(books: Books, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return the partners included in a report (companies only), with their stored ``name``."""
    companies = books.partners.filter("is_company").select(*PARTNER_KEY, "name")
    return filter_by_tags(
        filter_by_partners(companies, filters.partner_ids), books, filters.tag_ids
    )


def with_currency_ids(df: DataFrame, books: Books) -> DataFrame:
    """Add ``currency_ids``, the currency filter values that each row matches.

    The array contains 0 (no filter) and the row's ``currency_id``. If that is null, it contains the
    home currency of every company in the row's ledger instead.
    """
    no_filter_sql = f"array({ALL_IDS}L)"
    home_currencies = books.companies.groupBy("ledger").agg(
        expr(
            f"array_union(collect_set(currency_id), {no_filter_sql}) AS home_currency_ids"
        )
    )
    currency_ids_sql = f"""CASE WHEN currency_id IS NULL THEN coalesce(home_currency_ids, {no_filter_sql})
                      WHEN currency_id = {ALL_IDS} THEN {no_filter_sql}
                      ELSE array(currency_id, {ALL_IDS}L) END"""
    return (
        df.join(broadcast_if_small(home_currencies), "ledger", "left")
        .withColumn("currency_ids", expr(currency_ids_sql))
        .drop("home_currency_ids")
    )


def in_currency(df: DataFrame, books: Books, currency_id: int | None) -> DataFrame:
    """Keep rows that match the given currency. Amounts are not converted."""
    if currency_id is None:
        return df
    # The first predicate is implied by the second, but can be pushed down to the scan.
    prefiltered = df.filter(
        col("currency_id").isNull() | (col("currency_id") == currency_id)
    )
    matching = with_currency_ids(prefiltered, books).filter(
        array_contains("currency_ids", currency_id)
    )
    return matching.drop("currency_ids")
