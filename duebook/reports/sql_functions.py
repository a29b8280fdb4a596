"""The eight aging reports as SQL table functions.

After calling :func:`install_sql_functions`, a report can be used in any ``FROM`` clause::

    SELECT ledger, sum(balance)
    FROM payable_summary_filtered(array('north'), 30, DATE '2024-06-30', tag_ids => array(101))
    GROUP BY ledger

The arguments match those of :mod:`duebook.reports.aging`, with arrays for lists and ``array('*')``
for all ledgers. As with any table, row order is undefined without an ``ORDER BY``.

Items and partners come from temporary views over the same DataFrames that the Python reports use;
the functions only apply the call's arguments to them. Spark inlines each call, so literal arguments
are constant-folded and min/max bounds on ledger and partner are pushed down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.buckets import AMOUNT_COLUMNS, BUCKET_COLUMNS
from duebook.functions.text import display_name
from duebook.plans.filters import ALL_IDS, get_reported_partners
from duebook.plans.items import build_aging_items, build_aging_items_by_currency
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES, ReportRules
from duebook.reports.aging import ALL_LEDGERS, DETAIL_COLUMNS, SUMMARY_COLUMNS
from duebook.reports.requests import (
    ITEM_IS_REQUESTED,
    PARTNER_IS_REQUESTED,
    TAG_IS_REQUESTED,
    filterable_items,
    is_among,
    with_partner_tags,
)
from duebook.sources.books import Books

_BASIC_TEMPLATE_PARAMS = {
    "suffix": "",
    "filters": "partner_ids ARRAY<BIGINT> DEFAULT NULL",
    "item_test": PARTNER_IS_REQUESTED,
    "partner_test": PARTNER_IS_REQUESTED,
}
_FILTERED_TEMPLATE_PARAMS = {
    "suffix": "_filtered",
    "filters": """partner_ids ARRAY<BIGINT> DEFAULT NULL, tag_ids ARRAY<BIGINT> DEFAULT NULL,
        account_ids ARRAY<BIGINT> DEFAULT NULL, depot_ids ARRAY<BIGINT> DEFAULT NULL,
        currency_id BIGINT DEFAULT NULL""",
    "item_test": f"{ITEM_IS_REQUESTED} AND in_currency = coalesce(currency_id, {ALL_IDS})",
    "partner_test": f"{PARTNER_IS_REQUESTED} AND {TAG_IS_REQUESTED}",
}

# The requested ledger names, trimmed. A lambda would be simpler but would prevent constant folding.
_REQUESTED_LEDGERS_SQL = r"""split(trim(array_join(
    CASE WHEN size(ledgers) > 0 AND width >= 0 AND as_of IS NOT NULL THEN ledgers
         ELSE raise_error('a report needs ledgers, a width from 0 and a date') END,
    '\n')), ' *\n *')"""
# The entries of that list that match the current row's ledger, including wildcards.
_MATCHING_ENTRIES_SQL = (
    f"filter({_REQUESTED_LEDGERS_SQL}, listed -> listed IN (ledger, '{ALL_LEDGERS}'))"
)
_LEDGER_IS_REQUESTED = f"(array_contains({_REQUESTED_LEDGERS_SQL}, '{ALL_LEDGERS}') OR {is_among('ledger', _REQUESTED_LEDGERS_SQL)})"

# The final join uses a struct join key; see duebook.operators.frames.join_skewed for the reason.
_CREATE_FUNCTION_TEMPLATE = """
    CREATE OR REPLACE TEMPORARY FUNCTION {side}_{shape}{suffix}(
        ledgers ARRAY<STRING>, width INT, as_of DATE, {filters})
    RETURNS TABLE
    RETURN
    WITH requested AS (
        SELECT *, datediff(as_of, date) AS days
        FROM duebook_{side}_items{suffix}
        WHERE {ledger_test} AND {item_test}
    ), aged AS (
        SELECT *, CASE WHEN days < 0 THEN 0
                       WHEN days <= width THEN 1
                       WHEN days <= width * 2L THEN 2
                       WHEN days <= width * 3L THEN 3
                       WHEN days <= width * 4L THEN 4
                       WHEN days IS NOT NULL THEN 5 END AS bucket
        FROM requested
    ), partners AS (
        SELECT struct(ledger, partner_id) AS partner, partner_name, {entries} AS entries
        FROM duebook_partners{suffix}
        WHERE {ledger_test} AND {partner_test}
    )
    SELECT ledger, {columns}
    FROM ({figures}) JOIN partners ON partner = struct(ledger, partner_id)
    LATERAL VIEW explode(entries) AS entry
"""


def install_sql_functions(books: Books) -> None:
    """Register the eight functions over ``books`` in this session, replacing existing ones."""
    partners = get_reported_partners(books).withColumn(
        "partner_name", display_name("name")
    )
    partners.createOrReplaceTempView("duebook_partners")
    with_partner_tags(partners, books).createOrReplaceTempView(
        "duebook_partners_filtered"
    )
    for rule in BASIC_RULES:
        _register_table_functions(
            rule.side, _BASIC_TEMPLATE_PARAMS, _build_basic_items(books, rule)
        )
    for rule in FILTERED_RULES:
        _register_table_functions(
            rule.side, _FILTERED_TEMPLATE_PARAMS, filterable_items(books, [rule])
        )


def _build_basic_items(books: Books, rule: ReportRules) -> DataFrame:
    """Build the aging items for a basic report.

    Rules with a counterpart predicate use the per-currency plan, because the ledger filter is only
    pushed down to the counterpart scan when reconciliation legs are netted first.
    """
    if not rule.counterpart_test:
        return build_aging_items(books, [rule])
    return build_aging_items_by_currency(books, [rule]).filter(
        f"currency_id = {ALL_IDS}"
    )


def _register_table_functions(
    side: str, template_params: dict[str, str], items: DataFrame
) -> None:
    items.createOrReplaceTempView(f"duebook_{side}_items{template_params['suffix']}")
    ledger_params = {
        "entries": _MATCHING_ENTRIES_SQL,
        "ledger_test": _LEDGER_IS_REQUESTED,
    }
    for shape_params in _get_report_shape_params():
        items.sparkSession.sql(
            _CREATE_FUNCTION_TEMPLATE.format(
                side=side, **ledger_params, **template_params, **shape_params
            )
        )


def _get_report_shape_params() -> list[dict[str, str]]:
    amount_exprs = [
        f"if(bucket = {bucket}, balance, 0)" for bucket in range(len(BUCKET_COLUMNS))
    ] + ["balance"]
    detail_exprs = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(amount_exprs, AMOUNT_COLUMNS)
    )
    sum_exprs = ", ".join(
        f"sum({expr}) AS {name}" for expr, name in zip(amount_exprs, AMOUNT_COLUMNS)
    )
    return [
        {
            "shape": "detail",
            "columns": ", ".join(DETAIL_COLUMNS),
            "figures": f"SELECT ledger, partner_id, days, date, ref, {detail_exprs} FROM aged",
        },
        {
            "shape": "summary",
            "columns": ", ".join(SUMMARY_COLUMNS),
            "figures": f"SELECT ledger, partner_id, {sum_exprs} FROM aged GROUP BY ledger, partner_id",
        },
    ]
