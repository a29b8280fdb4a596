"""Tests for the eight aging reports, covering hand-calculated results and invariants."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import duebook
from duebook import ALL_LEDGERS, Books
from duebook.functions.buckets import AMOUNT_COLUMNS, BUCKET_COLUMNS
from duebook.reports import jobs
from tests.support import assert_same_rows, collect_tuples

CLOSE_DATE = date(2024, 6, 30)
REPORT_NAME_TEMPLATES = [
    "receivable_{}",
    "payable_{}",
    "receivable_{}_filtered",
    "payable_{}_filtered",
]


def run_report(name, books, ledgers="north", width=30, as_of=CLOSE_DATE, **filters):
    return getattr(duebook, name)(books, ledgers, width, as_of, **filters)


def to_decimals(*amounts):
    return tuple(Decimal(str(amount)) for amount in amounts)


@pytest.mark.parametrize(
    "name, expected",
    {
        "receivable_summary": [
            (1, "ACME", 1, 6, 24, 96, 384, 512, 1023),
            (2, "BIRCH", 50, -100, 400, 0, 0, 0, 350),
            (3, "CEDAR", -20, -49.99, 0, 0, 0, 0, -60.99),
            (7, "GALE", 0, 0, 0, 0, 0, 0, 0),
        ],
        "receivable_summary_filtered": [
            (1, "ACME", 1, 6, 24, 96, 384, 512, 1023),
            (2, "BIRCH", 50, -90, 400, 0, 0, 0, 360),
            (3, "CEDAR", 0, -19.99, 0, 70, 0, 0, 59.01),
            (7, "GALE", 0, 0, 0, 0, 0, 0, 0),
        ],
        "payable_summary": [(4, "DELTA", 0, 0, -80, 0, 160, 5, 85)],
        "payable_summary_filtered": [(4, "DELTA", 0, 40, -80, 0, 160, 5, 125)],
    }.items(),
)
def test_summaries_return_expected_rows_in_order(example, name, expected):
    result = run_report(name, example)
    assert collect_tuples(result) == [
        ("north", *row[:2], *to_decimals(*row[2:])) for row in expected
    ]
    assert {dtype for column, dtype in result.dtypes if column in AMOUNT_COLUMNS} == {
        "decimal(30,4)"
    }


_ACME_REFS = " ".join(f"M{number}" for number in range(1, 11))


@pytest.mark.parametrize(
    "name, refs",
    {
        "receivable_detail": f"{_ACME_REFS} M17 M16 M18 L14 L16 M30 L31 M13 L12 M11",
        "receivable_detail_filtered": f"{_ACME_REFS} M17 M18 L16 M15 M30 L31 M13 L12 M11",
        "payable_detail": "L21 M20 M25",
        "payable_detail_filtered": "L22 L21 M20 M25",
    }.items(),
)
def test_details_are_sorted_by_stored_name_then_date_descending(example, name, refs):
    result = run_report(name, example)
    assert [row.ref for row in result.collect()] == refs.split()
    assert {dtype for column, dtype in result.dtypes if column in AMOUNT_COLUMNS} == {
        "decimal(20,4)"
    }


@pytest.mark.parametrize(
    "side, filters, balances",
    [
        ("receivable", {"partner_ids": [0, 2]}, {2: 360}),
        ("receivable", {"partner_ids": []}, {}),
        ("receivable", {"tag_ids": [100, 101]}, {1: 1023, 2: 360}),
        ("receivable", {"account_ids": [11, None]}, {2: 50}),
        ("receivable", {"depot_ids": [2]}, {2: 310, 3: -20, 7: -25}),
        ("receivable", {"depot_ids": [9]}, {2: -90, 3: -20, 7: -25}),
        ("receivable", {"currency_id": 1}, {1: 1023, 2: 60, 3: 59.01, 7: 0}),
        ("receivable", {"currency_id": 2}, {2: 300}),
        (
            "receivable",
            {
                "partner_ids": 0,
                "tag_ids": [0],
                "account_ids": (0,),
                "depot_ids": [0, 2],
                "currency_id": 0,
            },
            {1: 1023, 2: 360, 3: 59.01, 7: 0},
        ),
        ("payable", {"tag_ids": [100]}, {}),
        ("payable", {"account_ids": 20}, {4: 85}),
        ("payable", {"depot_ids": [2]}, {4: -35}),
        ("payable", {"currency_id": 1}, {4: 85}),
        ("payable", {"currency_id": 2}, {4: 40}),
    ],
)
def test_filters(example, side, filters, balances):
    rows = run_report(f"{side}_summary_filtered", example, **filters).collect()
    assert {row.partner_id: row.balance for row in rows} == dict(
        zip(balances, to_decimals(*balances.values()))
    )


def test_zero_width_fills_only_not_due_due_today_and_oldest_buckets(example):
    row = run_report("receivable_summary", example, width=0, partner_ids=[1]).first()
    assert tuple(row[name] for name in BUCKET_COLUMNS) == to_decimals(
        1, 2, 0, 0, 0, 1020
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"ledgers": None},
        {"ledgers": []},
        {"ledgers": " "},
        {"width": None},
        {"width": -1},
        {"width": "30"},
        {"as_of": None},
        {"as_of": datetime(2024, 6, 30, 23)},
    ],
)
@pytest.mark.parametrize("name", ["payable_detail", "receivable_summary_filtered"])
def test_missing_and_malformed_arguments_are_rejected(example, name, arguments):
    with pytest.raises(ValueError):
        run_report(name, example, **arguments)


@pytest.fixture(scope="module")
def unruly(spark, unruly_dir):
    return Books.from_folder(spark, unruly_dir)


@pytest.mark.parametrize("variant", REPORT_NAME_TEMPLATES)
def test_summary_equals_aggregated_detail(unruly, variant):
    arguments = {"ledgers": ALL_LEDGERS, "width": 61, "as_of": date(2024, 1, 1)}
    detail = run_report(variant.format("detail"), unruly, **arguments)
    totals = detail.groupBy("ledger", "partner_id", "partner_name").agg(
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
    )
    assert_same_rows(run_report(variant.format("summary"), unruly, **arguments), totals)


def test_as_of_and_width_change_buckets_without_filtering_rows(unruly):
    early_df = run_report("receivable_detail", unruly, width=7, as_of=date(2000, 1, 1))
    invariant_columns = ["partner_id", "date", "ref", "balance"]
    assert collect_tuples(early_df.select(invariant_columns)) == collect_tuples(
        run_report("receivable_detail", unruly).select(invariant_columns)
    )
    for row in early_df.collect():
        assert sum(row[name] for name in BUCKET_COLUMNS) == (
            0 if row.date is None else row.balance
        )


@pytest.mark.parametrize("name", ["payable_detail", "receivable_summary"])
def test_ledger_list_concatenates_reports_in_list_order(unruly, name):
    north, coast = (
        collect_tuples(run_report(name, unruly, ledger))
        for ledger in ("north", "coast")
    )
    assert (
        collect_tuples(run_report(name, unruly, " north,coast , closed,north"))
        == north + coast + north
    )


@pytest.mark.parametrize("job", [jobs.multi_ledger_report, jobs.detail_print_order])
def test_numbered_reports_are_sorted_by_position(spread_spark, unruly_dir, job):
    positions = [
        (row.asDict().get("ledger"), row.position)
        for row in job(spread_spark, unruly_dir).collect()
    ]
    assert positions == sorted(set(positions))
