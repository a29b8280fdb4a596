"""Tests that reports run through SQL functions or a request table match the Python API."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import duebook
from duebook import Books, install_sql_functions
from duebook.reports import jobs
from tests.support import assert_same_rows, collect_tuples, write_tables
from tests.worked_example import build_tables


@pytest.fixture(scope="module")
def installed(spark, unruly_dir):
    books = Books.from_folder(spark.newSession(), unruly_dir)
    install_sql_functions(books)
    return books


@pytest.mark.parametrize(
    "name, filters",
    [
        ("receivable_detail", {}),
        ("receivable_summary", {"partner_ids": [0, 1, 4]}),
        ("payable_detail", {"partner_ids": [0]}),
        ("payable_summary", {"partner_ids": []}),
        (
            "receivable_detail_filtered",
            {"tag_ids": [1, 101], "depot_ids": [0, 2], "currency_id": 3},
        ),
        (
            "receivable_summary_filtered",
            {"account_ids": [1, 8], "depot_ids": [1, 6], "currency_id": 0},
        ),
        ("payable_detail_filtered", {"partner_ids": [1, 2], "depot_ids": []}),
        (
            "payable_summary_filtered",
            {"tag_ids": [0], "account_ids": [0], "currency_id": 1},
        ),
    ],
)
def test_sql_function_matches_python_report(installed, name, filters):
    named_args = "".join(
        f", {key} => {value}".replace("[", "array(").replace("]", ")")
        for key, value in filters.items()
    )
    actual = installed.spark.sql(
        f"SELECT * FROM {name}(array('coast', ' north', 'coast'), 45, DATE '2024-05-31'{named_args})"
    )
    expected = getattr(duebook, name)(
        installed, "coast,north,coast", 45, date(2024, 5, 31), **filters
    )
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "arguments",
    [
        "NULL, 30, current_date()",
        "array('*'), -1, current_date()",
        "array('*'), 30, NULL",
    ],
)
def test_sql_function_rejects_invalid_arguments(installed, arguments):
    with pytest.raises((PySparkException, Py4JJavaError), match="a report needs"):
        installed.spark.sql(f"SELECT * FROM payable_summary({arguments})").collect()


def test_reinstalling_replaces_sql_functions(spark, unruly_dir, example_dir):
    session = spark.newSession()
    for data_dir in (unruly_dir, example_dir):
        install_sql_functions(Books.from_folder(session, data_dir))
    balances = session.sql(
        "SELECT balance FROM payable_summary(array('*'), 30, current_date())"
    )
    assert collect_tuples(balances) == [(85,)]


def test_invalid_requests_are_rejected_with_reason(spark, tmp_path):
    valid = {
        "side": "payable",
        "ledgers": ["north"],
        "width": 2**31 - 1,
        "report_date": "2024-06-30",
    }
    invalid_cases = [
        ({"side": None}, "unknown_side"),
        ({"side": "Payable"}, "unknown_side"),
        ({"width": None}, "no_width"),
        ({"width": -1}, "negative_width"),
        ({"report_date": None}, "no_report_date"),
        ({"ledgers": None}, "no_ledgers"),
        ({"ledgers": []}, "no_ledgers"),
    ]
    requests = [
        {**valid, **overrides, "request_id": i}
        for i, (overrides, _) in enumerate(invalid_cases)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        **build_tables(),
        report_requests=[*requests, {**valid, "request_id": 99}],
    )
    results = jobs.report_request_batch(spark, data_dir, str(tmp_path / "out"))
    assert collect_tuples(results.select("request_id", "intv1", "balance")) == [
        (99, 125, 125)
    ]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected_requests/*").orderBy(
        "request_id"
    )
    assert [row.reason for row in rejected.collect()] == [
        reason for _, reason in invalid_cases
    ]
