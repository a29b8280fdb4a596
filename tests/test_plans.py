"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

import duebook
from duebook import Books, catalog
from duebook.credit import jobs as credit
from duebook.drilldown import jobs as drilldown
from duebook.publishing.warehouse import write_bucketed_tables
from tests import worked_example
from tests.support import get_output_row_counts, records, collect_tuples, write_tables

CLOSE_DATE = date(2024, 6, 30)
REPORTS = [
    name for name in duebook.__all__ if name.startswith(("receivable", "payable"))
]


@pytest.fixture(scope="module")
def large(spark, unruly_dir):
    """Return books in a session with auto-broadcast disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Books.from_folder(session, unruly_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan: str, table: str = r"\w+") -> list[str]:
    return re.findall(rf"FileScan .*/{table}(?:\.parquet)?\].*", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_broadcast_only_fixed_size_tables(
    large, unruly_dir, plan_of, name
):
    plan = plan_of(catalog.jobs()[name](large.spark, unruly_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    # A single-partition exchange is allowed only for collecting the pages of a fixed-size bitmap.
    assert not re.search(r"SinglePartition.*\n(?!.*collect_list\(struct\(page)", plan)
    broadcast_tables = re.findall(r"BroadcastExchange(?s:.*?)/(\w+)\.parquet", plan)
    assert broadcast_tables and set(broadcast_tables) <= {
        "accounts",
        "companies",
        "depots",
    }


@pytest.mark.parametrize(
    "name, times", [("payable_summary", 1), ("receivable_summary_filtered", 2)]
)
def test_small_books_are_rescanned_only_for_counterparts(
    spark, unruly_dir, plan_of, name, times
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_of(catalog.jobs()[name](session, unruly_dir))
    assert [len(find_file_scans(plan, table)) for table in ("move_lines", "moves")] == [
        times,
        1,
    ]


def test_disabled_filters_do_not_scan_lookup_tables(large, plan_of):
    plan = plan_of(duebook.receivable_detail_filtered(large, "north", 30, CLOSE_DATE))
    assert not find_file_scans(plan, "(partner_tags|companies|depots)")


def test_summary_prunes_text_columns_of_lines_and_moves(large, plan_of):
    plan = plan_of(duebook.payable_summary(large, "north", 30, CLOSE_DATE))
    assert not any("ref:" in scan for scan in find_file_scans(plan, "move_lines"))
    assert ["name:" in scan for scan in find_file_scans(plan, "moves")] == [False]


def test_ledger_and_partner_filters_are_pushed_down(large, plan_of):
    plan = plan_of(
        duebook.receivable_summary(large, "north,coast,north", 30, CLOSE_DATE, [1, 2])
    )
    assert all("In(ledger, [coast,north])" in scan for scan in find_file_scans(plan))
    partner_scans = [
        scan for scan in find_file_scans(plan, "move_lines") if "partner_id:" in scan
    ]
    assert partner_scans and all(
        "In(partner_id, [1,2])" in scan for scan in partner_scans
    )


def test_sql_function_ledger_and_partner_filters_are_pushed_down(large, plan_of):
    duebook.install_sql_functions(large)
    for name in REPORTS:
        call = f"{name}(array(' kiosk '), 30, DATE '2024-06-30', array(9, 7))"
        plan = plan_of(large.spark.sql(f"SELECT * FROM {call}"))
        for scan in find_file_scans(
            plan, "(?:move_lines|moves|reconciliations|partners)"
        ):
            assert (
                "GreaterThanOrEqual(ledger,kiosk), LessThanOrEqual(ledger,kiosk)"
                in scan
            )
        partner_scans = [
            scan
            for scan in find_file_scans(plan, "move_lines")
            if "partner_id:" in scan
        ]
        bounds = "GreaterThanOrEqual(partner_id,7), LessThanOrEqual(partner_id,9)"
        assert partner_scans and all(bounds in scan for scan in partner_scans)


def test_only_candidate_item_lines_are_shuffled(large, samples):
    books = Books.from_folder(large.spark, str(samples / "sf0.01"))
    report_df = duebook.receivable_summary(books, "*", 30, CLOSE_DATE)
    assert report_df.collect()
    assert max(get_output_row_counts(report_df, "Exchange")) < 0.2 * books.lines.count()


def test_cross_account_and_orphaned_reconciliations_are_netted(large, tmp_path):
    tables = worked_example.build_tables()
    extra_reconciliations = records(
        "debit_move_id credit_move_id amount", (1, 22, 3), (1, 99, 5)
    )
    tables["reconciliations"] += extra_reconciliations
    data_dir = write_tables(tmp_path, **tables)
    detail_df = duebook.receivable_detail(
        Books.from_folder(large.spark, data_dir), "*", 30, CLOSE_DATE
    )
    assert collect_tuples(
        detail_df.filter("partner_id = 4").select("ref", "balance")
    ) == [("L22", 3)]
    netted_df = drilldown.net_payments(large.spark, data_dir).filter("line_id = 99")
    assert collect_tuples(netted_df) == [("north", 99, "receivable", 0, 5, 5)]


def test_top_overdue_partners_applies_partial_limit_before_shuffle(
    large, unruly_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(credit.top_overdue_partners(large.spark, unruly_dir)),
    )


def test_bucketed_books_give_same_report_without_shuffling_lines_or_moves(
    large, plan_of, tmp_path
):
    bucketed_books = write_bucketed_tables(large, str(tmp_path), buckets=8)
    unbucketed_df, bucketed_df = (
        duebook.receivable_detail(books, "*", 30, CLOSE_DATE)
        for books in (large, bucketed_books)
    )
    bucketed_plan = plan_of(bucketed_df)
    large_scans = find_file_scans(bucketed_plan, "(?:move_lines|moves|reconciliations)")
    assert ["Bucketed: true" in scan for scan in large_scans] == [True] * 4
    # Expected shuffles: the applied sums, the items (to join moves, then partners) and partners.
    assert bucketed_plan.count("Exchange hash") == 4
    assert collect_tuples(bucketed_df) == collect_tuples(unbucketed_df)
