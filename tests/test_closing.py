"""Tests for period-end jobs, archiving and the re-aging audit.

Inputs are synthetic and expected values are calculated by hand.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from duebook import Books
from duebook.audit.jobs import re_aging_audit
from duebook.closing import jobs as closing
from duebook.operators import frames
from duebook.operators.bitmaps import build_id_bitmap, with_membership_flag
from duebook.plans.items import build_aging_items, build_aging_items_staged
from duebook.plans.lines import get_side_or_referenced_lines
from duebook.plans.rules import BASIC_RULES, FILTERED_RULES
from duebook.publishing import archive
from duebook.publishing.jobs import settled_moves_archive
from duebook.sources.tables import StoredTable
from tests import worked_example
from tests.support import (
    assert_same_rows,
    get_output_row_counts,
    records,
    collect_tuples,
    record_scan_row_counts,
    write_tables,
)

ACCOUNTS = records(
    "id internal_type company_id",
    (1, "receivable", 1),
    (2, "payable", 1),
    (3, "liquidity", 1),
    (4, "other", 1),
)
RATES = records(
    "currency_id rate_date rate",
    (1, "2024-01-01", 1),
    (2, "2024-01-01", 2),
    (2, "2024-06-28", "2.5"),
    (2, "2024-07-01", 9),
)


def stored(spark, table_dir, columns):
    latest_version_dir = max(table_dir.glob("v*-full"))
    return sorted(
        collect_tuples(
            spark.read.parquet(str(latest_version_dir)).select(*columns.split())
        )
    )


def test_intercompany_matching_eliminates_amount_common_to_both_sides(
    spark, unruly_dir, tmp_path
):
    def make_line(side, document, amount, line_date="2024-06-01"):
        ledgers = ("north", "coast") if side == "receivable" else ("coast", "north")
        return *ledgers, side, document, amount, line_date, 2

    lines = records(
        "ledger other_ledger side document amount date currency_id",
        *(make_line("receivable", "a-1", 100), make_line("payable", "A 1", "99.99")),
        *(
            make_line("receivable", "b", 40),
            make_line("payable", "b", 40, "2024-07-02"),
        ),
        *(make_line("receivable", "c", -30), make_line("payable", "c", -20)),
        *(make_line("receivable", "d", 7), make_line("payable", "d", 7, None)),
        *(make_line("receivable", "--", 5), make_line("payable", None, 5)),
        *(
            make_line("receivable", "paid", 8),
            make_line("receivable", "paid", -8),
            make_line("Payable", "e", 1),
        ),
    )
    data_dir = write_tables(
        tmp_path / "in", intercompany_lines=lines, currency_rates=RATES
    )
    for input_dir in (unruly_dir, data_dir):
        trades_df = closing.intercompany_matching(spark, input_dir, str(tmp_path))
    assert set(
        collect_tuples(
            trades_df.select("number", "status", "eliminated", "group_eliminated")
        )
    ) == {
        ("A1", "matched", Decimal("99.99"), Decimal("249.975")),
        ("B", "in_transit", 0, 0),
        ("C", "different", -20, -50),
        ("D", "one_sided", 0, 0),
        (None, "unidentified", 0, 0),
    }
    assert stored(spark, tmp_path / "intercompany/entries", "role debit credit") == [
        ("payable", Decimal("79.99"), 0),
        ("receivable", 0, Decimal("79.99")),
    ]
    assert stored(spark, tmp_path / "intercompany/set_aside", "document reason") == [
        ("d", "undated"),
        ("e", "unknown_side"),
    ]


def test_fx_rate_increase_posts_gain_on_receivables_and_loss_on_payables(
    spark, tmp_path
):
    lines = records(
        "id move_id account_id currency_id date amount_residual",
        (1, 1, 1, 2, "2024-03-01", 200),
        (2, 1, 2, 2, "2024-03-01", -40),
        (3, 1, 1, 2, "2023-12-31", 10),
        (4, 1, 1, 1, "2024-03-01", 10),
    )
    data_dir = write_tables(
        tmp_path / "in",
        move_lines=lines,
        moves=[{"id": 1, "state": "posted"}],
        accounts=ACCOUNTS,
        companies=[{"id": 1, "currency_id": 1}],
        currency_rates=RATES,
    )
    revalued_df = closing.fx_revaluation(spark, data_dir, str(tmp_path))
    assert sorted(
        collect_tuples(revalued_df.select("line_id", "deal_amount", "revalued"))
    ) == [
        (1, 100, 250),
        (2, -20, -50),
        (3, None, None),
    ]
    assert stored(
        spark, tmp_path / "revaluation/entries", "account_id role debit credit"
    ) == [
        (1, "receivable", 50, 0),
        (1, "unrealised_gain", 0, 50),
        (2, "payable", 0, 10),
        (2, "unrealised_loss", 10, 0),
    ]
    assert stored(spark, tmp_path / "revaluation/set_aside", "line_id") == [(3,)]


def test_cash_basis_prorates_revenue_and_tax_and_ignores_credit_notes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=ACCOUNTS,
        moves=records(
            "id state move_type",
            (1, "posted", "out_invoice"),
            (2, "posted"),
            (3, "posted"),
        ),
        move_lines=records(
            "id move_id account_id debit credit date",
            *(
                (1, 1, 1, 120, 0),
                (2, 1, 4, 0, 60),
                (3, 1, 4, 0, 40),
                (4, 1, None, 0, 20),
            ),
            *(
                (5, 2, 1, 0, 30, "2024-02-10"),
                (6, 2, 3, 30, 0),
                (7, 3, 1, 0, 90, "2024-03-10"),
            ),
        ),
        reconciliations=records(
            "debit_move_id credit_move_id amount", (1, 5, 30), (1, 7, 90)
        ),
    )
    assert set(collect_tuples(closing.cash_basis_restatement(spark, data_dir))) == {
        ("north", "receivable", date(2024, 2, 1), 4, 1, 25.0),
        ("north", "receivable", date(2024, 2, 1), None, 1, 5.0),
    }


def test_re_aging_audit_detects_deleted_and_reinserted_line(spark, tmp_path):
    line = {"move_id": 1, "account_id": 1, "amount_residual": 50}
    base_change = {
        **line,
        "line_id": 1,
        "changed_at": datetime(2024, 7, 15, tzinfo=UTC),
    }
    changes = records(
        "change_id op date_maturity",
        *((4, "update", None), (1, "delete", None), (2, "insert", "2024-07-01")),
        *(
            (2, "insert", "2024-07-01"),
            (3, "update", "2024-06-01"),
            (5, "update", "2025-01-01"),
        ),
    )
    data_dir = write_tables(
        tmp_path,
        accounts=ACCOUNTS,
        moves=[{"id": 1, "state": "posted"}],
        move_lines=[{**line, "id": 1, "date_maturity": "2024-01-01"}],
        line_changes=[{**base_change, **change} for change in changes],
    )
    findings_df = re_aging_audit(spark, data_dir).select(
        "change_id", "old_bucket", "new_bucket", "times"
    )
    assert sorted(collect_tuples(findings_df)) == [(2, 5, 1, 1), (4, 2, None, 2)]


def test_archives_only_fully_settled_chains_and_failed_run_leaves_output_unchanged(
    spark, tmp_path, monkeypatch
):
    # Moves 1 and 2 settle each other. Move 3 is also settled, but by move 4, which partially
    # pays move 5.
    amounts = {
        1: (10, 0, 0),
        2: (0, 10, 0),
        3: (10, 0, 0),
        4: (0, 15, 0),
        5: (10, 0, 5),
    }
    data_dir = write_tables(
        tmp_path / "in",
        accounts=ACCOUNTS,
        moves=records(
            "id state move_type", *((n, "posted", "out_invoice") for n in range(1, 7))
        ),
        move_lines=records(
            "id move_id account_id date debit credit amount_residual",
            *((n, n, 1, "2023-01-01", *amounts[n]) for n in amounts),
        ),
        reconciliations=records(
            "debit_move_id credit_move_id amount",
            (1, 2, 5),
            (1, 2, 5),
            (3, 4, 10),
            (5, 4, 5),
        ),
    )
    moves_df = settled_moves_archive(spark, data_dir, str(tmp_path)).drop("ledger")
    assert sorted(collect_tuples(moves_df)) == [
        *((1, "archive", 1, 2), (2, "archive", 1, 0)),
        *((3, "live", 1, 1), (4, "live", 1, 0), (5, "live", 1, 1), (6, "live", 0, 0)),
    ]

    monkeypatch.setattr(archive, "_archivable", lambda lines, *_: lines)
    with pytest.raises(archive.ArchiveError, match="would change the aging"):
        settled_moves_archive(spark, data_dir, str(tmp_path))
    books = Books.from_folder(spark, data_dir)
    live, archived = (
        archive.open_store(books, f"{tmp_path}/parted", store)
        for store in ("live", "archive")
    )
    assert sorted(collect_tuples(archived.moves.select("move_id"))) == [(1,), (2,)]
    for name in ("moves", "move_lines", "reconciliations"):
        assert_same_rows(
            live.table(name).union(archived.table(name)), books.table(name)
        )


def test_archive_writes_tables_without_shuffle(
    spark, unruly_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_row_counts = []
    original_replace = StoredTable.replace

    def spy_replace(table, df, partition_by=()):
        df.collect()
        shuffle_row_counts.append(sum(get_output_row_counts(df, "Exchange")))
        original_replace(table, df, partition_by)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    settled_moves_archive(session, unruly_dir, str(tmp_path))
    assert shuffle_row_counts == [0, 0, 0, 0]
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_archive_reuses_scans_across_sides_reconciliation_ends_and_reports(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = worked_example.build_tables()
    revenue_lines = (
        {"id": n, "move_id": 1, "account_id": 99} for n in range(1000, 1500)
    )
    tables["move_lines"] = [*tables["move_lines"], *revenue_lines]
    tables["moves"] = [
        *tables["moves"],
        *({"id": n, "state": "posted"} for n in range(900, 999)),
    ]
    data_dir = write_tables(tmp_path / "in", **tables)
    scan_row_counts = record_scan_row_counts(session, monkeypatch)
    settled_moves_archive(session, data_dir, str(tmp_path))
    # Allow three scans of move_lines, three of its live copy, and four in total of moves and its
    # live copy.
    assert 0 < sum(row_count >= 500 for row_count in scan_row_counts) <= 6
    assert 0 < sum(99 <= row_count < 500 for row_count in scan_row_counts) <= 4


def write_edge_case_books(folder, repeated_line_settles):
    """Write input tables with a duplicate line (ID 5) and malformed reconciliations.

    The reconciliations cover null, unknown and swapped line IDs, a line reconciled with itself,
    and a receivable reconciled with a payable.
    """
    lines = records(
        "id move_id account_id debit credit amount_residual",
        *(
            (1, 1, 1, 10, 0, 0),
            (2, 2, 1, 0, 10, 0),
            (3, 3, 2, 0, 7, 0),
            (4, 4, 2, 7, 0, 0),
        ),
        *(
            (5, 5, 1, 4, 0, 0),
            (5, 5, 1, 4, 0, 0),
            (6, 6, 1, 0, 4, 0),
            (7, None, 2, 3, 0, 0),
        ),
        *((8, 8, 1, 5, 0, 0), (9, 9, 2, 0, 5, 0), (10, 10, None, None, None, 0)),
    )
    return write_tables(
        folder,
        accounts=ACCOUNTS,
        moves=records("id state", *((n, "posted") for n in range(1, 11))),
        move_lines=[{**line, "date": "2023-01-01"} for line in lines],
        reconciliations=records(
            "debit_move_id credit_move_id amount",
            *(
                (1, 2, 5),
                (1, 2, 5),
                (2, 1, 3),
                (4, 3, 7),
                (4, None, None),
                (None, None, 1),
            ),
            *((5, 6, repeated_line_settles), (7, 99, 1), (8, 9, 5), (10, 10, 2)),
        ),
    )


def test_staged_aging_items_match_per_report_items_on_edge_cases(spark, tmp_path):
    books = Books.from_folder(
        spark, write_edge_case_books(tmp_path, repeated_line_settles=4)
    )
    for rules, items_df in zip(
        (BASIC_RULES, FILTERED_RULES),
        build_aging_items_staged(books, BASIC_RULES, FILTERED_RULES),
    ):
        assert_same_rows(items_df, build_aging_items(books, rules))


def test_dangling_reconciliation_keeps_chain_live(spark, tmp_path):
    data_dir = write_edge_case_books(tmp_path / "in", repeated_line_settles=None)
    moves_df = settled_moves_archive(spark, data_dir, str(tmp_path)).drop("ledger")
    assert sorted(collect_tuples(moves_df)) == [
        *(
            (1, "archive", 1, 2),
            (2, "archive", 1, 1),
            (3, "live", 1, 0),
            (4, "live", 1, 2),
        ),
        *((5, "live", 2, 4), (6, "live", 1, 0), (7, "live", 0, 0), (8, "live", 1, 1)),
        *((9, "live", 1, 0), (10, "archive", 1, 1)),
    ]


def test_side_or_referenced_lines_preserve_duplicates_without_fan_out_or_shuffle(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_tables(
        tmp_path,
        accounts=[*ACCOUNTS, *ACCOUNTS, {"id": None, "internal_type": "payable"}],
        move_lines=records(
            "id account_id ledger",
            *((1, 1), (1, 1), (1, 4), (2, 2), (None, 2), (3, 4), (3, 4), (4, None)),
            *((5, 4), (6, None), (7, 1, "south"), (8, 1, None)),
        ),
        reconciliations=records("debit_move_id", (2,), (3,), (3,), (4,), (99,)),
    )
    books = Books.from_folder(session, data_dir)
    referenced_ids_df = books.reconciliations.selectExpr(
        "ledger", "debit_line_id AS id"
    )
    lines_df = get_side_or_referenced_lines(books, referenced_ids_df).select(
        "id", "is_named"
    )
    assert [tuple(row) for row in lines_df.collect()] == [
        *(
            (1, False),
            (1, False),
            (2, True),
            (None, False),
            (3, True),
            (3, True),
            (4, True),
        )
    ]
    assert not get_output_row_counts(lines_df, "Exchange")


def test_staged_aging_items_match_per_report_items(spark, unruly_dir):
    books = Books.from_folder(spark, unruly_dir)
    for rules, items_df in zip(
        (BASIC_RULES, FILTERED_RULES),
        build_aging_items_staged(books, BASIC_RULES, FILTERED_RULES),
    ):
        assert_same_rows(items_df, build_aging_items(books, rules))


@pytest.mark.parametrize("max_broadcast", [0, 2**20])
def test_id_bitmap_membership_is_exact(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast)
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**40, 2**63 - 1]
    rows = [(ledger, n) for ledger in "ab" for n in ids]
    all_df, members_df = (
        spark.createDataFrame(r, "ledger string, id long") for r in (rows, rows[::2])
    )
    bitmap_df = frames.pin_as_table(build_id_bitmap(members_df, "ledger", "id"))
    flagged_df = with_membership_flag(all_df, "id", bitmap_df, "is_member")
    assert set(collect_tuples(flagged_df)) == {
        (*r, r in rows[::2] and r[1] is not None) for r in rows
    }
