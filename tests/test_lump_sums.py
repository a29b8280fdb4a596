"""Tests for lump-sum matching: amounts match exactly and results do not depend on data volume."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

from duebook.matching.jobs import receipt_subset_matching
from tests.support import query, records, write_tables


def check_matches(spark, data_dir):
    lines = query(
        data_dir, "SELECT ledger, line_id, partner_id, amount_residual FROM open_money"
    )
    residuals = {
        (line["ledger"], line["partner_id"], line["line_id"]): line["amount_residual"]
        for line in lines
    }
    matched_totals = Counter()
    rows = receipt_subset_matching(spark, str(data_dir)).collect()
    receipts = {
        (row.ledger, row.partner_id, row.receipt_line_id): -row.receipt_open
        for row in rows
    }
    assert receipts == {key: amount for key, amount in residuals.items() if amount < 0}
    matches = [row for row in rows if row.debt_line_id is not None]
    for match in matches:
        assert (
            residuals.pop((match.ledger, match.partner_id, match.debt_line_id))
            == match.amount
            > 0
        )
        matched_totals[
            match.ledger, match.partner_id, match.receipt_line_id
        ] += match.amount
    for receipt_key, amount in matched_totals.items():
        assert residuals.pop(receipt_key) == -amount

    unmatched = {
        (*key[:2], amount) for key, amount in residuals.items() if key[1] is not None
    }
    assert not any(
        (ledger, partner, -amount) in unmatched for ledger, partner, amount in unmatched
    )
    return rows


def test_matches_are_exact_on_sample_ledgers(spark, samples):
    outcomes = {row.outcome for row in check_matches(spark, samples / "sf0.01")}
    assert outcomes == {
        "quoted",
        "equal",
        "due_month",
        "run",
        "no_match",
        "no_customer",
    }


def test_matches_are_exact_on_edge_case_ledgers(spread_spark, unruly_dir):
    assert "equal" in {row.outcome for row in check_matches(spread_spark, unruly_dir)}


def test_matched_subsets_are_independent_of_customer_debt_count(spread_spark, tmp_path):
    # The debts are powers of two, so exactly one subset sums to each receipt. The extra debts are
    # dated between them, and each is larger than their combined total.
    receipt_cases = {
        100: ("quoted", {2, 9}, "for inv/2 and INV/9"),
        101: ("quoted", {3, 10}, "INV/3 INV/4 INV/10"),
        102: ("equal", {4}, None),
        103: ("due_month", {5, 8}, None),
        104: ("run", {0, 1}, None),
        105: ("run", {11, 12, 13}, None),
        106: ("no_match", {6, 7}, None),
    }
    start_date = date(2024, 1, 1)
    lines = []
    for n_extra in (5, 33, 5000):
        due_dates = {5: "2024-09-01", 8: "2024-09-30"}
        rows = [
            (n, start_date + timedelta(2 * n), due_dates.get(n), 2**n, None)
            for n in range(14)
        ]
        rows += [
            (1000 + n, start_date + timedelta(13), None, 2**14 + n, None)
            for n in range(n_extra)
        ]
        rows += [
            (
                n,
                start_date + timedelta(40),
                None,
                -sum(2**debt_id for debt_id in debt_ids),
                ref,
            )
            for n, (_, debt_ids, ref) in receipt_cases.items()
        ]
        lines += records(
            "ledger account_id partner_id move_id id date date_maturity amount_residual ref",
            *((f"with {n_extra}", 1, 1, row[0], *row) for row in rows),
        )
    ledgers = {line["ledger"] for line in lines}
    data_dir = write_tables(
        tmp_path,
        accounts=[
            {"ledger": ledger, "id": 1, "internal_type": "receivable"}
            for ledger in ledgers
        ],
        moves=[
            {**line, "name": f"INV/{line['id']}", "state": "posted"} for line in lines
        ],
        move_lines=lines,
    )
    actual = defaultdict(set)
    for row in check_matches(spread_spark, data_dir):
        actual[row.ledger, row.receipt_line_id, row.outcome].add(row.debt_line_id)
    assert actual == {
        (ledger, receipt_id, outcome): {None} if outcome == "no_match" else debt_ids
        for ledger in ledgers
        for receipt_id, (outcome, debt_ids, _) in receipt_cases.items()
    }
