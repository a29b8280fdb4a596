"""Invariant and hand-calculated tests for the history, audit and credit jobs.

These checks are independent of the jobs' reference SQL.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from duebook import catalog
from tests.support import query, records, collect_tuples, write_tables

JOBS = catalog.jobs()
JUNE, CLOSE = date(2024, 6, 1), date(2024, 6, 30)

# Synthetic data. Partner 1 is invoiced 100 in May 2023, pays 60 ten days late and never pays the
# rest; the stored residual is stale and off by 1. It also submits a vendor bill of 30 twice and
# holds an advance of 10.
# Partner 2 is invoiced 10 nine times and 500 once, all on the close date under one invoice number.
_LINES = records(
    """id move_id account_id partner_id date date_maturity debit credit amount_residual ref
    created_at""",
    (
        1,
        1,
        1,
        1,
        "2023-05-01",
        "2023-05-31",
        100,
        0,
        41,
        None,
        datetime(2023, 6, 9, tzinfo=UTC),
    ),
    (2, 2, 1, 1, "2023-06-10", None, 0, 60, 0),
    (3, 3, 2, 1, "2024-06-01", "2024-07-01", 0, 30, -30, "b-7"),
    (4, 4, 2, 1, "2024-06-20", "2024-07-20", 0, 30, -30, "B7"),
    (5, 5, 2, 1, "2024-06-25", None, 10, 0, 10),
    (6, 6, 1, 1, "2024-06-25", None, 0, 4, -4),
    *((10 + n, 7, 1, 2, CLOSE, "2024-07-30", 10, 0, 10) for n in range(9)),
    (19, 8, 1, 2, CLOSE, "2024-07-30", 500, 0, 500),
    *(
        (20 + n, n, 3, None, None, None, debit, 0, 0)
        for n, debit in ((2, 60), (3, 30), (4, 30))
    ),
    *(
        (20 + n, n, 3, None, None, None, 0, credit, 0)
        for n, credit in ((1, 100), (5, 10), (7, 90))
    ),
)
_BOOKS = {
    "move_lines": _LINES,
    "moves": records(
        "id state move_type name",
        *((1, "posted", "out_invoice", "INV/1"), (2, "posted", "entry")),
        *((3, "posted", "in_invoice"), (4, "posted", "in_invoice")),
        *((5, "posted", "entry"), (6, "draft", "entry")),
        *(
            (7, "posted", "out_invoice", "INV/4"),
            (8, "posted", "out_invoice", "INV/04"),
        ),
    ),
    "accounts": records(
        "id internal_type", (1, "receivable"), (2, "payable"), (3, "other")
    ),
    "partners": records(
        "id name is_company credit_limit", (1, "One", True, 50), (2, "Two", True)
    ),
    "reconciliations": records(
        "debit_move_id credit_move_id amount", (1, 2, 60), (98, 99, 5)
    ),
    "line_changes": records(
        "change_id line_id op changed_at date_maturity amount_residual",
        (1, 1, "update", datetime(2024, 7, 1, tzinfo=UTC), "2024-08-01", 41),
    ),
}

# Job name -> (filter condition, columns to select, expected rows).
EXPECTED_RESULTS = {
    "aging_at_cutoff": ("true", "partner_id intv5 balance", [(1, 40, 40)]),
    "month_end_aging_trend": (
        "month_end < '2023-08-01'",
        "intv1 intv3 balance",
        [(0, 40, 40), (40, 0, 40), (100, 0, 100)],
    ),
    "bucket_roll_rates": (
        "from_bucket = 1",
        "to_bucket amount rate",
        [(1, 100, 0.5), (3, 40, 0.5)],
    ),
    "overdue_roll_forward": (
        "newly_overdue > 0",
        "month_end closing",
        [(date(2023, 6, 30), 40)],
    ),
    "doubtful_debt_allowance": (
        "true",
        "bucket exposure loss_rate",
        [(0, 590, None), (5, 40, None)],
    ),
    "late_interest": (
        "true",
        "line_id overdue_days amount_days",
        [(1, 396, 9 * 100 + 387 * 40)],
    ),
    "partner_statement": (
        "partner_id = 1",
        "line_id position running_balance",
        [(1, 1, 100), (2, 2, 40), (3, 1, 30), (4, 2, 60), (5, 3, 50)],
    ),
    "days_outstanding": (
        "side = 'payable' AND billed > 0",
        "month days_outstanding",
        [(JUNE, 25)],
    ),
    "payment_delay": (
        "true",
        "amount mean_delay median_delay late_share",
        [(60, 10, 10, 1)],
    ),
    "collection_cohorts": (
        "months_after < 2",
        "invoiced months_after collected",
        [(100, 0, 0), (100, 1, 60), (590, 0, 0)],
    ),
    "partner_net_position": (
        "partner_id = 1",
        "role net offsettable",
        [("both", -13, 37)],
    ),
    "top_overdue_partners": (
        "true",
        "side overdue oldest_days",
        [("receivable", 37, 396)],
    ),
    "exposure_concentration": (
        "true",
        "partner_id cumulative_balance tier",
        [(1, 627, "B"), (2, 590, "A")],
    ),
    "credit_limit_breaches": (
        "true",
        "start_date end_date peak_balance",
        [(date(2023, 5, 1), date(2023, 6, 9), 100)],
    ),
    "write_off_proposals": ("true", "line_id amount reason", [(1, 41, "dormant")]),
    "cash_due_calendar": (
        "due_in + due_out > 0",
        "week cumulative_net",
        [(0, 41), (1, 11), (3, -19), (5, 571)],
    ),
    "dunning_letters": (
        "true",
        "partner_id level overdue line_ids",
        [(1, 3, 41, (1,))],
    ),
    "vendor_payment_run": ("true", "line_id set_off to_pay", [(3, 10, 20)]),
    "borrowing_base": ("true", "partner_id aged eligible", [(1, 41, 0), (2, 0, 59)]),
    "aging_tieout": ("true", "ledger_balance item_balance", [(50, 50), (630, 627)]),
    "variant_differences": ("true", "partner_id basic_items difference", [(1, 2, 4)]),
    "residual_audit": ("true", "line_id stored expected", [(1, 41, 40)]),
    "reconciliation_audit": ("true", "debit_move_id reason", [(98, "missing_line")]),
    "unbalanced_moves": ("true", "move_id difference", [(8, 500)]),
    "invoice_number_gaps": (
        "true",
        "first_number last_number kind",
        [(2, 3, "gap"), (4, 4, "repeat")],
    ),
    "late_postings": ("true", "late_lines late_amount max_lag", [(1, 100, 9)]),
    "duplicate_bills": ("true", "line_id original_line_id bill_number", [(4, 3, "B7")]),
    "unusual_invoice_amounts": (
        "true",
        "line_id median_amount median_deviation",
        [(19, 10, 0)],
    ),
    "re_aging_audit": ("true", "line_id old_bucket new_bucket", [(1, 5, 0)]),
    "confirmation_sample": ("amount > 10", "line_id hits", [(1, 13), (19, 158)]),
}
_INVARIANT_CHECKED_JOBS = """aging_at_cutoff month_end_aging_trend bucket_roll_rates payment_survival_curve
    doubtful_debt_allowance confirmation_sample fifo_cash_application borrowing_base""".split()


def run_in_parallel(run_job, job_names):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(job_names, pool.map(run_job, job_names)))


@pytest.fixture(scope="module")
def worked_out(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **_BOOKS)

    def run_job(name):
        condition, columns, _ = EXPECTED_RESULTS[name]
        return collect_tuples(
            JOBS[name](spark, data_dir).filter(condition).select(*columns.split())
        )

    return run_in_parallel(run_job, EXPECTED_RESULTS)


@pytest.fixture(scope="module")
def on_sample(spark, samples):
    return run_in_parallel(
        lambda name: JOBS[name](spark, str(samples / "sf0.001")).collect(),
        _INVARIANT_CHECKED_JOBS,
    )


def sum_by_keys(rows, key_columns, value_column):
    totals = Counter()
    for row in rows:
        totals[tuple(row[key] for key in key_columns.split())] += row[value_column]
    assert totals
    return totals


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_output_matches_hand_calculated_results(worked_out, name):
    assert sorted(worked_out[name]) == EXPECTED_RESULTS[name][2]


def test_every_history_audit_and_credit_job_has_a_check_independent_of_reference_sql():
    for area in ("history", "audit", "credit"):
        assert catalog.jobs(area).keys() <= {
            *EXPECTED_RESULTS,
            *_INVARIANT_CHECKED_JOBS,
        }


def test_december_trend_totals_match_aging_at_cutoff(on_sample):
    trend_rows = on_sample["month_end_aging_trend"]
    december_rows = [row for row in trend_rows if row.month_end == date(2023, 12, 31)]
    for amount_column in (*(f"intv{n}" for n in range(6)), "balance"):
        cutoff_totals = sum_by_keys(
            on_sample["aging_at_cutoff"], "ledger side", amount_column
        )
        assert sum_by_keys(december_rows, "ledger side", amount_column) == cutoff_totals


def test_deductions_and_eligible_amount_sum_to_gross_receivables(on_sample):
    assert on_sample["borrowing_base"]
    for _, _, gross, *components in on_sample["borrowing_base"]:
        assert min(components) >= 0 and sum(components) == gross


def test_roll_rates_sum_to_one_per_source_bucket(on_sample):
    totals = sum_by_keys(on_sample["bucket_roll_rates"], "ledger from_bucket", "rate")
    assert totals == pytest.approx(dict.fromkeys(totals, 1))


def test_survival_curve_decreases_by_settled_fraction(on_sample):
    previous_by_ledger = {}
    for row in sorted(on_sample["payment_survival_curve"]):
        previous_unpaid, remaining_at_risk = previous_by_ledger.get(
            row.ledger, (1, row.at_risk)
        )
        assert 0 < row.settled <= row.at_risk <= remaining_at_risk
        assert row.still_unpaid == pytest.approx(
            previous_unpaid * (1 - row.settled / row.at_risk)
        )
        previous_by_ledger[row.ledger] = row.still_unpaid, row.at_risk - row.settled
    assert previous_by_ledger


def test_allowance_equals_exposure_times_loss_rate(on_sample):
    rows_with_rate = [
        row for row in on_sample["doubtful_debt_allowance"] if row.loss_rate is not None
    ]
    assert rows_with_rate and all(0 <= row.loss_rate <= 1 for row in rows_with_rate)
    assert all(
        row.allowance == pytest.approx(float(row.exposure) * row.loss_rate)
        for row in rows_with_rate
    )


def test_confirmation_hits_per_ledger_sum_to_sample_size(on_sample):
    assert set(
        sum_by_keys(on_sample["confirmation_sample"], "ledger", "hits").values()
    ) == {200}


def test_fifo_applies_lesser_of_receipts_and_debts(on_sample, samples):
    lines = query(
        samples / "sf0.001", "SELECT * FROM open_money WHERE partner_id IS NOT NULL"
    )
    account_keys = "ledger partner_id account_id"
    residual_column = "amount_residual"
    debts, receipts = (
        sum_by_keys(
            [row for row in lines if sign * row[residual_column] > 0],
            account_keys,
            residual_column,
        )
        for sign in (1, -1)
    )
    expected = Counter()
    for key, owed in debts.items():
        expected[key[:2]] += min(owed, -receipts[key])
    assert (
        sum_by_keys(on_sample["fifo_cash_application"], "ledger partner_id", "amount")
        == expected
    )
