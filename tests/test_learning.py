"""Tests for the ML jobs: accuracy on held-out data and no leakage from future data."""

from __future__ import annotations

import functools
import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.catalog import jobs
from duebook.learning import jobs as learning
from tests.support import query, write_tables

_OUTCOMES_SQL = """
    SELECT ledger, line_id, settled_on - invoices.date AS actual_days,
           if(date_maturity + 30 > DATE '2024-06-30', NULL, debit - coalesce(list_sum(
              [p.amount FOR p IN payments IF p.day <= date_maturity + 30]), 0) > 0.01) AS late
    FROM invoices LEFT JOIN invoice_durations USING (ledger, line_id)
    WHERE invoices.date > DATE '2023-12-31' AND date_maturity IS NOT NULL
"""
_CANDIDATES_SQL = """
    SELECT ledger, r.line_id AS receipt_line_id, list(i.line_id) AS candidates,
           coalesce(list(i.line_id) FILTER (k.debit_move_id IS NOT NULL), []) AS paid
    FROM booked AS r
    JOIN (SELECT * EXCLUDE (payments) FROM invoices) AS i USING (ledger, partner_id)
    LEFT JOIN (SELECT * RENAME (ledger AS book) FROM reconciliations) AS k
        ON book = r.ledger AND credit_move_id = r.line_id AND debit_move_id = i.line_id
    WHERE r.side = 'receivable' AND r.posted AND r.move_type = 'entry' AND r.credit > 0
      AND r.date > DATE '2023-12-31' AND i.date <= r.date
    GROUP BY ALL
"""
_IS_COLLECTION = """dr.side = 'receivable' AND dr.posted AND dr.move_type = 'out_invoice'
    AND cr.move_type <> 'out_refund'"""
_MINIMAL_BOOKS = {
    "accounts": [{"id": 1, "internal_type": "receivable"}],
    "moves": [
        {"id": 1, "state": "posted", "move_type": "out_invoice"},
        {"id": 2, "state": "posted", "move_type": "entry"},
    ],
}


def index_by_key(rows, *key):
    rows_by_key = {tuple(row[name] for name in ("ledger", *key)): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run(job, spark, data_dir, *key, **kwargs):
    return index_by_key(job(spark, str(data_dir), **kwargs).toArrow().to_pylist(), *key)


def get_column_by_key(rows_by_key, column):
    return {key: row[column] for key, row in rows_by_key.items()}


def read_tables(data_dir):
    names = ("move_lines", "moves", "accounts", "reconciliations")
    return {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist() for name in names
    }


def checked_risks(spark, data_dir):
    predictions = run(learning.late_payment_risk, spark, data_dir, "line_id")
    assert get_column_by_key(predictions, "late") == get_column_by_key(
        index_by_key(query(data_dir, _OUTCOMES_SQL), "line_id"), "late"
    )
    assert all(0 <= row["risk"] <= 1 for row in predictions.values())
    return [row for row in predictions.values() if row["late"] is not None]


def checked_durations(spark, data_dir):
    predictions = run(learning.days_to_pay_prediction, spark, data_dir, "line_id")
    expected = index_by_key(query(data_dir, _OUTCOMES_SQL), "line_id")
    assert get_column_by_key(predictions, "actual_days") == get_column_by_key(
        expected, "actual_days"
    )
    assert all(0 <= row["predicted_days"] < math.inf for row in predictions.values())
    return [row for row in predictions.values() if row["actual_days"] is not None]


def checked_proposals(spark, data_dir):
    proposals = run(
        learning.learned_receipt_matching, spark, data_dir, "receipt_line_id"
    )
    expected = index_by_key(query(data_dir, _CANDIDATES_SQL), "receipt_line_id")
    assert get_column_by_key(proposals, "has_match") == {
        key: bool(row["paid"]) for key, row in expected.items()
    }
    for key, row in proposals.items():
        assert row["proposed_line_id"] in expected[key]["candidates"]
        assert 0 <= row["confidence"] <= 1
    matched = {key: row for key, row in proposals.items() if row["has_match"]}
    return [
        row["proposed_line_id"] in expected[key]["paid"] for key, row in matched.items()
    ]


def checked_segments(spark, data_dir):
    customers = run(learning.payer_segments, spark, data_dir, "partner_id")
    features_sql = """
        SELECT ledger, partner_id, count(*) AS invoices, avg(least(duration, 180)) AS mean_days,
               avg((settled_on IS NULL)::INT) AS open_share
        FROM invoice_durations WHERE partner_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
    """
    expected = index_by_key(query(data_dir, features_sql), "partner_id")
    for name in ("invoices", "mean_days", "open_share"):
        assert get_column_by_key(customers, name) == pytest.approx(
            get_column_by_key(expected, name)
        )
    return list(customers.values())


@pytest.mark.parametrize("size, least_area", [("sf0.01", 0.62), ("sf0.1", 0.68)])
def test_late_payment_risk_meets_min_auc_and_is_calibrated(
    spark, samples, size, least_area
):
    rows = checked_risks(spark, samples / size)
    risk, late = (np.array([row[name] for row in rows]) for name in ("risk", "late"))
    auc = (np.sign(risk[late][:, None] - risk[~late][None, :]).mean() + 1) / 2
    assert auc >= least_area
    assert abs(risk.mean() - late.mean()) <= 0.1


@pytest.mark.parametrize("size, most_error", [("sf0.01", 0.8), ("sf0.1", 0.7)])
def test_days_to_pay_outperforms_median_baseline(spark, samples, size, most_error):
    rows = checked_durations(spark, samples / size)
    actual, predicted = (
        np.array([row[name] for row in rows])
        for name in ("actual_days", "predicted_days")
    )
    relative_error = (
        np.abs(actual - predicted).mean() / np.abs(actual - np.median(actual)).mean()
    )
    assert relative_error <= most_error


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_receipt_matching_meets_min_accuracy(spark, samples, size):
    is_correct = checked_proposals(spark, samples / size)
    assert np.mean(is_correct) >= 0.85


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_payer_segments_have_low_within_cluster_variance(spark, samples, size):
    rows = checked_segments(spark, samples / size)
    features = np.array(
        [
            [math.log(row["invoices"]), row["mean_days"], row["open_share"]]
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    unexplained_variance = (
        distances[np.arange(len(rows)), labels].sum() / (features**2).sum()
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert unexplained_variance <= 0.45


@pytest.mark.parametrize(
    "check", [checked_risks, checked_durations, checked_proposals, checked_segments]
)
def test_outcomes_and_coverage_on_edge_case_ledgers(spread_spark, unruly_dir, check):
    assert check(spread_spark, unruly_dir)


@pytest.fixture(scope="module")
def without_future(samples, tmp_path_factory):
    """Write the small sample with residuals nulled and lines after 15 March 2024 removed."""
    tables = read_tables(samples / "sf0.001")
    tables["move_lines"] = [
        {**line, "amount_residual": None}
        for line in tables["move_lines"]
        if line["date"] is None or line["date"] <= date(2024, 3, 15)
    ]
    return write_tables(tmp_path_factory.mktemp("past"), **tables)


@pytest.mark.parametrize(
    "job, key, prediction, arguments",
    [
        (learning.late_payment_risk, "line_id", "risk", {}),
        (learning.days_to_pay_prediction, "line_id", "predicted_days", {}),
        (learning.learned_receipt_matching, "receipt_line_id", "confidence", {}),
        (
            learning.weekly_receipts_forecast,
            "week",
            "expected_receipts",
            {"as_of": date(2024, 3, 15)},
        ),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, samples, without_future, job, key, prediction, arguments
):
    truncated = get_column_by_key(
        run(job, spark, without_future, key, **arguments), prediction
    )
    full = get_column_by_key(
        run(job, spark, samples / "sf0.001", key, **arguments), prediction
    )
    assert truncated and truncated == pytest.approx(
        {row_key: full[row_key] for row_key in truncated}
    )


YEAR_END = date(2023, 12, 31)
FIRST_QUARTER_END = date(2024, 3, 31)


@functools.cache
def backtest(spark, data_dir, as_of):
    """Return the (ledger, week) keys and the predicted and actual values of two columns."""
    forecast = run(
        learning.weekly_receipts_forecast, spark, data_dir, "week", as_of=as_of
    )
    actuals_sql = f"""
        SELECT ledger, ceil((cr.date - DATE '{as_of}') / 7)::INT AS week,
               sum(amount) AS expected_receipts,
               sum(if(dr.date <= DATE '{as_of}', amount, 0)) AS from_open_invoices
        FROM links
        WHERE {_IS_COLLECTION} AND week BETWEEN 1 AND 13
        GROUP BY ALL
    """
    actual = index_by_key(query(data_dir, actuals_sql), "week")
    assert forecast.keys() == actual.keys()
    for (_, week), row in forecast.items():
        assert row["week_start"] == as_of + timedelta(days=7 * week - 6)
        assert (
            row["expected_receipts"]
            == row["from_open_invoices"] + row["from_new_invoices"]
        )
    return list(actual), {
        name: [
            np.array([float(rows[key][name]) for key in actual])
            for rows in (forecast, actual)
        ]
        for name in ("from_open_invoices", "expected_receipts")
    }


@pytest.mark.parametrize("as_of", [YEAR_END, FIRST_QUARTER_END])
def test_forecast_total_is_close_to_actual_collections(spark, samples, as_of):
    for predicted, actual in backtest(spark, samples / "sf0.1", as_of)[1].values():
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)


@pytest.mark.parametrize(
    "as_of, name",
    [
        (YEAR_END, "from_open_invoices"),
        (YEAR_END, "expected_receipts"),
        (FIRST_QUARTER_END, "expected_receipts"),
    ],
)
def test_weekly_forecast_error_is_within_tolerance(spark, samples, as_of, name):
    predicted, actual = backtest(spark, samples / "sf0.1", as_of)[1][name]
    assert np.abs(predicted - actual).sum() / actual.sum() < 0.35


def test_forecast_outperforms_naive_baselines_on_every_date(spark, samples):
    """The baselines assume open invoices are paid when due and last quarter's receipts repeat."""
    data_dir = samples / "sf0.1"
    for as_of in (date(2023, 6, 30), date(2023, 9, 30), YEAR_END, FIRST_QUARTER_END):
        baseline_sql = {
            "from_open_invoices": f"""
                SELECT ledger, ceil((date_maturity - DATE '{as_of}') / 7)::INT AS week,
                       sum(debit - coalesce(list_sum(
                           [p.amount FOR p IN payments IF p.day <= '{as_of}']), 0)) AS amount
                FROM invoices WHERE date <= '{as_of}' GROUP BY ALL""",
            "expected_receipts": f"""
                SELECT ledger, ceil((cr.date - DATE '{as_of}') / 7)::INT + 13 AS week,
                       sum(amount) AS amount
                FROM links WHERE {_IS_COLLECTION} GROUP BY ALL""",
        }
        weeks, series_by_column = backtest(spark, data_dir, as_of)
        for name, (predicted, actual) in series_by_column.items():
            baseline_by_week = get_column_by_key(
                index_by_key(query(data_dir, baseline_sql[name]), "week"), "amount"
            )
            baseline = np.array(
                [float(baseline_by_week.get(week, 0)) for week in weeks]
            )
            assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()


def test_days_to_pay_predicts_consistent_200_day_payer(spark, tmp_path):
    lines, links = [], []
    for line_id in range(0, 400, 2):
        partner = line_id % 4
        issued = date(2022, 1, 1) + timedelta(2 * line_id)
        paid = issued + timedelta(200 if partner else 20)
        line = {
            "account_id": 1,
            "partner_id": partner,
            "date_maturity": issued + timedelta(30),
        }
        lines.append({**line, "id": line_id, "move_id": 1, "date": issued, "debit": 10})
        lines.append(
            {**line, "id": line_id + 1, "move_id": 2, "date": paid, "credit": 10}
        )
        links.append(
            {"debit_move_id": line_id, "credit_move_id": line_id + 1, "amount": 10}
        )
    data_dir = write_tables(
        tmp_path, **_MINIMAL_BOOKS, move_lines=lines, reconciliations=links
    )
    predictions = run(learning.days_to_pay_prediction, spark, data_dir, "line_id")
    expected_days = {key: 200 if key[1] % 4 else 20 for key in predictions}
    assert 200 in expected_days.values()
    assert get_column_by_key(predictions, "predicted_days") == pytest.approx(
        expected_days, rel=0.1
    )


def test_receipt_matching_can_propose_middle_of_three_equal_invoices(spark, tmp_path):
    # One invoice every ten days, each paid after 15 days, plus an old invoice that is never paid.
    line = {"account_id": 1, "partner_id": 1}
    lines = [{**line, "id": -1, "move_id": 1, "date": "2021-01-01", "debit": 10}]
    links = []
    for line_id in range(0, 160, 2):
        issued = date(2022, 1, 1) + timedelta(5 * line_id)
        paid = issued + timedelta(15)
        lines.append({**line, "id": line_id, "move_id": 1, "date": issued, "debit": 10})
        lines.append(
            {**line, "id": line_id + 1, "move_id": 2, "date": paid, "credit": 10}
        )
        links.append(
            {"debit_move_id": line_id, "credit_move_id": line_id + 1, "amount": 10}
        )
    data_dir = write_tables(
        tmp_path, **_MINIMAL_BOOKS, move_lines=lines, reconciliations=links
    )
    is_correct = checked_proposals(spark, data_dir)
    assert len(is_correct) > 5 and all(is_correct)


@pytest.mark.parametrize("share, days_due", [(0.25, 20), (0.25, 200), (0.98, None)])
def test_unreferenced_partial_payment_can_match_any_open_invoice(
    spark, tmp_path, share, days_due
):
    # One invoice every three days. A share of it is paid after 20 days, and the rest after 80.
    line = {"account_id": 1, "partner_id": 1}
    lines = []
    links = []
    for line_id in range(0, 540, 3):
        issued = date(2023, 1, 1) + timedelta(line_id)
        debit = round(1000 * 1.07 ** (line_id % 53))
        due = days_due and issued + timedelta(days_due)
        invoice = {
            "id": line_id,
            "move_id": 1,
            "date": issued,
            "date_maturity": due,
            "debit": debit,
        }
        lines.append(line | invoice)
        first_payment = round(share * debit, 2)
        for installment, amount in enumerate(
            [first_payment, round(debit - first_payment, 2)], 1
        ):
            receipt_id = line_id + installment
            paid = issued + timedelta(20 * installment**2)
            lines.append(
                {**line, "id": receipt_id, "move_id": 2, "date": paid, "credit": amount}
            )
            links.append(
                {
                    "debit_move_id": line_id,
                    "credit_move_id": receipt_id,
                    "amount": amount,
                }
            )
    data_dir = write_tables(
        tmp_path, **_MINIMAL_BOOKS, move_lines=lines, reconciliations=links
    )
    is_correct = checked_proposals(spark, data_dir)
    assert len(is_correct) > 100 and all(is_correct)


def test_injected_anomalies_score_high_with_expected_reason(spark, samples, tmp_path):
    tables = read_tables(samples / "sf0.01")
    created_at = datetime(2024, 3, 5, 10, tzinfo=UTC)
    # Synthetic entries: copies of a normal entry, plus one anomaly for each reason.
    normal_entry = {
        "partner_id": 7,
        "amount": 1200,
        "accounts": (1, 20),
        "created_at": created_at,
    }
    synthetic_entries = {
        **{move_id: normal_entry for move_id in range(-60, 0)},
        -101: {**normal_entry, "accounts": (3, 1, 4)},
        -102: {**normal_entry, "amount": 9e12},
        -103: {**normal_entry, "partner_id": None},
        -104: {**normal_entry, "created_at": datetime(2026, 3, 1, 2, tzinfo=UTC)},
    }
    for move_id, entry in synthetic_entries.items():
        tables["moves"].append(
            {"id": move_id, "state": "posted", "move_type": "out_invoice"}
        )
        for index, account in enumerate(entry["accounts"]):
            amount = {"credit" if index else "debit": entry["amount"]}
            line = {
                "id": 10 * move_id + index,
                "move_id": move_id,
                "account_id": account,
            }
            tables["move_lines"].append(
                {**entry, **line, **amount, "date": created_at.date()}
            )
    scores = run(
        learning.journal_anomaly_scores,
        spark,
        write_tables(tmp_path, **tables),
        "move_id",
    )
    baseline_score = scores["north", -1]["score"]
    for move_id, reason in {
        -101: "account",
        -102: "amount",
        -103: "partner",
        -104: "timing",
    }.items():
        assert scores["north", move_id]["main_reason"] == reason
        assert scores["north", move_id]["score"] > baseline_score + 3


def test_every_posted_move_with_lines_is_scored(spread_spark, unruly_dir):
    scores = run(learning.journal_anomaly_scores, spread_spark, unruly_dir, "move_id")
    posted_moves = query(
        unruly_dir, "SELECT DISTINCT ledger, move_id FROM booked WHERE posted"
    )
    assert scores.keys() == index_by_key(posted_moves, "move_id").keys()
    assert all(0 <= row["score"] < math.inf for row in scores.values())


def test_forecast_covers_every_week_on_edge_case_ledgers(spread_spark, unruly_dir):
    forecast = run(learning.weekly_receipts_forecast, spread_spark, unruly_dir, "week")
    assert len(forecast) == 3 * 13
    assert all(row["expected_receipts"] >= 0 for row in forecast.values())


@pytest.mark.parametrize("name", jobs("learning"))
def test_jobs_return_rows_on_cold_start(spark, tmp_path, name):
    line = {
        "account_id": 1,
        "partner_id": 1,
        "date": "2024-02-01",
        "date_maturity": "2024-03-01",
    }
    data_dir = write_tables(
        tmp_path,
        **_MINIMAL_BOOKS,
        move_lines=[
            *(
                {**line, "id": line_id, "move_id": 1, "debit": 10}
                for line_id in range(3)
            ),
            {**line, "id": 3, "move_id": 2, "credit": 10},
        ],
    )
    assert jobs("learning")[name](spark, data_dir).collect()
