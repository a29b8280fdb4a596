"""Check that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import bisect
from decimal import Decimal

import pytest

from duebook.reports import jobs
from tests.support import query, write_tables


@pytest.fixture(params=["sample", "unruly"])
def data_dir(request, samples, unruly_dir):
    return unruly_dir if request.param == "unruly" else str(samples / "sf0.1")


def test_approx_percentiles_are_input_values_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT ledger, side, list_sort(list(DATE '2024-06-30' - date_maturity)) AS days,
               list_sort(list(abs(amount_residual))) AS amount
        FROM booked
        WHERE posted AND date_maturity IS NOT NULL
          AND (side = 'receivable' AND amount_residual > 0
               OR side = 'payable' AND credit <> 0 AND abs(amount_residual) > 0.01)
        GROUP BY ALL
    """
    groups = {(row["ledger"], row["side"]): row for row in query(data_dir, exact_sql)}
    estimates = jobs.approx_age_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == [
        (*group, percentile)
        for group in sorted(groups)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for row in estimates:
        for measure in ("days", "amount"):
            values = groups[row.ledger, row.side][measure]
            min_rank = bisect.bisect_left(values, row[measure]) + 1
            max_rank = bisect.bisect_right(values, row[measure])
            tolerance = 0.005 * len(values) + 1
            assert row.line_count == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(values) * row.percentile / 100
                <= max_rank + tolerance
            )


def test_approx_percentiles_preserve_decimal_precision(spark, tmp_path):
    amount = Decimal("12345678901234.5678")
    line = {"id": 1, "move_id": 1, "account_id": 1, "date_maturity": "2024-06-01"}
    data_dir = write_tables(
        tmp_path,
        accounts=[{"id": 1, "internal_type": "receivable"}],
        moves=[{"id": 1, "state": "posted"}],
        move_lines=[{**line, "amount_residual": amount}],
    )
    estimates = jobs.approx_age_quantiles(spark, data_dir).collect()
    assert [row.amount for row in estimates] == [amount] * 5


def test_approx_active_partner_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH dated AS (
            SELECT ledger, side, partner_id, date_trunc('month', date)::DATE AS month, count(*) AS n
            FROM booked
            WHERE posted AND side IS NOT NULL AND date IS NOT NULL AND partner_id IS NOT NULL
            GROUP BY ALL
        )
        SELECT *, (SELECT count(DISTINCT partner_id) FROM dated AS y
                   WHERE y.ledger = m.ledger AND y.side = m.side
                     AND y.month BETWEEN m.month - INTERVAL 11 MONTHS AND m.month) AS year_partners
        FROM (SELECT ledger, side, month, sum(n) AS line_count, count(*) AS month_partners
              FROM dated GROUP BY ALL) AS m
    """
    expected = {
        (row["ledger"], row["side"], row["month"]): row
        for row in query(data_dir, exact_sql)
    }
    estimates = jobs.approx_active_partners(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(expected)
    for row in estimates:
        assert row.line_count == expected[row[:3]]["line_count"]
        for measure in ("month_partners", "year_partners"):
            assert row[measure] == pytest.approx(
                expected[row[:3]][measure], rel=0.05, abs=2
            )


def test_reports_heavy_hitters_and_excludes_infrequent_partners(spark, data_dir):
    exact_sql = """
        SELECT ledger, partner_id, count(*) AS n
        FROM move_lines WHERE partner_id IS NOT NULL GROUP BY ALL
    """
    counts = {
        (row["ledger"], row["partner_id"]): row["n"]
        for row in query(data_dir, exact_sql)
    }
    total_lines = sum(counts.values())
    heavy_hitters = {
        row[:2]: row for row in jobs.approx_heavy_partners(spark, data_dir).collect()
    }
    assert heavy_hitters.keys() >= {
        partner for partner, count in counts.items() if count >= 0.005 * total_lines
    }
    for partner, row in heavy_hitters.items():
        assert row.total_lines == total_lines
        assert row.estimated_lines == counts[partner] >= 0.0025 * total_lines
