"""Tests that pruning and tiling preserve matches and avoid shuffling a large customer's pairs."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, timedelta

import pytest

from duebook import Books
from duebook.learning import invoice_search, receipt_matching, receipt_pairs
from duebook.learning.forests import (
    Ceilings,
    SplitNode,
    ceiling,
    convert_log_thresholds,
)
from duebook.learning.receipt_pairs import RECEIPT_IN_SPAN_SQL, STRONG_FEATURES
from duebook.operators.frames import pin_as_table
from duebook.operators.tiles import join_in_tiles, join_sampled
from duebook.sources.books import PARTNER_KEY
from tests.support import get_output_row_counts, collect_tuples, write_tables


def materialize_receipts_and_invoices(books):
    return map(
        pin_as_table,
        (receipt_pairs.get_receipts(books), receipt_pairs.build_invoice_spans(books)),
    )


@pytest.fixture(scope="module")
def fitted(spark, samples):
    books = Books.from_folder(spark, str(samples / "sf0.01"))
    receipts, spans = materialize_receipts_and_invoices(books)
    train_receipts = receipts.filter("year(received_on) < 2024")
    return (
        receipts,
        spans,
        receipt_matching.fit_matcher(books, train_receipts, spans, 20_000),
    )


def test_proposed_matches_equal_brute_force_scoring(fitted):
    receipts, spans, matcher = fitted
    predictions = matcher.predict(
        receipts.join(spans, PARTNER_KEY).filter(RECEIPT_IN_SPAN_SQL)
    )
    weak_sql = " AND ".join(f"NOT ({feature})" for feature in STRONG_FEATURES.values())
    scored = predictions.selectExpr(
        "ledger",
        "receipt_line_id",
        "floor(prediction * 1000000000)",
        "line_id",
        weak_sql,
        "balance",
    )
    expected = {}
    for *receipt_key, score, line_id, is_weak, balance in collect_tuples(scored):
        upper_bound = (
            matcher.settled_ceiling if balance is None else matcher.open_ceiling
        )
        assert not is_weak or score <= upper_bound * 10**9
        expected[*receipt_key] = max(
            expected.get((*receipt_key,), (-1,)), (score, -line_id)
        )
    best = collect_tuples(
        receipt_matching.select_best_invoices(receipts, spans, matcher, tile_rows=5)
    )
    assert {
        (*receipt_key,): (score, -line_id) for *receipt_key, line_id, score in best
    } == expected
    assert sum(row[-1] > matcher.open_ceiling * 10**9 for row in best) > len(best) / 2


def test_shuffled_and_materialized_rows_scale_linearly_with_customer_size(
    spark, fitted, tmp_path, monkeypatch
):
    def spy_pin_as_table(df):
        io_counts[-1] += len(df.collect()) + sum(get_output_row_counts(df, "Exchange"))
        join_counts[-1] += max(get_output_row_counts(df, "SortMergeJoin"), default=0)
        return pin_as_table(df)

    monkeypatch.setattr(receipt_matching, "pin_as_table", spy_pin_as_table)
    io_counts, join_counts = [], []
    for size in (400, 800):
        line = {"account_id": 1, "partner_id": 1, "date": date(2024, 1, 1)}
        lines = [
            {**line, "id": n, "move_id": 1, "debit": 9000 + n} for n in range(size)
        ]
        line |= {"move_id": 2, "date": line["date"] + timedelta(30)}
        lines += [
            {**line, "id": -n - 1, "credit": (100 + n) / 100} for n in range(size)
        ]
        move_types = enumerate(["out_invoice", "entry"], 1)
        data_dir = write_tables(
            tmp_path / str(size),
            accounts=[{"id": 1, "internal_type": "receivable"}],
            moves=[
                {"id": n, "state": "posted", "move_type": kind}
                for n, kind in move_types
            ],
            move_lines=lines,
        )
        io_counts.append(0)
        join_counts.append(0)
        receipts, spans = materialize_receipts_and_invoices(
            Books.from_folder(spark, data_dir)
        )
        assert (
            receipt_matching.select_best_invoices(
                receipts, spans, fitted[2], 50
            ).count()
            == size
        )
    assert (
        join_counts == [0, 0] and io_counts[1] < 2.1 * io_counts[0] < size * size / 10
    )


def make_large_customer_books(spark, folder, size):
    """Generate one customer's books with duplicate amounts and numbers and some null due dates."""
    rng = random.Random(size)
    moves = []
    lines = []
    reconciliations = []
    for n in range(1, size + 1):
        day = date(2023, 7, 1) + timedelta(rng.randrange(300))
        due = rng.choice([None, day, day + timedelta(30), day + timedelta(60)])
        billed = rng.choice([100, rng.randrange(50, 5000), rng.randrange(50, 5000)])
        paid = rng.choice([billed, billed / 4, billed * 3 / 4, rng.randrange(1, 50)])
        name = f"INV/{rng.choice([2023, 2024])}/{rng.choice([7, n, n])}"
        moves.append(
            {"id": n, "state": "posted", "move_type": "out_invoice", "name": name}
        )
        line = {"account_id": 1, "partner_id": 1, "date": day}
        lines.append(
            {**line, "id": n, "move_id": n, "debit": billed, "date_maturity": due}
        )
        line |= {
            "date": day + timedelta(rng.randrange(90)),
            "ref": rng.choice([name, None]),
        }
        lines.append({**line, "id": -n, "move_id": 0, "credit": paid})
        reconciliations.append(
            {"debit_move_id": n, "credit_move_id": -n, "amount": paid}
        )
    data_dir = write_tables(
        folder,
        accounts=[{"id": 1, "internal_type": "receivable"}],
        moves=[*moves, {"id": 0, "state": "posted", "move_type": "entry"}],
        move_lines=lines,
        reconciliations=reconciliations,
    )
    return Books.from_folder(spark, data_dir)


@pytest.mark.parametrize("learns_from", ["true", "false"])
def test_search_finds_top_score_and_breaks_ties_by_lowest_line_id(
    spark, tmp_path, learns_from
):
    books = make_large_customer_books(spark, tmp_path, 400)
    receipts, spans = materialize_receipts_and_invoices(books)
    matcher = receipt_matching.fit_matcher(
        books, receipts.filter(learns_from), spans, 5000
    )
    predictions = matcher.predict(
        receipts.join(spans, PARTNER_KEY).filter(RECEIPT_IN_SPAN_SQL)
    )
    scored = predictions.selectExpr(
        "receipt_line_id", "floor(prediction * 1000000000)", "line_id"
    )
    expected = {}
    for receipt_id, score, line_id in collect_tuples(scored):
        expected[receipt_id] = max(expected.get(receipt_id, (-1,)), (score, -line_id))
    best = collect_tuples(
        receipt_matching.select_best_invoices(receipts, spans, matcher, tile_rows=1)
    )
    assert {
        receipt_id: (score, -line_id) for _, receipt_id, line_id, score in best
    } == expected


def test_search_evaluations_per_receipt_scale_sublinearly_with_customer_size(
    spark, tmp_path, monkeypatch
):
    evaluation_count = spark.sparkContext.accumulator(0)

    class CountingCeilings(Ceilings):
        def of(self, ranges):
            evaluation_count.add(len(ranges["age"][0]))
            return super().of(ranges)

    monkeypatch.setattr(invoice_search, "Ceilings", CountingCeilings)
    matcher, evaluations_per_receipt = None, []
    for size in (1000, 8000):
        books = make_large_customer_books(spark, tmp_path / str(size), size)
        receipts, spans = materialize_receipts_and_invoices(books)
        matcher = matcher or receipt_matching.fit_matcher(books, receipts, spans, 5000)
        evaluation_count.value = 0
        assert (
            receipt_matching.select_best_invoices(receipts, spans, matcher, 100).count()
            == size
        )
        evaluations_per_receipt.append(evaluation_count.value / size)
    assert 0 < evaluations_per_receipt[1] < 3 * evaluations_per_receipt[0]


def test_converted_log_thresholds_split_the_same_adjacent_floats(spark):
    logs = [-30.5, -10.0, math.log(0.3), 0.0, 1e-17, 12.25]
    trees = convert_log_thresholds(
        spark, [SplitNode("x", log, 0.0, 1.0) for log in logs], ["x"]
    )
    bounds = [
        (tree.threshold, math.nextafter(tree.threshold, math.inf)) for tree in trees
    ]
    df = spark.createDataFrame(
        [(*pair, log) for pair, log in zip(bounds, logs)], ["a", "b", "t"]
    )
    assert df.filter("ln(a) <= t AND t < ln(b)").count() == len(logs)


def test_tiled_join_spreads_hot_key_across_partitions_and_emits_each_pair_once(spark):
    left = spark.range(600).selectExpr(
        "if(id % 3 = 0, nullif(id % 7, 6), 9) AS key", "id AS a"
    )
    right = spark.range(500).selectExpr(
        "if(id % 2 = 0, nullif(id % 9, 8), 9) AS key", "id AS b"
    )
    tiled = join_in_tiles(left, right, ["key"], tile_rows=20)
    assert sorted(collect_tuples(tiled)) == sorted(
        collect_tuples(left.join(right, "key"))
    )
    assert (
        tiled.filter("key = 9").selectExpr("spark_partition_id()").distinct().count()
        >= 4
    )

    sampled = join_sampled(left, right, ["key"], partners=10).filter("key = 9")
    assert sampled.count() == pytest.approx(400 * 10, rel=0.2)


def test_upper_bound_converges_to_true_maximum_when_best_leaves_are_mutually_exclusive():
    trees = [
        SplitNode("x", 0, SplitNode("y", 0, 1.0, 0.2), 0.0),
        SplitNode("x", 0, 0.1, SplitNode("y", 5, 0.0, 1.0)),
        SplitNode("y", 0, 0.0, SplitNode("z", 0.5, 0.4, 1.0)),
    ]

    def predict(tree, point):
        while isinstance(tree, SplitNode):
            tree = tree.low if point[tree.feature] <= tree.threshold else tree.high
        return tree

    points = (
        {"x": x, "y": y, "z": 0}
        for x, y in itertools.product([-1, 0, 1, 5, 6], repeat=2)
    )
    max_prediction = max(
        sum(predict(tree, point) for tree in trees) / 3 for point in points
    )
    upper_bounds = [
        ceiling(trees, {"z": (0, 0)}, refinements) for refinements in range(9)
    ]
    assert upper_bounds == sorted(upper_bounds, reverse=True)
    assert (upper_bounds[0], upper_bounds[-1]) == pytest.approx((0.8, max_prediction))
