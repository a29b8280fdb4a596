"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replays."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook import catalog
from duebook.period import CLOSE_DATE
from duebook.session import get_shared_folder
from duebook.sources.tables import UpsertTable
from duebook.streaming import balances, jobs, payments, runner
from duebook.streaming.runner import open_streaming_books
from tests import unruly, worked_example
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    get_output_row_counts,
    records,
    collect_tuples,
    run_sql,
)

CREATED_AT = datetime(2024, 6, 1, tzinfo=UTC)
APPEND_FACTS_TARGET = (runner, "append_facts")
STREAMED_TABLES_BY_JOB = {
    jobs.stream_receivable_summary: ["move_lines"],
    jobs.stream_open_balances: ["line_changes"],
    jobs.stream_payment_netting: ["move_lines", "reconciliations"],
    jobs.stream_unmatched_receipts: ["move_lines", "reconciliations"],
    jobs.stream_daily_postings: ["move_lines"],
    jobs.stream_credit_alerts: ["move_lines"],
    jobs.stream_change_activity: ["line_changes"],
}


class StreamingInputFolder:
    """An input folder with prepopulated static tables and streamed tables written file by file."""

    def __init__(
        self, folder: Path, tables: dict[str, list[dict]], streamed_tables: list[str]
    ):
        self.path = str(folder)
        self._folder = folder
        self._files = 0
        for name in unruly.generate_tables():
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name not in streamed_tables:
                self.deliver(name, tables.get(name, []))

    def deliver(self, name: str, rows: list[dict]) -> None:
        self._files += 1
        pq.write_table(
            build_arrow_table(name, rows),
            self._folder / f"{name}.parquet/{self._files}.parquet",
        )


def test_open_balances_applies_new_changes_and_ignores_stale_ones(
    spread_spark, tmp_path
):
    tables = worked_example.build_tables()
    line = {**tables["move_lines"][10], "line_id": 11, "op": "update"}
    source = StreamingInputFolder(
        tmp_path / "in", {**tables, "move_lines": [line]}, ["line_changes"]
    )
    books = open_streaming_books(spread_spark, source.path, "line_changes")
    stream = balances.open_balances(
        books, str(tmp_path / "out"), every="200 milliseconds"
    )
    steps = [
        ([], [(2, 400)]),
        ([{**line, "change_id": 5, "partner_id": 2**62 + 1}], [(2**62 + 1, 400)]),
        ([{**line, "change_id": -9, "amount_residual": 1}], [(2**62 + 1, 400)]),
        ([{**line, "change_id": 16, "op": "delete"}], []),
    ]
    try:
        for changes, expected in steps:
            source.deliver("line_changes", changes)
            for query in stream.queries:
                query.processAllAvailable()
            assert (
                collect_tuples(stream.read().select("partner_id", "residual"))
                == expected
            )
    finally:
        stream.stop()


def test_change_log_deduplicates_replayed_feed(spread_spark, unruly_dir, tmp_path):
    feed = unruly.generate_tables()["line_changes"]
    source = StreamingInputFolder(tmp_path / "in", {}, ["line_changes"])
    for batch in (feed[::2], feed, feed):
        source.deliver("line_changes", batch)
        hourly_df = jobs.stream_change_activity(
            spread_spark, source.path, str(tmp_path / "out")
        )
    log_df = spread_spark.read.parquet(f"{tmp_path}/out/change_activity/log")
    assert_same_rows(log_df, run_sql(unruly_dir, "SELECT DISTINCT * FROM line_changes"))
    assert_same_rows(
        hourly_df,
        run_sql(unruly_dir, catalog.get_reference_sql(jobs.stream_change_activity)),
    )


def capture_first_batch_plan(
    job, session, source, monkeypatch, capsys, patch_target=APPEND_FACTS_TARGET
):
    """Return the final physical plan of the DataFrame a job writes in its first micro-batch."""

    def explain(table, df, *args, **kwargs):
        df.collect()
        df.explain()

    monkeypatch.setattr(*patch_target, explain)
    job(session, source.path)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_small_batch_does_not_shuffle_static_tables(
    spark, samples, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    tables = worked_example.build_tables()
    source = StreamingInputFolder(tmp_path / "in", tables, ["move_lines"])
    source.deliver("moves", pq.read_table(samples / "sf0.1/moves.parquet").to_pylist())
    source.deliver(
        "move_lines",
        [{**line, "created_at": CREATED_AT} for line in tables["move_lines"]],
    )
    plan = capture_first_batch_plan(
        jobs.stream_daily_postings, session, source, monkeypatch, capsys
    )
    assert plan.count("BroadcastHashJoin") == 2
    # Only the daily totals (by side) and the accounts (by id) are shuffled.
    assert re.findall(r"Exchange hashpartitioning\(ledger#\d+, (\w+)", plan) == [
        "side",
        "id",
    ]


@pytest.mark.parametrize(
    "job, stored_by",
    [
        (jobs.stream_daily_postings, APPEND_FACTS_TARGET),
        (jobs.stream_payment_netting, (UpsertTable, "upsert")),
    ],
)
def test_skewed_move_id_triggers_aqe_skew_join(
    spark, tmp_path, monkeypatch, capsys, job, stored_by
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    tables = worked_example.build_tables()
    tables["moves"] = [{"id": move_id, "state": "posted"} for move_id in range(9000)]
    source = StreamingInputFolder(tmp_path / "in", tables, ["move_lines"])
    line = {"account_id": 20, "created_at": CREATED_AT}
    lines = [
        {**line, "id": n, "debit": n, "move_id": n if n % 3 else 0} for n in range(9000)
    ]
    for part in range(4):
        source.deliver("move_lines", lines[part::4])
    assert "skew=true" in capture_first_batch_plan(
        job, session, source, monkeypatch, capsys, stored_by
    )


@pytest.mark.parametrize(
    "max_broadcast, batch_shuffles, link_shuffles", [(-1, 1, 2), ("1m", 0, 0)]
)
def test_summary_shuffles_large_batch_once_and_broadcasts_small_batch(
    spark, tmp_path, monkeypatch, max_broadcast, batch_shuffles, link_shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", max_broadcast)
    # Inflate the planner's size estimates for the static tables.
    session.conf.set("spark.sql.sources.fileCompressionFactor", "100")
    tables = worked_example.build_tables()
    extra_rows = (
        {"debit_move_id": -n, "credit_move_id": n, "amount": n}
        for n in range(5000, 9000)
    )
    tables["reconciliations"] = [*tables["reconciliations"], *extra_rows]
    source = StreamingInputFolder(tmp_path / "in", tables, ["move_lines"])
    source.deliver(
        "move_lines", [*tables["move_lines"], *({"id": n} for n in range(1000, 1500))]
    )
    scan_counts, shuffle_counts = [], []

    def record_row_counts(path, facts):
        facts.collect()
        scan_counts.extend(get_output_row_counts(facts, "InMemoryTableScan"))
        shuffle_counts.extend(get_output_row_counts(facts, "Exchange"))

    monkeypatch.setattr(*APPEND_FACTS_TARGET, record_row_counts)
    jobs.stream_receivable_summary(session, source.path, str(tmp_path / "out"))
    assert 0 < len(scan_counts) <= 4
    assert sum(500 <= count < 4000 for count in shuffle_counts) == batch_shuffles
    assert sum(count >= 4000 for count in shuffle_counts) == link_shuffles


def test_non_receipt_credit_line_is_counted_after_its_invoice_arrives(
    spread_spark, tmp_path
):
    tables = worked_example.build_tables()
    tables["reconciliations"] = records(
        "debit_move_id credit_move_id amount",
        *(
            (1, 2, 3),
            (1, 2, 3),
            (1, 3, 1),
            (1, 4, 2),
            (1, None, 5),
            (None, 2, 7),
            (1, 99, 1),
        ),
    )
    source = StreamingInputFolder(tmp_path / "in", tables, ["move_lines"])
    # Lines 2 and 3 are duplicated. 2 is on another account, 4 has none, one receipt has a null id.
    first_batch = [(2, 2, 30, 0, 6), (3, 3, 10, 0, 4)] * 2 + [
        (4, 4),
        (None, 1, 10, 0, 9),
    ]
    steps = [(first_batch, [(3, -8)]), ([(1, 1, 10, 20, 0)], [(2, 6), (3, -7), (4, 2)])]
    for lines, expected in steps:
        source.deliver(
            "move_lines", records("id partner_id account_id debit credit", *lines)
        )
        summary = jobs.stream_receivable_summary(
            spread_spark, source.path, str(tmp_path / "out")
        )
        assert (
            sorted(collect_tuples(summary.select("partner_id", "balance"))) == expected
        )


def test_batches_are_read_once_and_leak_no_temp_files_or_cached_rdds(spark, tmp_path):
    tables = worked_example.build_tables()
    source = StreamingInputFolder(tmp_path / "in", tables, ["move_lines"])
    for part in range(3):
        source.deliver("move_lines", tables["move_lines"][part::3])
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    context = spark.sparkContext
    before = set(shared_dir.rglob("*")), len(context._jsc.getPersistentRDDs())
    books = open_streaming_books(spark, source.path, "move_lines", files_per_batch=1)
    stream = balances.receivable_summary(books, str(tmp_path / "out"), 30, CLOSE_DATE)
    stream.final()
    assert sorted(batch.numInputRows for batch in stream.query.recentProgress) == [
        10,
        11,
        11,
    ]
    assert set(shared_dir.rglob("*")) <= before[0]
    assert len(context._jsc.getPersistentRDDs()) <= before[1]


def test_stream_lists_payment_until_fully_applied(spread_spark, tmp_path):
    tables = worked_example.build_tables()
    streamed_tables = ["move_lines", "reconciliations"]
    source = StreamingInputFolder(tmp_path / "in", tables, streamed_tables)
    books = open_streaming_books(spread_spark, source.path, *streamed_tables)
    stream = payments.unapplied_vendor_payments(
        books, str(tmp_path / "out"), every="200 milliseconds"
    )
    steps = [
        ("reconciliations", {"debit_move_id": 21, "amount": 300}, []),
        ("move_lines", tables["move_lines"][20], [(21, -80)]),
        ("reconciliations", {"debit_move_id": 21, "amount": "79.99"}, []),
    ]
    try:
        for name, row, expected in steps:
            source.deliver(name, [row])
            stream.query.processAllAvailable()
            assert (
                collect_tuples(stream.read().select("line_id", "balance")) == expected
            )
    finally:
        stream.query.stop()
