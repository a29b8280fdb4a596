"""Tests for the output of jobs that write to disk, including their behavior on reruns."""

from __future__ import annotations

import csv
import itertools
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from duebook import Books, catalog
from duebook.changes import jobs as changes
from duebook.changes import summary
from duebook.changes.merge import LineStore
from duebook.changes.summary import MaterializedSummary
from duebook.credit import jobs as credit
from duebook.publishing import jobs as publishing
from duebook.publishing.export import write_csv_export
from duebook.publishing.intake import load_books, quarantine_lines
from duebook.reports.aging import ALL_LEDGERS, receivable_summary
from tests import unruly, worked_example
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    get_output_row_counts,
    records,
    collect_tuples,
    run_sql,
    record_scan_row_counts,
    write_tables,
)

CLOSE_DATE = date(2024, 6, 30)


def newest(folder: Path) -> Path:
    return max(folder.glob("v*-full"))


def test_loaded_ledger_is_queryable_by_name(spark, unruly_dir):
    books = load_books(spark.newSession(), unruly_dir)
    expected = run_sql(unruly_dir, "SELECT * FROM moves WHERE ledger = 'coast'")
    assert_same_rows(books.ledger("coast").table("moves"), expected)
    assert_same_rows(books.spark.sql("SELECT * FROM ledger_moves('coast')"), expected)


def test_lines_are_accepted_or_quarantined_and_rerun_overwrites_both(
    spark, example, unruly_dir, tmp_path
):
    quarantine_lines(example, str(tmp_path))
    books = Books.from_folder(spark, unruly_dir)
    accepted, quarantined = quarantine_lines(books, str(tmp_path))
    assert not accepted.isEmpty()
    assert_same_rows(
        accepted.unionByName(quarantined.drop("reasons")), books.table("move_lines")
    )


def test_republishing_date_overwrites_only_that_snapshot(
    spark, example_dir, unruly_dir, tmp_path
):
    first = date(2024, 6, 29)
    second = date(2024, 6, 30)
    before = publishing.aging_snapshot_publish(
        spark, unruly_dir, str(tmp_path), [first, second]
    )
    # Simulate an interrupted run that left an incomplete snapshot for a third date.
    (tmp_path / "aging_snapshots/2024-07-01/v00000000-full").mkdir(parents=True)
    after = publishing.aging_snapshot_publish(
        spark, example_dir, str(tmp_path), [second]
    )
    is_second = col("report_date") == second
    assert_same_rows(after.filter(~is_second), before.filter(~is_second))
    assert sorted(row.partner_id for row in after.filter(is_second).collect()) == [
        1,
        2,
        3,
        4,
        7,
    ]


def test_csv_export_round_trips_special_characters_in_spark_and_python(spark, tmp_path):
    # Build synthetic strings from every character that needs special handling in CSV.
    special = ['"', ",", "\n", "\r", "\\", " ", "#", "\t", "\x00", "﻿", "é"]
    texts = [None, "\\N", "null", "x" * 100_000]
    texts += [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special, repeat=length)
    ]
    original = pa.table({"number": range(len(texts)), "text": texts})
    table = write_csv_export(spark.createDataFrame(original), str(tmp_path))
    assert_same_rows(table.read(), original)
    parsed = {}
    for path in Path(table.current_folder()).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed.update(
                (int(row["number"]), row["text"]) for row in csv.DictReader(file)
            )
    assert parsed == {number: text or "" for number, text in enumerate(texts)}


def test_export_replaces_previous_version_and_partitions_by_ledger_and_side(
    spark, example_dir, unruly_dir, tmp_path
):
    publishing.aging_export_csv(spark, unruly_dir, str(tmp_path))
    assert publishing.aging_export_csv(spark, example_dir, str(tmp_path)).count() == 23
    export_dir = newest(tmp_path / "aging_export")
    partitions = {
        str(path.parent.relative_to(export_dir)) for path in export_dir.rglob("*.csv")
    }
    assert partitions == {"ledger=north/side=receivable", "ledger=north/side=payable"}


def test_dunning_letters_list_each_overdue_invoice(
    spark, example_dir, unruly_dir, tmp_path
):
    for data_dir in (unruly_dir, example_dir):
        credit.dunning_letters(spark, data_dir, str(tmp_path))
    letters = (
        spark.read.parquet(str(newest(tmp_path / "dunning_letters")))
        .orderBy("partner_id")
        .collect()
    )
    assert [(letter.partner_name, letter.level) for letter in letters] == [
        ("Acme", 3),
        ("birch", 2),
    ]
    assert [invoice.number for invoice in letters[0].invoices] == [
        f"M{n}" for n in range(10, 2, -1)
    ]
    assert letters[1].invoices == [(date(2024, 5, 16), 11, "M11", 400)]


def test_payment_run_writes_one_transfer_per_vendor(
    spark, example_dir, unruly_dir, tmp_path
):
    for data_dir in (unruly_dir, example_dir):
        credit.vendor_payment_run(spark, data_dir, str(tmp_path))
    totals = spark.read.parquet(str(newest(tmp_path / "payment_totals")))
    assert collect_tuples(
        totals.select("ledger", "partner_id", "set_off", "to_pay")
    ) == [("north", 4, 85, 75)]


def test_merge_result_is_independent_of_batching(spark, unruly_dir, tmp_path):
    feed = unruly.generate_tables()["line_changes"]
    random.Random(8).shuffle(feed)
    lines = Books.from_folder(spark, unruly_dir).table("move_lines")
    for batch in (feed[:150], feed[100:400], [], feed[400:], feed[:150]):
        store = LineStore(spark, str(tmp_path))
        store.start_from(lines)
        store.merge(spark.createDataFrame(build_arrow_table("line_changes", batch)))
    assert_same_rows(
        store.lines(),
        run_sql(unruly_dir, catalog.get_reference_sql(changes.line_changes_merge)),
    )


def test_daily_incremental_refreshes_match_full_recompute(spark, tmp_path):
    tables = worked_example.build_tables()
    lines = {line["id"]: line for line in tables["move_lines"]}
    feeds = [
        {11: {**lines[11], "amount_residual": 60}},
        {11: {**lines[11], "amount_residual": 10, "debit": 0}, 30: None, 31: None},
        {12: {**lines[12], "partner_id": 4}},
    ]
    extracts = []
    for day, feed in enumerate([*feeds, {}]):
        tables["move_lines"] = list(lines.values())
        tables["line_changes"] = [
            {
                **(line or {}),
                "change_id": n,
                "line_id": n,
                "op": "update" if line else "delete",
            }
            for n, line in feed.items()
        ]
        extracts.append(write_tables(tmp_path / f"day{day}", **tables))
        lines = {n: line for n, line in {**lines, **feed}.items() if line}
    books = [Books.from_folder(spark, extract) for extract in extracts]
    recomputed = [
        receivable_summary(day, ALL_LEDGERS, 30, CLOSE_DATE).toArrow() for day in books
    ]
    path = tmp_path / f"refreshed_summary/{CLOSE_DATE}-width-30"

    def get_balances(table, column):
        rows = collect_tuples(table.select(["partner_id", column]))
        return {partner: balance for partner, balance in rows if balance is not None}

    def refresh_and_check(day):
        diff = changes.incremental_summary_refresh(
            spark, extracts[day], str(tmp_path)
        ).toArrow()
        assert get_balances(diff, "old_balance") == get_balances(
            recomputed[day], "balance"
        )
        assert get_balances(diff, "balance") == get_balances(
            recomputed[day + 1], "balance"
        )
        return [folder.name.split("-")[-1] for folder in sorted(path.glob("v*"))]

    version_types = [refresh_and_check(day) for day in (0, 1, 1, 2, 0)]
    assert version_types == [["full", *["delta"] * days] for days in (1, 2, 2, 3, 3)]
    assert_same_rows(
        MaterializedSummary(books[0], str(path), 30, CLOSE_DATE).read(), recomputed[3]
    )


def test_small_change_feed_avoids_full_table_hash_and_recompute(
    spark, tmp_path, monkeypatch
):
    job = changes.incremental_summary_refresh
    tables = unruly.generate_tables()
    feed = tables["line_changes"]
    out_dir = str(tmp_path / "out")
    first = write_tables(tmp_path / "first", **{**tables, "line_changes": feed[:5]})
    job(spark, first, out_dir)
    row_counts = []
    original_digest = summary._digest
    original_items = summary._items

    def spy_digest(*dfs):
        row_counts.extend(df.count() for df in dfs)
        return original_digest(*dfs)

    def spy_items(books, sign):
        row_counts.append(books.lines.count())
        return original_items(books, sign)

    monkeypatch.setattr(summary, "_digest", spy_digest)
    monkeypatch.setattr(summary, "_items", spy_items)
    # Append to the first extract's change feed, then process a second extract with its own feed.
    pq.write_table(
        build_arrow_table("line_changes", feed[:10]), f"{first}/line_changes.parquet"
    )
    assert_same_rows(
        job(spark, first, out_dir), run_sql(first, catalog.get_reference_sql(job))
    )
    lines = run_sql(
        first, catalog.get_reference_sql(changes.line_changes_merge)
    ).to_pylist()
    tables = {**tables, "move_lines": lines, "line_changes": feed[10:20]}
    second = write_tables(tmp_path / "second", **tables)
    diff_df = job(spark, second, out_dir, continues=True)
    assert_same_rows(diff_df, run_sql(second, catalog.get_reference_sql(job)))
    # Most rows read are the counterparts of a single payment that covers hundreds of invoices.
    assert max(row_counts) < len(lines) / 3


def test_refresh_does_not_shuffle_lines_that_produce_no_items(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = changes.incremental_summary_refresh
    tables = worked_example.build_tables()
    line = next(line for line in tables["move_lines"] if line["id"] == 11)
    filler_ids = range(1000, 6000)
    tables["move_lines"] = [
        *tables["move_lines"],
        *({"id": n, "move_id": n} for n in filler_ids),
    ]
    invoices = (
        {"id": n, "state": "posted", "move_type": "out_invoice"} for n in filler_ids
    )
    tables["moves"] = [*tables["moves"], *invoices]
    change = {
        **line,
        "amount_residual": 60,
        "change_id": 1,
        "line_id": 11,
        "op": "update",
    }
    data_dir = write_tables(tmp_path / "in", **{**tables, "line_changes": [change]})
    shuffle_counts = []
    df_class = type(session.range(0))

    def track_shuffles(method):
        def wrapper(df):
            df.collect()
            shuffle_counts.extend(get_output_row_counts(df, "Exchange"))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "persist", track_shuffles(df_class.persist))
    monkeypatch.setattr(
        df_class, "write", property(track_shuffles(df_class.write.fget))
    )
    diff_df = job(session, data_dir, str(tmp_path))
    assert_same_rows(diff_df, run_sql(data_dir, catalog.get_reference_sql(job)))
    assert 0 < sum(shuffle_counts) < len(filler_ids) / 2


def test_initial_summary_and_refresh_share_scans(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = worked_example.build_tables()
    change = {
        **tables["move_lines"][10],
        "amount_residual": 60,
        "line_id": 11,
        "op": "update",
    }
    tables["move_lines"] += [
        {"id": n, "move_id": 1, "account_id": 30} for n in range(1000, 1500)
    ]
    invoice = {"state": "posted", "move_type": "out_invoice"}
    tables["moves"] = [
        *tables["moves"][:32],
        *({**invoice, "id": n} for n in range(900, 999)),
    ]
    data_dir = write_tables(
        tmp_path / "in", **tables, line_changes=[{**change, "change_id": 1}]
    )
    scan_counts = record_scan_row_counts(session, monkeypatch)
    changes.incremental_summary_refresh(session, data_dir, str(tmp_path))
    # Excluding hashing, move_lines is scanned once, and moves once for each of the two steps.
    assert sum(count >= 500 for count in scan_counts) == 1
    assert sum(99 <= count < 500 for count in scan_counts) == 2


def test_refresh_preserves_duplicates_cross_account_lines_and_unusual_ledger_names(
    spark, tmp_path
):
    # Line 1 is duplicated, 2 pays it from another account, and 3 moves to the receivable account.
    lines = records(
        "id partner_id account_id debit credit amount_residual move_id",
        *((1, 1, 10, 10, 0, 4, 1), (1, 1, 10, 10, 0, 4, 1), (2, 2, 30, 0, 3, 0)),
        *((3, 3, 30, 9, 0, 7, 1), (4, 4, 10, 0, 9, 0), (None, 4, 10, 5, 0, 5, 1), (5,)),
    )
    tables = {
        "move_lines": lines,
        "moves": records("id state move_type", (1, "posted", "out_invoice")),
        "accounts": records("id internal_type", (10, "receivable"), (30, "other")),
        "partners": [{"id": n, "is_company": True} for n in range(1, 5)],
        "reconciliations": records(
            "debit_move_id credit_move_id amount",
            (1, 2, 3),
            (3, 4, 9),
            (None, 4, 1),
            (1, None, 1),
        ),
        "line_changes": [
            {**lines[3], "account_id": 10, "change_id": 1, "line_id": 3, "op": "update"}
        ],
    }
    ledgers = ["", "+", "-"]
    multi_ledger_tables = {
        name: [{**row, "ledger": ledger} for row in rows for ledger in (*ledgers, None)]
        for name, rows in tables.items()
    }
    data_dir = write_tables(tmp_path / "in", **multi_ledger_tables)
    diff_df = changes.incremental_summary_refresh(spark, data_dir, str(tmp_path))
    actual = diff_df.select("ledger", "partner_id", "status", "old_balance", "balance")
    expected = [
        (1, "same", 8, 8),
        (2, "same", 6, 6),
        (3, "added", None, 7),
        (4, "removed", -9, None),
    ]
    assert sorted(collect_tuples(actual)) == [
        (ledger, *row) for ledger in ledgers for row in expected
    ]


def test_summary_is_recomputed_for_unrelated_extract(
    spark, example_dir, unruly_dir, tmp_path
):
    job = changes.incremental_summary_refresh
    for data_dir in (example_dir, unruly_dir):
        diff_df = job(spark, data_dir, str(tmp_path))
    assert_same_rows(diff_df, run_sql(unruly_dir, catalog.get_reference_sql(job)))
