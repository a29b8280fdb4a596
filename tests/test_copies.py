"""Hand-calculated and invariant tests for the borrowing base, data masking and partner merge."""

from __future__ import annotations

import hmac
import re
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.credit.jobs import borrowing_base
from duebook.matching.jobs import reference_matching
from duebook.partners.jobs import partner_merge
from duebook.period import CLOSE_DATE
from duebook.publishing.jobs import masked_books_copy
from duebook.reports import jobs as reports
from duebook.sources.schemas import LEDGER_TABLES
from duebook.sources.tables import VersionedFolder
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    query,
    records,
    collect_tuples,
    write_tables,
)

# Dummy value used only in tests.
SECRET = "not a real secret"


def get_current_version_folder(spark, out_dir, dataset_name):
    return VersionedFolder(spark, f"{out_dir}/{dataset_name}").current_folder()


def stored(spark, folder, table_name):
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def test_deductions_apply_in_order_and_are_capped_at_remaining_balance(
    spark, unruly_dir, tmp_path
):
    def make_line(partner_id, amount, due_date="2024-06-01", account_id=1):
        amount_column = "debit" if Decimal(amount) > 0 else "credit"
        line = {
            "partner_id": partner_id,
            "account_id": account_id,
            "move_id": 1,
            "date": "2024-01-01",
        }
        return {
            **line,
            "date_maturity": due_date,
            amount_column: abs(Decimal(amount)),
            "amount_residual": amount,
        }

    # 2024-04-01 is exactly 90 days before the close date.
    lines = [make_line(1, "1000.0009", "2024-04-01"), make_line(1, 50, "2024-03-31")]
    lines += [
        make_line(2, 60, None),
        make_line(2, 60),
        make_line(3, 61, None),
        make_line(3, 60),
    ]
    lines += [
        make_line(4, 100),
        {**make_line(4, -30), "amount_residual": 0},
        make_line(4, -20, account_id=2),
    ]
    lines += [
        make_line(5, 10),
        make_line(5, -99, account_id=2),
        make_line(6, 10),
        make_line(6, 99, account_id=2),
    ]
    lines += [{**make_line(7, -5), "amount_residual": 0}, make_line(8, 500)]
    data_dir = write_tables(
        tmp_path / "in",
        accounts=records(
            "id internal_type ledger",
            (1, "receivable"),
            (2, "payable"),
            (1, "other", "idle"),
        ),
        moves=records("id state move_type", (1, "posted", "out_invoice")),
        partners=[{"id": n, "is_company": n != 8} for n in range(1, 9)],
        move_lines=[{**line, "id": n} for n, line in enumerate(lines)],
    )
    borrowing_base(spark, unruly_dir, str(tmp_path))
    assert sorted(
        collect_tuples(borrowing_base(spark, data_dir, str(tmp_path)).drop("ledger"))
    ) == [
        (1, Decimal("1050.0009"), 50, 0, 0, Decimal("888.0009"), 112),
        (2, 120, 60, 0, 0, 0, 60),
        (3, 121, 61, 60, 0, 0, 0),
        (4, 100, 0, 0, 50, 0, 50),
        (5, 10, 0, 0, 10, 0, 0),
        (6, 10, 0, 0, 0, 0, 10),
    ]
    certificates_df = stored(
        spark,
        get_current_version_folder(spark, tmp_path, "borrowing_base"),
        "certificates",
    )
    assert sorted(collect_tuples(certificates_df)) == [
        ("idle", CLOSE_DATE, 0, 0, 0, 0, 0, 0, 0),
        (
            "north",
            CLOSE_DATE,
            6,
            Decimal("1411.0009"),
            171,
            60,
            60,
            Decimal("888.0009"),
            232,
        ),
    ]


@pytest.fixture(scope="module")
def masked_dir(spread_spark, example_dir, unruly_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("masked"))
    for data_dir in (example_dir, unruly_dir):
        masked_books_copy(spread_spark, data_dir, out_dir, SECRET)
    return get_current_version_folder(spread_spark, out_dir, "masked_books")


def mask_table_in_python(data_dir, table_name, secret=SECRET):
    moves = query(data_dir, "SELECT ledger, name FROM moves WHERE name IS NOT NULL")
    move_numbers = {(move["ledger"], move["name"].encode().upper()) for move in moves}
    rows = query(data_dir, f"SELECT * FROM {table_name}")
    for row in rows:
        if table_name == "partners":
            for column in filter(row.get, ("name", "vat")):
                digest = hmac.digest(secret.encode(), row[column].encode(), "sha256")
                row[column] = digest.hex()[:32]
        if table_name == "move_lines":
            tokens = re.findall("[A-Za-z/]*+[0-9][A-Za-z0-9/]*", row["ref"] or "")
            matched_tokens = (
                token
                for token in tokens
                if (row["ledger"], token.encode().upper()) in move_numbers
            )
            row["ref"] = " ".join(matched_tokens) or None
    return rows


@pytest.mark.parametrize("name", [table.name for table in LEDGER_TABLES])
def test_masking_changes_only_name_vat_and_ref_columns(
    spark, unruly_dir, masked_dir, name
):
    expected = build_arrow_table(name, mask_table_in_python(unruly_dir, name))
    assert_same_rows(stored(spark, masked_dir, name), expected)


def test_masked_copy_preserves_aging_and_matching_without_leaking_secret(
    spark, unruly_dir, masked_dir
):
    for job in (
        reference_matching,
        reports.receivable_detail,
        reports.payable_detail_filtered,
    ):
        result_dfs = (
            job(spark, data_dir).drop("partner_name", "ref")
            for data_dir in (masked_dir, unruly_dir)
        )
        assert_same_rows(*result_dfs)
    output_files = (path for path in Path(masked_dir).rglob("*") if path.is_file())
    assert not any(SECRET.encode() in path.read_bytes() for path in output_files)


def test_masked_sample_lines_include_partner_aliases(spark, samples):
    data_dir = str(samples / "sf0.01")
    secret = SECRET * 9
    aliases = {
        (row["ledger"], row["id"]): (row["name"], row["vat"])
        for row in mask_table_in_python(data_dir, "partners", secret)
    }
    expected = {
        (row["ledger"], row["id"], row["partner_id"])
        + aliases.get((row["ledger"], row["partner_id"]), (None, None))
        + (row["ref"], row["amount_residual"])
        for row in mask_table_in_python(data_dir, "move_lines")
    }
    actual = collect_tuples(masked_books_copy(spark, data_dir, secret=secret))
    assert len(actual) == len(expected) and set(actual) == expected


def test_aliases_differ_between_runs_without_secret(spark, example_dir):
    first_aliases, second_aliases = (
        set(
            collect_tuples(
                masked_books_copy(spark, example_dir).select("name_alias").dropna()
            )
        )
        for _ in range(2)
    )
    assert first_aliases and first_aliases.isdisjoint(second_aliases)
    with pytest.raises(ValueError, match="secret"):
        masked_books_copy(spark, example_dir, secret="")


def test_partners_match_transitively_across_ledgers_but_merge_only_within_a_ledger(
    spark, tmp_path
):
    partners = records(
        "id name vat is_company parent_id ledger",
        (1, "Acme", None, True, 2),
        (2, "Acme Ltd", "GB12345678", True, 9),
        (3, "Acme", None, False, 2),
        (4, "Birch", None, True, 99),
        (2, "ACME", "gb-1234-5678", True, None, "coast"),
    )
    data_dir = write_tables(
        tmp_path / "in",
        partners=partners,
        partner_tags=records(
            "partner_id category_id", (1, 7), (2, 7), (2, 8), (1,), (2,), (99, 7)
        ),
        move_lines=records(
            "id partner_id amount_residual", (1, 1, 5), (2, 2, 6), (3, 2), (4, 99)
        ),
    )
    assert sorted(collect_tuples(partner_merge(spark, data_dir, str(tmp_path)))) == [
        ("coast", 2, "ACME", None, 1, 0, 0, 0),
        ("north", 1, "Acme", None, 2, 2, 3, 11),
        ("north", 3, "Acme", 1, 1, 0, 0, 0),
        ("north", 4, "Birch", 99, 1, 0, 0, 0),
    ]
    merged_dir = get_current_version_folder(spark, tmp_path, "merged_partners")
    assert collect_tuples(stored(spark, merged_dir, "merges")) == [("north", 2, 1)]
    expected_tags = records("partner_id category_id", (1, 7), (1, 8), (1,), (99, 7))
    assert_same_rows(
        stored(spark, merged_dir, "partner_tags"),
        build_arrow_table("partner_tags", expected_tags),
    )


def test_partner_merge_is_lossless_and_idempotent(spread_spark, unruly_dir, tmp_path):
    spark = spread_spark
    survivors_df = partner_merge(spark, unruly_dir, str(tmp_path))
    first_run_dir = get_current_version_folder(spark, tmp_path, "merged_partners")
    member_counts_df = (
        survivors_df.groupBy("ledger").sum("members").toDF("ledger", "count")
    )
    assert_same_rows(
        member_counts_df,
        stored(spark, unruly_dir, "partners").groupBy("ledger").count(),
    )
    line_dfs = (
        stored(spark, data_dir, "move_lines").drop("partner_id")
        for data_dir in (first_run_dir, unruly_dir)
    )
    assert_same_rows(*line_dfs)

    partner_merge(spark, first_run_dir, str(tmp_path))
    second_run_dir = get_current_version_folder(spark, tmp_path, "merged_partners")
    assert (
        stored(spark, second_run_dir, "merges").isEmpty()
        and not stored(spark, first_run_dir, "merges").isEmpty()
    )
    for table in ("partners", "partner_tags", "move_lines"):
        assert_same_rows(
            stored(spark, second_run_dir, table), stored(spark, first_run_dir, table)
        )
