"""Tests for reading ledgers from folders, databases and DataFrames."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

import duebook
from duebook import ALL_LEDGERS, Books
from duebook.session import get_shared_folder
from duebook.sources.schemas import SchemaError
from tests.support import assert_same_rows, collect_tuples

REQUIRED_TABLE_NAMES = (
    "move_lines",
    "moves",
    "accounts",
    "reconciliations",
    "partners",
)


def collect_payable_balances(books, **filters):
    report = duebook.payable_summary_filtered(
        books, ALL_LEDGERS, 30, date(2024, 6, 30), **filters
    )
    return collect_tuples(report.select("ledger", "balance"))


def get_required_tables(books):
    return {name: books.table(name) for name in REQUIRED_TABLE_NAMES}


def test_tag_company_and_depot_tables_are_optional(spark, example):
    minimal_books = Books.from_frames(spark, **get_required_tables(example))
    assert collect_payable_balances(minimal_books, currency_id=1) == [("north", 85)]
    assert collect_payable_balances(minimal_books, depot_ids=[1, 2]) == [("north", -40)]
    assert collect_payable_balances(minimal_books, tag_ids=[101]) == []


def test_schema_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table moves is missing"):
        Books.from_folder(spark, str(tmp_path)).table("moves")


def test_schema_error_names_only_missing_required_columns(spark, example, tmp_path):
    example.table("partners").drop("is_company", "vat").write.parquet(
        f"{tmp_path}/partners.parquet"
    )
    with pytest.raises(SchemaError, match="partners lacks the columns is_company$"):
        Books.from_folder(spark, str(tmp_path)).table("partners")


def test_narrow_types_are_widened_and_floating_point_amounts_are_rejected(
    spark, example
):
    lines = example.table("move_lines")
    narrow_df = lines.withColumns(
        {"id": expr("int(id)"), "debit": col("debit").cast("decimal(9,2)")}
    )
    assert (
        Books.from_frames(spark, move_lines=narrow_df).table("move_lines").dtypes
        == lines.dtypes
    )
    float_df = lines.withColumn("debit", expr("double(debit)"))
    with pytest.raises(SchemaError, match="move_lines.debit is floating point"):
        Books.from_frames(spark, move_lines=float_df).table("move_lines")


@pytest.mark.parametrize(
    "file_format, options", [("orc", {}), ("csv", {"header": "true"})]
)
def test_reads_orc_and_csv_partitioned_by_ledger(
    spark, example, tmp_path, file_format, options
):
    lines = example.table("move_lines")
    lines.write.save(
        f"{tmp_path}/move_lines.{file_format}",
        file_format,
        partitionBy="ledger",
        **options,
    )
    books = Books.from_folder(spark, str(tmp_path), file_format, **options)
    assert_same_rows(books.table("move_lines"), lines)


def test_combining_sources_keeps_ledgers_isolated(spark, example):
    for name, table in get_required_tables(example).items():
        table.drop("ledger").createOrReplaceGlobalTempView(name)
    combined = Books.combine(
        {"east": Books.from_database(spark, "global_temp"), "west": example}
    )
    assert collect_payable_balances(combined) == [("east", 125), ("west", 125)]
    assert (
        collect_payable_balances(combined, tag_ids=[101])
        == collect_payable_balances(combined.ledger("west"))
        == [("west", 125)]
    )
    with pytest.raises(SchemaError, match="ledger void lacks the required table moves"):
        Books.combine({"west": example, "void": Books.from_frames(spark)}).table(
            "moves"
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_configured_shared_folder_is_set_as_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
