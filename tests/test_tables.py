"""Tests for stored tables under reruns, write failures and replayed batches."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from duebook.sources.tables import (
    UpsertTable,
    StoredTable,
    VersionedFolder,
    publish_tables_atomically,
)
from tests.support import get_output_row_counts, collect_tuples

SCHEMA = "key bigint, value bigint"


def create_key_value_df(spark, values: dict):
    values_sql = ", ".join(
        f"({key}, {value})" for key, value in values.items()
    ).replace("None", "NULL")
    return spark.sql(
        f"SELECT bigint(key) key, bigint(value) value FROM VALUES {values_sql} AS t(key, value)"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark, {1: 1}))
    first_version_path = table.current_folder()
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id key", "if(id < 99, id, raise_error('stop')) value"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == [(1, 1)]
    table.replace(create_key_value_df(spark, {2: 2}))
    assert collect_tuples(table.read()) == [(2, 2)]
    assert (
        first_version_path in table.superseded_folders()
        and Path(first_version_path).exists()
    )


def test_ignores_files_without_success_marker(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_key_value_df(spark, {1: 1}))
    writer_without_marker = create_key_value_df(spark, {1: 9}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/v00000001-full")
    table.upsert(create_key_value_df(spark, {2: 2}))
    assert dict(collect_tuples(table.read())) == {1: 1, 2: 2}


def test_upserts_and_deletes_match_reference_dict_across_snapshots(spark, tmp_path):
    rng = random.Random(2)
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], "value >= 0", max_batches=3
    )
    expected_states = [{}]
    for _ in range(7):
        batch = {key: rng.randint(-3, 6) for key in rng.sample([None, *range(6)], 4)}
        table.upsert(create_key_value_df(spark, batch))
        expected_states.append(
            {
                key: value
                for key, value in {**expected_states[-1], **batch}.items()
                if value >= 0
            }
        )
        assert sorted(collect_tuples(table.read()), key=str) == sorted(
            expected_states[-1].items(), key=str
        )
    assert dict(collect_tuples(table.read(before=3))) == expected_states[3]
    assert len(list(tmp_path.glob("*-full"))) == 3
    assert table.superseded_folders() == sorted(map(str, tmp_path.iterdir()))[:-3]


def test_upsert_is_idempotent_and_keeps_latest_by_ordering_column(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by="value")
    for batch in [{1: 5, None: 2, 3: 1}, {1: -5, None: 3, 2: 7}] * 2:
        table.upsert(create_key_value_df(spark, batch))
    assert dict(collect_tuples(table.read())) == {1: 5, None: 3, 2: 7, 3: 1}


def test_small_batches_avoid_full_table_scan_and_rewrite(spread_spark, tmp_path):
    table = UpsertTable(spread_spark, str(tmp_path), SCHEMA, ["key"], "value != -1")
    table.replace(
        spread_spark.range(0, 400_000, 1, 20).selectExpr("id key", "xxhash64(id) value")
    )
    for batch in ({1: 1, 2: 2}, {2: -1, 399_999: 3}, {3: 4}):
        table.upsert(create_key_value_df(spread_spark, batch))
    assert len(list(tmp_path.glob("*-full"))) == 1
    assert table.read().count() == 399_999

    filtered_df = table.read().filter(col("key").isin(1, 2, 3, 399_999))
    assert dict(filtered_df.collect()) == {1: 1, 3: 4, 399_999: 3}
    assert 0 < max(get_output_row_counts(filtered_df, "Scan parquet")) <= 50_000


def test_multi_table_publish_is_atomic(spark, tmp_path):
    first_version_path = publish_tables_atomically(
        spark, {"a": spark.range(1), "b": spark.range(2)}, str(tmp_path)
    )
    failing_df = spark.range(3).selectExpr("if(id < 2, id, raise_error('stop')) id")
    with pytest.raises(Exception, match="stop"):
        publish_tables_atomically(
            spark, {"a": spark.range(9), "b": failing_df}, str(tmp_path)
        )
    assert VersionedFolder(spark, str(tmp_path)).current_folder() == first_version_path
    assert spark.read.parquet(f"{first_version_path}/a.parquet").count() == 1
