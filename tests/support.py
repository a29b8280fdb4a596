"""Test helpers for building small ledger datasets and comparing results against DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duebook.catalog import prepend_shared_ctes
from duebook.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(20,4)": pa.decimal128(20, 4),
    "decimal(12,6)": pa.decimal128(12, 6),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by space-separated ``columns``; trailing values are optional."""
    return [dict(zip(columns.split(), row)) for row in rows]


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table from dicts.

    Dates and decimals may be given as strings. The ledger defaults to ``north``.
    """
    columns = TABLES[table_name].columns

    def cast_value(value, dtype: str):
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if dtype == "date" and isinstance(value, str)
            else value
        )

    rows_with_defaults = ({"ledger": "north", **row} for row in rows)
    return pa.Table.from_pylist(
        [
            {
                column: cast_value(row.get(column), dtype)
                for column, dtype in columns.items()
            }
            for row in rows_with_defaults
        ],
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run self-contained SQL in DuckDB against the tables in ``data_dir`` and ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).to_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def query(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> list[dict]:
    """Run SQL that may reference the library's shared CTEs and return the rows as dicts."""
    return run_sql(data_dir, prepend_shared_ctes(sql), **extra_tables).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as hashable tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def get_output_row_counts(collected_df: DataFrame, operator_prefix: str) -> list[int]:
    """Return the output row count of each matching operator in the executed plan.

    The DataFrame must already have been collected so that its metrics are populated.
    """
    plan = collected_df._jdf.queryExecution().executedPlan()
    stack, counts = [plan], []
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name.startswith(operator_prefix):
            metric = "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
            counts.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def record_scan_row_counts(spark: SparkSession, monkeypatch) -> list[int]:
    """Return a list that accumulates the row count of each Parquet scan in subsequent writes."""
    scan_row_counts = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def spy_write(df: DataFrame):
        df.collect()
        scan_row_counts.extend(get_output_row_counts(df, "Scan parquet"))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    return scan_row_counts


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order. Only floats get a tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_groups = _group_floats_by_exact_values(collect_tuples(actual))
    expected_groups = _group_floats_by_exact_values(collect_tuples(expected))
    actual_counts, expected_counts = (
        Counter({key: len(floats) for key, floats in groups.items()})
        for groups in (actual_groups, expected_groups)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for key, floats in actual_groups.items():
        for actual_floats, expected_floats in zip(
            sorted(floats), sorted(expected_groups[key])
        ):
            is_close = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                for a, b in zip(actual_floats, expected_floats)
            )
            assert all(is_close), f"{key}: {actual_floats} instead of {expected_floats}"


def _group_floats_by_exact_values(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    groups: dict[tuple, list[tuple]] = {}
    for row in rows:
        key = tuple(float if isinstance(value, float) else value for value in row)
        groups.setdefault(key, []).append(tuple(v for v in row if isinstance(v, float)))
    return groups
