"""Helpers for building small corpora and comparing results with DuckDB. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.llm.jobs import get_reference_sql
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def prose(seed: int, n_words: int = 80) -> str:
    """Generate a deterministic sequence of pronounceable words that differs for each seed."""
    rng = random.Random(seed)
    syllables = (
        "an ber co dal en fi gor hu in ka lo mer no pa ri sto the ul ve wa".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "İstanbul ΣΑΣ Straße é 😀 no break wide\x1cfield\x00nul",
    "a b c a b c\nline\nline\n \n \nline \n#*$%&|<>",
    "x" * 5_000,
    prose(1, 40_000),
    prose(2),
    prose(2),
]


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow input table from tuples, filling omitted trailing columns with null."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Return the result of :func:`table` as a DataFrame with at most three partitions."""
    return spark.createDataFrame(table(table_name, rows)).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "documents", enumerate(texts))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys([*column_names, "_record", "a.b"], lit("extra"))
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    """Assert that the result's leading columns match the output of the named reference query in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").to_view(
                table_name
            )
        expected = connection.sql(get_reference_sql(query_name)).to_arrow_table()
    assert_same_rows(
        result.select(result.schema.names[: expected.num_columns]), expected
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
