"""Helpers for combining, materializing and broadcasting DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from duebook.session import get_shared_folder
from duebook.sources.files import create_temp_path

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 100_000
# Spark's size estimate defaults to exabytes when it has no statistics.
_UNKNOWN_SIZE_BYTES = 2**55

Materializer = Callable[[DataFrame], DataFrame]


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect that and prune joins."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`pin`, but write to Parquet so that later joins get accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, and in a loop those estimates
    multiply without bound. A written table gets fresh statistics, so if it is small, Spark can
    join it to a large table without shuffling the large side. The files last until the program
    exits.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    path = create_temp_path(spark, spark.sparkContext.getCheckpointDir(), "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def holding() -> Iterator[Materializer]:
    """Yield a function that eagerly caches DataFrames until the block exits, leaving no files.

    Spark has accurate size statistics for cached data, and recomputes partitions after executor
    loss. Use this for deterministic steps whose result is written out before the block exits.
    """
    with ExitStack() as stack:

        def cache_eagerly(rows: DataFrame) -> DataFrame:
            stack.callback(rows.persist().unpersist)
            rows.write.format("noop").mode("append").save()
            return rows

        yield cache_eagerly


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain table is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_join_without_shuffle(rows: DataFrame) -> bool:
    """Return whether ``rows`` is bucketed or small enough to broadcast."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if estimate_size_bytes(rows) <= conf.autoBroadcastJoinThreshold():
        return True
    partitioning = rows._jdf.queryExecution().sparkPlan().outputPartitioning()
    return partitioning.toString().startswith("hashpartitioning")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` of any size with one row per join key.

    Adaptive query execution splits a hot key across tasks, but not if the join shares its
    partitioning with the preceding or following operator, such as an aggregate on the same key.
    Packing the join key into a single struct column prevents that.
    """
    join_key = f"struct({', '.join(on)}) AS _key"
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in on)
    value_columns = (f"`{name}`" for name in lookup.columns if name not in on)
    right = lookup.filter(key_not_null).selectExpr(join_key, *value_columns)
    left = rows.filter(key_not_null) if how in ("inner", "left_semi") else rows
    return left.selectExpr("*", join_key).join(right, "_key", how).drop("_key")


def fill_missing_steps(
    rows: DataFrame, keys: Sequence[str], step_column: str, steps: range
) -> DataFrame:
    """Return one row per key and step of a short range, with null values for missing steps."""
    values = struct(
        *(name for name in rows.columns if name not in (*keys, step_column))
    )
    values_by_step = map_from_entries(collect_list(struct(step_column, values)))
    return (
        rows.groupBy(*keys)
        .agg(values_by_step.alias("_by_step"))
        .withColumn(step_column, explode(sequence(lit(steps[0]), lit(steps[-1]))))
        .withColumn("_values", try_element_at("_by_step", col(step_column)))
        .select(*keys, step_column, "_values.*")
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size allows it; otherwise it is shuffled.

    Fall back to a row count for sources without size statistics, such as JDBC tables.
    """
    size_bytes = estimate_size_bytes(lookup)
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        is_small = lookup.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    else:
        is_small = size_bytes <= MAX_BROADCAST_BYTES
    return broadcast(lookup) if is_small else lookup
