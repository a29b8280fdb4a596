"""Joins for keys that may be skewed on both sides."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duebook.operators.frames import (
    broadcast_if_small,
    join_skewed,
    pin_as_table,
    union_by_name,
)

TILE_ROWS = 2048

# Search cost grows slowly with the number of candidates, but each tile has to index its own copy.
_CANDIDATES_PER_QUERY = 200
_MAX_CANDIDATE_REPLICAS = 16


def join_in_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join that distributes the row pairs of each hot key across tasks as a grid of tiles.

    The number of tiles per key is capped at the number of shuffle partitions, so row replication
    is bounded regardless of key size. Aggregate the result before shuffling it again.
    """
    left_tiles, right_tiles = _partition_into_tiles(
        left, right, on, tile_rows, tile_rows
    )
    return left_tiles.join(right_tiles.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cogroup both sides by key and tile, and apply ``search_fn`` to each tile.

    Every query-candidate pair falls in one tile, but the pairs are never materialized. Tiles per
    key are capped as in :func:`join_in_tiles`, and are sized for far more candidates than queries.
    """
    candidate_rows = tile_rows * _CANDIDATES_PER_QUERY
    sides = _partition_into_tiles(
        queries, candidates, on, tile_rows, candidate_rows, _MAX_CANDIDATE_REPLICAS
    )
    query_groups, candidate_groups = (
        side.groupBy(*on, "_row", "_column") for side in sides
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(search_fn, schema)


def join_sampled(
    left: DataFrame, right: DataFrame, on: Sequence[str], partners: int
) -> DataFrame:
    """Join each left row to a deterministic sample of about ``partners`` right rows with its key."""
    bucket_counts = right.groupBy(*on).agg(ceil(count("*") / partners).alias("_lots"))
    hot_keys = broadcast_if_small(pin_as_table(bucket_counts.filter("_lots > 1")))

    def add_salt(df: DataFrame) -> DataFrame:
        salt = _lot(df, "_lots").alias("_lot")
        return join_skewed(df, hot_keys, on, "left").select(*df.columns, salt)

    return add_salt(left).join(add_salt(right), [*on, "_lot"]).drop("_lot")


def _partition_into_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_tile_rows: int,
    right_tile_rows: int,
    max_right_replicas: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides by join key and tile coordinates (``_row``, ``_column``)."""
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_keys = union_by_name(
        [left.selectExpr(*on, "true is_left"), right.selectExpr(*on, "false is_left")]
    )
    grid_sizes = (
        all_keys.groupBy(*on)
        .agg(
            ceil(count_if("is_left") / left_tile_rows).alias("rows"),
            ceil(count_if(~col("is_left")) / right_tile_rows).alias("columns"),
        )
        .filter("greatest(rows, columns) > 1")
        .withColumn("room", expr(f"{n_partitions} DIV greatest(columns, 1)"))
        .withColumn("room", least("room", lit(max_right_replicas or n_partitions)))
        .withColumn(
            "_rows", expr(f"least(rows, greatest(room, {math.isqrt(n_partitions)}))")
        )
        .selectExpr(
            *on,
            "_rows",
            f"least(columns, {n_partitions} DIV greatest(_rows, 1)) AS _columns",
        )
    )
    grid_sizes = broadcast_if_small(pin_as_table(grid_sizes))
    tile_key = [*on, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        replica_ids = sequence(lit(0), greatest(f"{replica_col}s", lit(1)) - 1)
        return (
            join_skewed(df, grid_sizes, on, "left").select(
                *df.columns,
                _lot(df, f"{salt_col}s").alias(salt_col),
                explode(replica_ids).alias(replica_col),
            )
            # Tiles are small in bytes but compute-heavy, so AQE must not coalesce their partitions.
            .repartition(n_partitions, *tile_key)
        )

    return assign_tiles(left, "_row", "_column"), assign_tiles(right, "_column", "_row")


def _lot(df: DataFrame, n_buckets_col: str) -> Column:
    return pmod(xxhash64(*df.columns), greatest(n_buckets_col, lit(1)))
