"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, which becomes a straggler when one customer
or ledger holds a third of the rows. Here the rows are range-partitioned into partitions of similar
size, so that a large group spans many of them. Windows run within each partition, and per-partition
summary rows carry a group's state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from duebook.operators.frames import pin

_GLOBAL_GROUP_COL = "_group"
_PARTITION_COL = "_slice"
_POSITION_COL = "_place"
# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITIONS_PER_PARTITION = 2**33


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    THROUGH = "the rows before it, and itself"
    BEFORE = "the rows before it"
    AFTER = "the rows after it"
    ALL = "every row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per partition and merged. Use the factories below."""

    value: Column
    over: WindowFrame
    summarize: Callable[[Column], Column]
    accumulate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(
    value: Column, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Sum the values in the window frame. The result is null if there are none."""
    return RunningAggregate(
        value, frame, F.sum, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def running_min(
    value: Column, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Take the minimum value in the window frame."""
    return RunningAggregate(value, frame, F.min, F.min, least)


def nearest(value: Column, frame: WindowFrame) -> RunningAggregate:
    """Take the non-null value in the window frame that is closest to the current row."""
    if frame is WindowFrame.ALL:
        raise ValueError("the nearest value is sought in one direction only")
    agg_fn = min_by if frame is WindowFrame.AFTER else max_by
    return RunningAggregate(
        value,
        frame,
        lambda column: agg_fn(column, when(column.isNotNull(), col(_POSITION_COL))),
        lambda column: last(column, ignorenulls=True),
        coalesce,
    )


def row_number() -> RunningAggregate:
    """Number the rows of each group from 1, as a bigint."""
    return running_sum(lit(1))


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate. Ties in ``order_by`` get an arbitrary but fixed order.

    Range partition boundaries are sampled, so the sorted rows are checkpointed before being read
    twice.
    """
    columns = df.columns
    if not group_by:
        df = df.withColumn(_GLOBAL_GROUP_COL, lit(0))
        group_by = [_GLOBAL_GROUP_COL]
    sort_keys = [*group_by, *order_by]
    window_keys = [_PARTITION_COL, *group_by]
    partitioned = pin(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                _PARTITION_COL: spark_partition_id(),
                _POSITION_COL: monotonically_increasing_id(),
            }
        )
    )
    local_aggregates = {
        name: spec.accumulate(spec.value).over(
            _build_window_spec(window_keys, _POSITION_COL, spec.over)
        )
        for name, spec in aggregates.items()
    }
    n_partitions = partitioned.rdd.getNumPartitions()
    if n_partitions <= 1:
        return partitioned.withColumns(local_aggregates).select(*columns, *aggregates)

    # Small enough to broadcast: only a partition's first and last group can cross a boundary, so
    # there are at most two rows per partition.
    carryover = broadcast(
        _compute_partition_carryover(partitioned, group_by, aggregates)
    )
    merged_aggregates = (
        spec.merge(col(name), col(f"_rest_{name}")).alias(name)
        for name, spec in aggregates.items()
    )
    return (
        # Hash partitioning would send several range partitions to some tasks and none to others.
        partitioned.repartitionById(n_partitions, _PARTITION_COL)
        .withColumns(local_aggregates)
        .join(carryover, _null_safe_join_condition(window_keys), "left")
        .select(*columns, *merged_aggregates)
    )


def _compute_partition_carryover(
    partitioned: DataFrame,
    group_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each partition of a multi-partition group, aggregate the group's other partitions."""

    def aggregate_other_partitions(name: str, spec: RunningAggregate) -> Column:
        def accumulate_partials(frame: WindowFrame) -> Column:
            return spec.accumulate(col(f"_own_{name}")).over(
                _build_window_spec(group_by, _PARTITION_COL, frame)
            )

        if spec.over is WindowFrame.ALL:
            return spec.merge(
                accumulate_partials(WindowFrame.BEFORE),
                accumulate_partials(WindowFrame.AFTER),
            )
        return accumulate_partials(
            WindowFrame.AFTER if spec.over is WindowFrame.AFTER else WindowFrame.BEFORE
        )

    # A group that crosses a boundary starts the next partition, so one row per partition finds it.
    boundary_keys = partitioned.filter(
        f"{_POSITION_COL} % {_POSITIONS_PER_PARTITION} = 0"
    ).selectExpr(*_keys(group_by))
    boundary_groups = partitioned.join(
        broadcast(boundary_keys), _null_safe_join_condition(group_by), "left_semi"
    )
    partial_keys = [_PARTITION_COL, *group_by]
    partials = (
        spec.summarize(spec.value).alias(f"_own_{name}")
        for name, spec in aggregates.items()
    )
    carryover = {
        f"_rest_{name}": aggregate_other_partitions(name, spec)
        for name, spec in aggregates.items()
    }
    return (
        boundary_groups.groupBy(*partial_keys)
        .agg(*partials)
        .withColumns(carryover)
        .selectExpr(*_keys(partial_keys), *carryover)
    )


def _keys(columns: Sequence[str]) -> list[str]:
    return [f"`{column}` AS `_key_{column}`" for column in columns]


def _null_safe_join_condition(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{column}` <=> `_key_{column}`" for column in columns))


def _build_window_spec(
    keys: Sequence[str], place: str, frame: WindowFrame
) -> WindowSpec:
    # Spark recomputes a shrinking frame for each row, so AFTER is a growing frame in reverse order.
    window = Window.partitionBy(*keys).orderBy(
        desc(place) if frame is WindowFrame.AFTER else place
    )
    frame_end = {
        WindowFrame.THROUGH: Window.currentRow,
        WindowFrame.ALL: Window.unboundedFollowing,
    }.get(frame, -1)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
