"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from duebook.operators.running import WindowFrame, running_sum, with_running_aggregates


def compute_lower_medians(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    output_column: str,
    min_rows: int = 1,
) -> DataFrame:
    """Return the lower median of each group with at least ``min_rows`` non-null values.

    Spark's built-in exact median holds all distinct values of a group in one task. This instead
    counts each value and picks the first whose cumulative count reaches half the group size.
    """
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_by, value.alias(output_column))
        .count()
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        group_by,
        [output_column],
        reached=running_sum(col("count")),
        size=running_sum(col("count"), WindowFrame.ALL),
    )
    return (
        cumulative_counts.filter(col("size") >= min_rows)
        .filter("2 * (reached - count) < size AND size <= 2 * reached")
        .select(*group_by, output_column)
    )
