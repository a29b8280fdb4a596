"""Helpers for reproducible model training."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_EXAMPLES_PER_TASK = 100_000
_MIN_TASKS = 4


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into a Spark ML ``features`` vector column."""
    elements_sql = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(expr(f"array({elements_sql})")).alias("features")


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str]
) -> DataFrame | None:
    """Repartition and sort ``df`` by its unique key, or return None if it is empty.

    A seeded estimator draws random numbers row by row within each partition, so reproducible
    training also requires fixed partitioning and row order.
    """
    n_rows = df.count()
    n_partitions = max(math.ceil(n_rows / _EXAMPLES_PER_TASK), _MIN_TASKS)
    return (
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
        if n_rows
        else None
    )
