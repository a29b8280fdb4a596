"""The six aging buckets.

For a width of ``w`` days, bucket 0 holds items not yet due, bucket 1 days 0 to ``w``, buckets 2
to 4 the next ``w`` days each, and bucket 5 everything older. An undated item has no bucket but is
still included in ``balance``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit, when

from duebook.functions.money import total

BUCKET_COLUMNS = ("intv0", "intv1", "intv2", "intv3", "intv4", "intv5")
AMOUNT_COLUMNS = (*BUCKET_COLUMNS, "balance")


def age_in_days(day: Column | str, as_of: Column | date) -> Column:
    """Return calendar days from ``day`` to ``as_of``: negative for later dates, null if undated."""
    return datediff(lit(as_of), day)


def bucket_index(days: Column, width: Column | int) -> Column:
    """Return the bucket index, 0 to 5, for an age in days."""
    width = lit(width).cast("bigint")
    bucket = when(days < 0, 0)
    for index in range(1, 5):
        bucket = bucket.when(days <= width * index, index)
    return bucket.when(days.isNotNull(), 5)


def aged(items: DataFrame, as_of: Column | date, width: Column | int) -> DataFrame:
    """Add ``days`` and ``bucket`` columns based on each row's ``date``."""
    with_days = items.withColumn("days", age_in_days("date", as_of))
    return with_days.withColumn("bucket", bucket_index(col("days"), width))


def bucket_columns() -> list[Column]:
    """Return one column per bucket, with ``balance`` in the row's ``bucket`` and 0 in the rest."""
    return [
        expr(f"if(bucket = {index}, balance, 0)").alias(name)
        for index, name in enumerate(BUCKET_COLUMNS)
    ]


def bucket_totals() -> list[Column]:
    """Return aggregate expressions that sum ``balance`` per ``bucket`` and over all rows."""
    per_bucket = [
        total(expr(f"if(bucket = {index}, balance, NULL)")).alias(name)
        for index, name in enumerate(BUCKET_COLUMNS)
    ]
    return [*per_bucket, total("balance").alias("balance")]


def amount_totals() -> list[Column]:
    """Return aggregate expressions that sum the existing bucket columns and ``balance``."""
    return [total(name).alias(name) for name in AMOUNT_COLUMNS]
