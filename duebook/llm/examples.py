"""Build size-limited, reproducible training sets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

_NUM_FOLDS = 5
_TRAINING_TASKS = 4


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the fixed 20% holdout set, never used for training; false for null."""
    return coalesce(crc32(doc_id.cast("string")) % _NUM_FOLDS == 0, lit(False))


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` ids outside the holdout set.

    Ids are sampled by hash, so the sample is deterministic, and the text is never shuffled. Labels
    other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & ~is_held_out(col("doc_id")))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def bounded_sample(examples: DataFrame, max_examples: int) -> DataFrame:
    """Deterministically sample at most ``max_examples`` rows, ordered by a hash of their values."""
    return examples.orderBy(xxhash64(*examples.columns)).limit(max_examples)


@contextmanager
def training_set(examples: DataFrame, max_examples: int) -> Iterator[DataFrame]:
    """Yield a cached, bounded sample with fixed partitioning so seeded training is reproducible."""
    sample = (
        bounded_sample(examples, max_examples).repartition(_TRAINING_TASKS).persist()
    )
    try:
        yield sample
    finally:
        sample.unpersist()
