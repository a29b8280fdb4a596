"""Mix sources to target weights by Poisson resampling, using only Spark SQL functions.

Each source is assigned the repetition rate needed to reach its target share. A document's copy
count is drawn from a Poisson distribution with that mean. All randomness comes from hashing the
document, so the output and its order are deterministic across task retries and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from duebook.llm.columns import unique_column_name
from duebook.operators.frames import broadcast_if_small, pin_as_table

# Documents with a higher repetition rate are repartitioned before replication to avoid skew.
_MAX_RATE_WITHOUT_SHUFFLE = 64
_COPIES_PER_CHUNK = 1_024
# At or above this count, Stirling's series approximates the log-factorial to 11 decimal places.
_STIRLING_THRESHOLD = 1_000


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Resample and shuffle documents so that each source has its target share of the characters.

    ``weights`` sets the relative shares and need not be normalized; unlisted sources are dropped.
    By default, shares are proportional to ``size ** (1 / temperature)``, which upsamples small
    sources. The expected output size is ``epochs`` times the input size.

    Adds the source's ``repeat_rate``, a zero-based ``copy`` index, and ``shuffle_key``, by which
    the result is globally sorted. Existing columns with those names are overwritten.

    A null source is treated like any other, and null or empty text counts as one character. Rows
    with the same id and text draw the same copy count. Empty input gives empty output. Heavily
    upsampled sources are replicated in small chunks across many tasks, however few rows they have.
    Texts are never split or truncated.
    """
    join_key = unique_column_name(docs, "_source")
    rate_col = unique_column_name(docs, "_rate")
    rates_df = compute_repetition_rates(
        docs, weights, temperature, epochs, source, text
    ).select(struct("source").alias(join_key), col("repeat_rate").alias(rate_col))
    hash_col, copies_col, start_col = (
        unique_column_name(docs, name) for name in ("_draw", "_copies", "_first")
    )
    chunk_starts = sequence(lit(0), col(copies_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks_df = (
        docs.withColumn(join_key, struct(col(source).alias("source")))
        .withColumn(hash_col, xxhash64(lit(seed), doc_id, text))
        .join(broadcast_if_small(rates_df), join_key)
        .withColumn(
            copies_col, poisson_quantile(_hash_to_uniform(col(hash_col)), col(rate_col))
        )
        .withColumn(start_col, explode(when(col(copies_col) > 0, chunk_starts)))
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_high_rate = col(rate_col) > _MAX_RATE_WITHOUT_SHUFFLE
    if not rates_df.filter(is_high_rate).isEmpty():
        chunks_df = chunks_df.filter(~is_high_rate).union(
            chunks_df.filter(is_high_rate).repartition(
                n_partitions, hash_col, start_col
            )
        )

    chunk_end = least(col(start_col) + _COPIES_PER_CHUNK, copies_col) - 1
    replicated_df = (
        chunks_df.withColumn("repeat_rate", col(rate_col))
        .withColumn("copy", explode(sequence(start_col, chunk_end)))
        .withColumn("shuffle_key", _hash_to_uniform(xxhash64(hash_col, "copy")))
        .drop(join_key, rate_col, hash_col, copies_col, start_col)
    )
    # Keys are uniform, so equal-width range partitions sort globally without sampling boundaries.
    partition_id = (col("shuffle_key") * n_partitions).cast("int")
    return replicated_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute ``size``, ``target_share`` and ``repeat_rate`` for each ``source``.

    Shares are normalized over the sources present in ``docs``; see :func:`mix_sources`. Raises
    ``ValueError`` for negative or non-finite weights or epochs, or a non-positive temperature.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    if not temperature > 0:
        raise ValueError("the temperature must be positive")
    size = F.sum(greatest(length(text), lit(1)))
    sizes_df = pin_as_table(
        docs.groupBy(col(source).alias("source")).agg(size.alias("size"))
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return sizes_df.withColumns({"target_share": share, "repeat_rate": rate})


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because P(X = 0) underflows for means above 745.
    Time and memory grow with the square root of the mean.
    """

    def build_state(log_mass: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_mass"])
        candidate = when(cdf <= probability, count).otherwise(acc["count"])
        return build_state(acc["log_mass"] + log(mean / count), cdf, candidate)

    # The tail probability beyond this distance from the mean is less than 2^-53.
    radius = 10 * sqrt(mean) + 12
    min_count = when(
        mean - radius >= _STIRLING_THRESHOLD, floor(mean - radius)
    ).otherwise(0)
    log_mass = when(min_count > 0, _stirling_log_mass(min_count, mean)).otherwise(-mean)
    counts = sequence(min_count + 1, floor(mean + radius))
    quantile = aggregate(
        counts, build_state(log_mass, lit(0.0), min_count), update_state
    )["count"]
    return when(mean > 0, quantile).otherwise(0)


def _stirling_log_mass(count: Column, mean: Column) -> Column:
    delta = mean - count
    return (
        count * log1p(delta / count)
        - delta
        - log(2 * math.pi * count) / 2
        - 1 / (12 * count)
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = coalesce(
        try_element_at(weight_map, col("source").cast("string")), lit(0.0)
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(source_weight)


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the upper 53 bits of a hash to a uniform double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(2**53)
