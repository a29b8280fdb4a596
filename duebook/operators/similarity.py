"""Exact Jaccard set similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from duebook.operators.frames import join_skewed, pin

_SIGNATURE_TOKENS = 3


def find_similar_sets(
    sets: DataFrame, scope_cols: Sequence[str], threshold: Decimal
) -> DataFrame:
    """Return pairs (``key`` < ``other_key``) whose ``tokens`` have a ``similarity`` >= ``threshold``.

    ``key`` must be unique within ``scope_cols``, and ``tokens`` a non-empty array of distinct values.

    Uses prefix filtering: with tokens sorted by ascending frequency, two similar sets must share
    three tokens in their prefixes (Wang et al., "Local similarity search for unstructured text",
    2016). Only sets of similar size that share such a triple are joined, and a 64-bit bitmap filter
    prunes most of those candidates before any tokens are compared. There are no false negatives.
    """
    if not Decimal("0.5") < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0.5 and at most 1, got {threshold}"
        )
    sorted_sets = pin(
        _sort_tokens_by_frequency(sets, scope_cols).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    size = F.size("tokens")
    smaller_signatures = _build_signatures(sorted_sets, scope_cols, threshold, size)
    larger_signatures = _build_signatures(
        sorted_sets, scope_cols, threshold, ceil(size * threshold).cast("int")
    )
    # The size difference and the bitmaps' Hamming distance are both lower bounds on the symmetric difference.
    min_symmetric_diff = expr(
        "greatest(abs(size - other_size), bit_count(bits ^ other_bits))"
    )
    numerator, denominator = threshold.as_integer_ratio()
    candidates = (
        smaller_signatures.join(
            _prefix_with_other(larger_signatures, "id", "size", "bits"), "signature"
        )
        .filter("size < other_size OR size = other_size AND id < other_id")
        .filter(
            min_symmetric_diff * (denominator + numerator)
            <= expr("size + other_size") * (denominator - numerator)
        )
        .select("id", "other_id")
        .distinct()
    )
    return (
        candidates.join(sorted_sets, "id")
        .join(
            _prefix_with_other(sorted_sets, "id", "key", "tokens"),
            [*scope_cols, "other_id"],
        )
        .withColumn("shared", F.size(array_intersect("tokens", "other_tokens")))
        .withColumn("either", expr("size(tokens) + size(other_tokens) - shared"))
        .filter(col("shared") >= col("either") * threshold)
        .selectExpr(
            *scope_cols,
            "least(key, other_key) AS key",
            "greatest(key, other_key) AS other_key",
            "shared / either AS similarity",
        )
    )


def _prefix_with_other(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"other_{column}" for column in columns})


def _sort_tokens_by_frequency(sets: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    exploded = sets.select(*scope_cols, "key", explode("tokens").alias("token"))
    token_key = [*scope_cols, "token"]
    return (
        join_skewed(exploded, exploded.groupBy(*token_key).count(), token_key)
        .groupBy(*scope_cols, "key")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
    )


def _build_signatures(
    sorted_sets: DataFrame,
    scope_cols: Sequence[str],
    threshold: Decimal,
    min_match_size: Column,
) -> DataFrame:
    """Return one signature row per set and triple of prefix tokens; very small sets use fewer tokens.

    A pair is joined in the size ``band`` of its smaller set, so each set emits signatures for every
    band from that of ``min_match_size`` up to its own. To limit the number of triples for large
    sets, higher bands hash tokens into more ``classes``, and tokens are only combined within a
    class. The prefix is long enough that at least one class must contain a complete shared triple.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def min_overlap_sql(size_sum: str) -> str:
        return f"int((({size_sum}) * {numerator}L + {numerator + denominator - 1}) DIV {numerator + denominator})"

    # A band is a size truncated to its two most significant bits: 1, 2, 3, 4, 6, 8, 12, 16, 24, etc.
    size_to_band = "n -> n - n % shiftleft(1, greatest(length(bin(n)) - 2, 0))"
    bands = expr(f"array_distinct(transform(sequence(smallest, size), {size_to_band}))")
    bitmap = expr(
        "aggregate(codes, 0L, (bits, code) -> bits | shiftleft(1L, int(code >>> 58)))"
    )
    max_unmatched = f"size - {min_overlap_sql('size + greatest(band, smallest)')}"
    signatures = (
        sorted_sets.withColumns({"size": F.size("tokens"), "smallest": min_match_size})
        .withColumn("codes", transform("tokens", lambda token: xxhash64(token)))
        .withColumn("bits", bitmap)
        .withColumn("band", explode(bands))
        .withColumn(
            "width", expr(f"least({min_overlap_sql('2 * band')}, {_SIGNATURE_TOKENS})")
        )
        .withColumn("classes", expr("shiftleft(1, greatest(length(bin(band)) - 5, 0))"))
        .withColumn(
            "front",
            expr(f"slice(codes, 1, {max_unmatched} + classes * (width - 1) + 1)"),
        )
        .withColumn("class", expr("explode(sequence(0, classes - 1))"))
        .withColumn("rest", expr("filter(front, code -> pmod(code, classes) = class)"))
        .withColumn("signature", xxhash64(*scope_cols, "band"))
    )
    for step in range(_SIGNATURE_TOKENS):
        signatures = signatures.selectExpr(
            "*", f"posexplode(if(width > {step}, rest, array(0L))) AS (place, code)"
        ).selectExpr(
            *("id", "size", "bits", "width"),
            "xxhash64(signature, code) AS signature",
            "slice(rest, place + 2, size) AS rest",
        )
    return signatures.selectExpr("signature", "id", "bigint(size) AS size", "bits")
