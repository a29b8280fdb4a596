"""Bitmap-based membership tests that avoid shuffling the rows being tested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitmap_construct_agg,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from duebook.operators.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
    union_by_name,
)

# Size of the bitmaps built by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES


def bitmap_might_contain(keys: DataFrame, n_bytes: int) -> Column:
    """Return a predicate that is true for rows matching ``keys``, with possible false positives.

    Rows are compared on the columns of ``keys``. The keys are hashed into a bitmap (a single-hash
    Bloom filter) of about ``n_bytes``, capped at the broadcast limit. Too many keys only raise the
    false positive rate.
    """
    n_pages = min(n_bytes, MAX_BROADCAST_BYTES - 1) // _PAGE_BYTES + 1
    bit_index = pmod(xxhash64(*keys.columns), lit(n_pages * _PAGE_BITS))
    page = floor(bit_index / _PAGE_BITS)
    bit_offset = bit_index % _PAGE_BITS
    empty_pages = keys.sparkSession.range(n_pages).toDF("page")
    # Convert the bitmap to 64-bit words so that lookups don't copy any of it.
    words_sql = f"""transform(sequence(1, {_PAGE_BYTES}, 8),
        start -> bigint(conv(hex(substr(bits, start, 8)), 16, -10)))"""
    bitmap = (
        union_by_name(
            [keys.select(page.alias("page"), bit_offset.alias("bit")), empty_pages]
        )
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bits"))
        .withColumn("words", expr(words_sql))
        .agg(flatten(sort_array(collect_list(struct("page", "words")))["words"]))
    )
    word = get(bitmap.scalar(), shiftright(bit_index, 6).cast("int"))
    # Words were parsed as big-endian, so XOR with 56 reverses the byte order.
    return bit_get(word, (bit_index % 64).cast("int").bitwiseXOR(56)) == 1


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows matching ``keys`` before a join. False positives may remain.

    This scans ``keys`` an extra time, so they should be materialized.
    """
    return df.filter(bitmap_might_contain(keys, estimate_size_bytes(keys)))


def build_id_bitmap(keys: DataFrame, scope: str, id_column: str) -> DataFrame:
    """Pack the ids of each ``scope`` into a bitmap with one row per block of 64 consecutive ids."""
    bit_mask = expr(f"shiftleft(1L, int({id_column} & 63))")
    word_index = shiftright(id_column, 6).alias("_word")
    return keys.groupBy(scope, word_index).agg(bit_or(bit_mask).alias("_bits"))


def with_membership_flag(
    df: DataFrame, id_column: str, id_bitmap: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if and only if the row's id is in ``id_bitmap``.

    ``id_bitmap`` is the materialized output of :func:`build_id_bitmap`. ``df`` is shuffled only if
    the bitmap is too large to broadcast.
    """
    bit = bit_get("_bits", col(id_column).bitwiseAND(63).cast("int"))
    return (
        df.withColumn("_word", shiftright(id_column, 6))
        .join(broadcast_if_small(id_bitmap), id_bitmap.columns[:-1], "left")
        .select(*df.columns, bit.eqNullSafe(1).alias(flag_column))
    )
