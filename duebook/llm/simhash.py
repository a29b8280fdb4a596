"""Group near-duplicate documents using SimHash fingerprints of their word shingles.

Each text is read once and reduced to 64 bits. Fingerprints are deduplicated before comparison, so
large groups of exact duplicates add no comparison cost.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from duebook.llm.anchors import find_near_duplicate_edges
from duebook.llm.columns import unique_column_name
from duebook.llm.texts import apply_text_udf
from duebook.operators.frames import join_skewed, pin_as_table
from duebook.operators.graphs import connected_components

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash with the bits set in more than half of the XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text shorter than ``shingle_words`` is treated as a single shingle. A null
    text or one without words hashes to 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in encoded], pa.int64()
        )

    return apply_text_udf(simhash_batch, "long", text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    bit_votes = np.zeros(64, np.int64)
    for shingles in batched(
        map(b" ".join, zip(*shifted, strict=False)), _SHINGLE_BATCH_SIZE
    ):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            shingles
        )
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Texts without words, including
    nulls, form one group. Rows with a null id are grouped too, but ``component_id`` is null only if
    every id in the group is null. Duplicate rows are preserved, other columns are dropped, and
    empty input gives empty output. Texts are never truncated, so a task needs tens of times the
    size of the longest text in memory.
    """
    fingerprints = pin_as_table(
        docs.select(
            col(doc_id).alias("doc_id"),
            fingerprint(col(text), shingle_words).alias("fingerprint"),
        )
    )
    # The small input fans out into many replicas, so partitions must not be coalesced by size.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = fingerprints.select("fingerprint").distinct().repartition(n_partitions)
    edges = pin_as_table(find_near_duplicate_edges(distinct, max_distance).distinct())
    components = pin_as_table(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    members = join_skewed(fingerprints, components, ["fingerprint"], "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(members, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id.

    Rows with equal or null ids are distinguished by a hash of their text, and null ids sort last.
    Columns may have any names and are returned unchanged. Empty input gives empty output.
    """
    key_col = unique_column_name(docs, "_identity")
    row_key = struct(
        isnull(doc_id).alias("is_unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("digest"),
    )
    # Stored fields are all nullable. Match that type, or the join would shuffle the texts again.
    keyed = docs.withColumn(key_col, row_key.cast(docs.select(row_key).dtypes[0][1]))
    groups = near_duplicate_groups(keyed, shingle_words, max_distance, key_col, text)
    canonical_keys = groups.select(col("component_id").alias(key_col)).distinct()
    return keyed.dropDuplicates([key_col]).join(canonical_keys, key_col).drop(key_col)
