"""Remove repeated passages from a corpus, detected by doubling the window length at each level.

A window of words can only repeat if every shorter window inside it does. Short windows are counted
over the whole corpus first, and only the text *segments* in which every window repeats advance to
the next level, where the window length doubles. Iteration stops when no segments remain or the
target length is reached: a longer repeat is a chain of such windows and needs no extra level.

At each level, segments are hash-partitioned into blocks of bounded size. A block emits one
fingerprint per distinct window, so even a passage found in a third of all documents causes no skew.
Early levels use short fingerprints, since a collision only advances a segment to the next level.
The last level compares 64 bits within buckets chosen by a second hash, so a unique window that
reaches it has a false positive probability of about 1 in 10^13, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from duebook.llm.byte_words import ByteWords, window_hashes, window_starts
from duebook.llm.columns import unique_column_name, expand_struct
from duebook.llm.parcels import (
    group_indices_by_destination,
    is_duplicated,
    compress_sorted_ints,
    compress_ints,
    split_like,
    unpack_ascending,
    unpack_numbers,
)
from duebook.llm.texts import BATCH_BYTES, to_struct_array, slice_by_size
from duebook.operators.frames import broadcast_if_small, pin_as_table

WINDOW_WORDS = 35
INITIAL_WINDOW_WORDS = 8
BLOCK_BYTES = 4 * 1024 * 1024

# A bucket holds about as many windows as a block, giving a collision rate of a few percent.
_SHORT_FINGERPRINT_BITS = 24
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_length: int = INITIAL_WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word of ``text`` that is part of a repeated sequence of ``window`` words.

    All occurrences are removed, including the first, and repeats within a single text count. Words
    are split on ASCII whitespace. Adds ``n_words``, ``n_removed``, the ``removed`` spans (``start``
    and ``length`` in words) and ``kept_text``, which preserves the spacing of the remaining words.

    All rows are preserved, and empty input gives empty output. Null and empty texts have no words
    and pass through unchanged. Duplicate rows count as repeats of each other, and ``doc_id`` may be
    null. Existing columns with the output names are overwritten. Task memory is about 30 times
    ``block_bytes`` or the size of the longest text, whichever is larger.
    """
    key_col = unique_column_name(docs, "_doc")
    spans_col = unique_column_name(docs, "_spans")
    *_, (_, repeats) = iter_repeat_levels(docs, window, first_length, block_bytes)
    span = struct("start", col("n_words").alias("length"))
    doc_spans = repeats.groupBy(col("doc").alias(key_col)).agg(
        collect_set(span).alias(spans_col)
    )
    joined = docs.withColumn(key_col, _doc_key()).join(
        broadcast_if_small(pin_as_table(doc_spans)), key_col, "left"
    )
    return expand_struct(joined, _remove_spans(col("text"), col(spans_col))).drop(
        key_col, spans_col
    )


def iter_repeat_levels(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_length: int = INITIAL_WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and its remaining segments of at least ``window`` words.

    Each segment has a ``doc`` key, a ``start`` word offset and ``n_words``. Every level is
    materialized to shared storage, so losing an executor does not recompute earlier levels.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    text = col("text").cast("binary")
    segments = docs.filter(text.isNotNull()).select(
        _doc_key().alias("doc"),
        lit(0).cast("long").alias("start"),
        F.length(text).alias("n_bytes"),
        text.alias("text"),
    )
    length = min(first_length, window)
    n_bytes = _total_bytes(segments)
    while True:
        level = _WindowCountPass(
            length, window, max(math.ceil(n_bytes / block_bytes), 1)
        )
        segments = pin_as_table(level.survivors(segments))
        yield length, segments.select("doc", "start", "n_words")
        if level.is_last or not (n_bytes := _total_bytes(segments)):
            return
        length = min(2 * length, window)


def _doc_key() -> Column:
    """Build the join key. Rows with equal keys have the same text and the same spans to remove."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def _total_bytes(segments: DataFrame) -> int:
    return segments.agg(F.sum("n_bytes")).first()[0] or 0


@dataclass(frozen=True)
class _WindowCountPass:
    """One pass that counts ``length``-word windows in ``n_blocks`` blocks and as many buckets."""

    length: int
    window: int
    n_blocks: int

    @property
    def is_last(self) -> bool:
        return self.length == self.window

    def survivors(self, segments: DataFrame) -> DataFrame:
        """Match window fingerprints across blocks and return the runs of repeated windows.

        The request and extraction stages reuse one shuffle of the texts. A block's contents and
        order are deterministic, so responses remain valid even if the block is recomputed.
        """
        block_id = pmod(xxhash64("doc", "start"), lit(self.n_blocks)).alias("block")
        blocks = segments.select(block_id, "doc", "start", "text").repartition("block")
        responses = (
            blocks.groupBy("block")
            .applyInArrow(
                lambda block: self._ask(block),
                "bucket long, sender long, places binary, fingerprints binary",
            )
            .groupBy("bucket")
            .applyInArrow(_find_repeated_windows, "receiver long, places binary")
        )
        segment_schema = StructType.fromDDL(
            "start long, n_words long, n_bytes long, text binary"
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("receiver"))
            .applyInArrow(
                lambda block, block_responses: self._cut(block, block_responses),
                StructType([segments.schema["doc"], *segment_schema]),
            )
        )

    def _windows(self, words: ByteWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position in the block, its hash and its bucket key."""
        positions = window_starts(words.owners, self.length)
        hashes = window_hashes(words.hashes(), self.length)[positions]
        if self.is_last:
            return (
                positions,
                hashes,
                window_hashes(words.hashes(seed=1), self.length)[positions],
            )
        return positions, hashes, hashes >> _SHORT_FINGERPRINT_BITS

    def _ask(self, block: pa.Table) -> pa.Table:
        """Build one lookup request per bucket from the block's distinct windows.

        Windows repeated within the block are already known to be duplicates. Their positions are
        sent without fingerprints to the bucket whose id matches the block's.
        """
        block_id = block["block"][0].as_py()
        positions, hashes, bucket_keys = self._windows(
            ByteWords.of(_sort_block(block)["text"])
        )
        order = (
            np.lexsort((bucket_keys, hashes)) if self.is_last else np.argsort(hashes)
        )
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        ties = ties[bucket_keys[order[ties]] == bucket_keys[order[ties + 1]]]
        should_send = np.ones(len(positions), bool)
        is_local_repeat = np.zeros(len(positions), bool)
        should_send[order[ties + 1]] = False
        is_local_repeat[order[ties]] = is_local_repeat[order[ties + 1]] = True

        messages = [
            (block_id, block_id, compress_sorted_ints(positions[is_local_repeat]), None)
        ]
        positions = positions[should_send]
        hashes = hashes[should_send]
        fingerprints = hashes if self.is_last else hashes % 2**_SHORT_FINGERPRINT_BITS
        for bucket, indices in group_indices_by_destination(
            bucket_keys[should_send] % self.n_blocks
        ):
            messages.append(
                (
                    bucket,
                    block_id,
                    compress_sorted_ints(positions[indices]),
                    compress_ints(fingerprints[indices]),
                )
            )
        names = ("bucket", "sender", "places", "fingerprints")
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.table(list(map(pa.array, zip(*messages, strict=True), types)), names)

    def _cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Extract the runs of repeated windows that span at least ``window`` words."""
        block = _sort_block(block)
        words = ByteWords.of(block["text"])
        is_repeat = np.zeros(len(words) + 1, bool)
        for payload in responses["places"].to_pylist():
            is_repeat[unpack_ascending(payload)] = True
        # Break runs at text boundaries, which runs of single-word windows could otherwise cross.
        continues_run = np.append(False, is_repeat[1:] & is_repeat[:-1])
        continues_run[words.firsts] = False
        starts = np.flatnonzero(is_repeat & ~continues_run)
        ends = np.flatnonzero(is_repeat[:-1] & ~continues_run[1:]) + self.length
        starts, ends = (
            bounds[ends - starts >= self.window] for bounds in (starts, ends)
        )
        row_indices = np.searchsorted(words.firsts, starts, side="right") - 1
        byte_starts = words.starts[starts]
        byte_ends = words.ends[ends - 1]
        byte_ranges = zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
        return pa.table(
            {
                "doc": block["doc"].take(row_indices),
                "start": block["start"].to_numpy()[row_indices]
                + starts
                - words.firsts[row_indices],
                "n_words": ends - starts,
                "n_bytes": byte_ends - byte_starts,
                "text": pa.array(
                    [
                        None if self.is_last else words.data[start:end]
                        for start, end in byte_ranges
                    ],
                    pa.binary(),
                ),
            }
        )


def _sort_block(block: pa.Table) -> pa.Table:
    keys = (
        block.select(["doc", "start"])
        .flatten()
        .rename_columns(["id", "digest", "start"])
    )
    return block.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _find_repeated_windows(bucket: pa.Table) -> pa.Table:
    """Return the positions of repeated windows, keyed by the block that sent them."""
    is_request = bucket["fingerprints"].is_valid()
    requests = bucket.filter(is_request)
    local_repeats = bucket.filter(pc.invert(is_request))
    receivers = local_repeats["sender"].to_pylist()
    payloads = local_repeats["places"].to_pylist()
    if fingerprints := list(map(unpack_numbers, requests["fingerprints"].to_pylist())):
        repeat_masks = split_like(
            is_duplicated(np.concatenate(fingerprints)), fingerprints
        )
        for sender, positions, mask in zip(
            requests["sender"], requests["places"], repeat_masks
        ):
            if mask.any():
                receivers.append(sender.as_py())
                payloads.append(
                    compress_sorted_ints(unpack_ascending(positions.as_py())[mask])
                )
    return pa.table(
        {
            "receiver": pa.array(receivers, pa.int64()),
            "places": pa.array(payloads, pa.binary()),
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Build a struct of the :func:`remove_repeats` columns. Spans may overlap or be unsorted."""
    stats_ddl = "n_words: long, n_removed: long, removed: array<struct<start: long, length: long>>"

    @arrow_udf(f"struct<{stats_ddl}, kept_text: binary>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batches = slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES
        )
        return pa.concat_arrays(
            [_remove_spans_batch(texts[batch], span_lists[batch]) for batch in batches]
        )

    return remove_spans_udf(text.cast("binary"), spans).cast(
        f"struct<{stats_ddl}, kept_text: string>"
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = ByteWords.of(texts.fill_null(b""))
    kept_texts = texts.to_pylist()
    removed = [
        _merge_spans(doc_spans) if doc_spans else [] for doc_spans in spans.to_pylist()
    ]
    for i, doc_spans in enumerate(removed):
        if doc_spans:
            starts = (
                words.starts[words.firsts[i] : words.firsts[i + 1]] - words.offsets[i]
            )
            boundaries = np.append(starts, len(kept_texts[i]))[
                np.cumsum(doc_spans, axis=1).ravel()
            ].tolist()
            kept_ranges = zip(
                [0, *boundaries[1::2]], [*boundaries[::2], None], strict=True
            )
            kept_texts[i] = b"".join(
                kept_texts[i][start:end] for start, end in kept_ranges
            )
    return to_struct_array(
        n_words=np.diff(words.firsts),
        n_removed=pa.array(
            [sum(length for _, length in doc_spans) for doc_spans in removed],
            pa.int64(),
        ),
        removed=pa.array(removed, _SPANS_TYPE),
        kept_text=pa.array(kept_texts, pa.binary()),
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, length in sorted((span["start"], span["length"]) for span in spans):
        if merged and start <= sum(merged[-1]):
            prev_start, prev_length = merged[-1]
            merged[-1] = (prev_start, max(prev_length, start + length - prev_start))
        else:
            merged.append((start, length))
    return merged
