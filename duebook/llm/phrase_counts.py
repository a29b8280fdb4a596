"""Exact per-language counts of selected phrases over a whole corpus, in one pass.

Each task pre-aggregates the phrases in a few megabytes of text at a time, then shuffles the
compressed phrase strings and counts to buckets of bounded size. Hashes are only used to select
phrases and assign buckets; counts are grouped by the phrase string itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.byte_words import (
    WHITE_SPACE,
    ByteWords,
    combine_hashes,
    is_any_of,
    window_starts,
)
from duebook.llm.parcels import (
    group_indices_by_destination,
    compress_ints,
    unpack_numbers,
)
from duebook.llm.texts import slice_by_size

BUCKET_BYTES = 8 * 1024 * 1024
UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_BATCH_BYTES = 4 * 1024 * 1024
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "bucket": pa.int64(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)


class TextSegments:
    """The lower-cased words of a batch of texts, grouped into segments between delimiters."""

    def __init__(self, texts: pa.Array):
        self.words = ByteWords.of(
            pc.ascii_lower(texts), WHITE_SPACE + _SEGMENT_DELIMITERS
        )
        delimiter_offsets = np.flatnonzero(
            is_any_of(self.words.data, _SEGMENT_DELIMITERS)
        )
        segment_starts = (
            np.searchsorted(self.words.edges, delimiter_offsets, side="right") // 2
        )
        self._pieces = np.cumsum(
            np.bincount(segment_starts, minlength=len(self.words))
        )[: len(self.words)]
        self._hashes = [self.words.hashes()]

    def starts(self, size: int) -> np.ndarray:
        """Return the word indices at which a phrase of ``size`` words starts."""
        return window_starts(self._pieces, size)

    def hashes(self, size: int) -> np.ndarray:
        """Return the hash of every window of ``size`` consecutive words, indexed by first word."""
        while (n_cached := len(self._hashes)) < size:
            self._hashes.append(
                combine_hashes(self._hashes[-1][:-1], self._hashes[0][n_cached:])
            )
        return self._hashes[size - 1]


# Selects the occurrences to count in a single-language batch, as (phrase size, start indices) pairs.
PhraseSelector = Callable[[str, TextSegments], Iterable[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class Corpus:
    """Rows of non-null ``lang`` and ``text``, and the number of shuffle buckets for their phrases."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> Corpus:
        """Build a corpus with one bucket per ``bucket_bytes`` of text."""
        rows = docs.select(
            make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE))).alias("lang"),
            make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        )
        (n_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
        return cls(rows, max(math.ceil((n_bytes or 0) / bucket_bytes), 1))

    def count(self, selector: PhraseSelector, min_count: int) -> DataFrame:
        """Count the selected phrases, keeping those that occur at least ``min_count`` times.

        Returns ``lang``, ``phrase`` and ``count``. ``selector`` must select either all occurrences
        of a phrase or none. The empty phrase (size 0) is counted once per selected position.
        """
        n_buckets = self.n_buckets

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, texts in batch_by_language(batches):
                segments = TextSegments(texts)
                if selections := [
                    selection
                    for selection in selector(lang, segments)
                    if len(selection[1])
                ]:
                    yield _build_shuffle_blocks(lang, segments, selections, n_buckets)

        def merge_counts(bucket: pa.Table) -> pa.Table:
            phrase_blobs = map(zstandard.decompress, bucket["phrases"].to_pylist())
            phrases = pc.split_pattern(
                pa.array(phrase_blobs, pa.large_binary()), "\n"
            ).flatten()
            encoded = pc.dictionary_encode(phrases)
            counts = np.concatenate(
                list(map(unpack_numbers, bucket["counts"].to_pylist()))
            )
            totals = np.zeros(len(encoded.dictionary), np.int64)
            np.add.at(totals, encoded.indices.to_numpy(), counts.view(np.int64))
            frequent = np.flatnonzero(totals >= min_count)
            return pa.table(
                {
                    "lang": pa.repeat(bucket["lang"][0], len(frequent)),
                    "phrase": encoded.dictionary.take(frequent).cast(pa.string()),
                    "count": totals[frequent],
                }
            )

        return (
            self.rows.mapInArrow(
                pre_aggregate, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
            )
            .groupBy("lang", "bucket")
            .applyInArrow(merge_counts, "lang string, phrase string, count long")
        )


def batch_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(lang, texts)`` batches, each holding up to a few megabytes of one language."""
    for batch in batches:
        encoded = pc.dictionary_encode(batch["lang"])
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for lang_idx, row_idx in group_indices_by_destination(
            encoded.indices.to_numpy()
        ):
            for batch_slice in slice_by_size(sizes[row_idx], _BATCH_BYTES):
                yield encoded.dictionary[lang_idx].as_py(), batch["text"].take(
                    row_idx[batch_slice]
                )
        pa.default_memory_pool().release_unused()


def _build_shuffle_blocks(
    lang: str,
    segments: TextSegments,
    selections: list[tuple[int, np.ndarray]],
    n_buckets: int,
) -> pa.RecordBatch:
    phrases, counts, hashes = zip(
        *(_count_distinct_phrases(segments, *selection) for selection in selections),
        strict=True,
    )
    buckets, bucket_indices = zip(
        *group_indices_by_destination(np.concatenate(hashes) % n_buckets), strict=True
    )
    offsets = np.cumulative_sum(list(map(len, bucket_indices)), include_initial=True)
    bucketed_phrases = pa.concat_arrays(phrases).take(np.concatenate(bucket_indices))
    newline = pa.scalar(b"\n", pa.large_binary())
    phrase_blobs = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, bucketed_phrases), newline
    )
    counts = np.concatenate(counts)
    return pa.record_batch(
        [
            [lang] * len(buckets),
            buckets,
            [zstandard.compress(blob, 1) for blob in phrase_blobs.to_pylist()],
            [compress_ints(counts[indices]) for indices in bucket_indices],
        ],
        schema=_SHUFFLE_BLOCK_SCHEMA,
    )


def _count_distinct_phrases(
    segments: TextSegments, size: int, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct phrases among the given occurrences, with their counts and hashes."""
    if not size:
        return (
            pa.array([b""], pa.large_binary()),
            np.array([len(starts)]),
            np.zeros(1, np.uint64),
        )
    encoded = pc.dictionary_encode(segments.words.phrases(starts, size))
    phrase_idx = encoded.indices.to_numpy()
    hashes = np.empty(len(encoded.dictionary), np.uint64)
    hashes[phrase_idx] = segments.hashes(size)[starts]
    return encoded.dictionary, np.bincount(phrase_idx), hashes
