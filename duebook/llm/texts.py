"""Shared executor-side helpers for processing texts as Arrow arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Keep batches small, because intermediate arrays are tens of times larger than the input texts.
BATCH_BYTES = 2 * 1024 * 1024
# 2^64 divided by the golden ratio (Fibonacci hashing): an odd multiplier that spreads close values.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text.

    Nulls are passed as empty strings. Batches hold about ``batch_bytes`` and never split a text.
    """

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        results = []
        for batch in slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes):
            results.append(func(texts[batch]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return text_udf(make_valid_utf8(coalesce(text, lit(""))))


def words_sha256(text: Column) -> Column:
    """Return the SHA-256 hex digest of a text's words joined by single spaces."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        normalized = pc.binary_join(words, " ").cast(pa.binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in normalized], pa.string()
        )

    return apply_text_udf(hash_batch, "string", text)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most its last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode the keys as consecutive integer ids starting at 0."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a batch of texts.

        For each word, ``ids`` holds its vocabulary index and ``owners`` the index of its text.
        ``counts`` holds the number of words per text.
        """
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = pc.dictionary_encode(tokens.flatten().filter(is_word))
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.ids
        ]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask``, per text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's length in code points."""
    joined = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )
