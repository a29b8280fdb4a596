"""Words stored as offsets into one byte buffer, for operators that scan every word of a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duebook.llm.texts import HASH_MULTIPLIER

WHITE_SPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 8
# Longer words are hashed individually instead of in vectorized chunks.
_MAX_CHUNKED_BYTES = 64


@dataclass(frozen=True)
class ByteWords:
    """The words of a batch of texts, in order. ``data`` holds the texts, separated by newlines.

    ``edges`` holds each word's start and exclusive end offset. Text ``n`` starts at byte
    ``offsets[n]`` and contains the words with indices ``firsts[n]:firsts[n + 1]``.
    """

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> ByteWords:
        """Tokenize non-null texts on ``separators``, which must include the newline."""
        data = b"\n".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b"\n" * _CHUNK_BYTES]
        )
        is_separator = is_any_of(data, separators)
        edges = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
        offsets = np.cumulative_sum(sizes, include_initial=True) + 1
        return cls(data, edges, offsets, np.searchsorted(edges, offsets) // 2)

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each word."""
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each word."""
        return self.edges[1::2]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.firsts) - 1, dtype=np.int32), np.diff(self.firsts)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        starts = self.starts
        sizes = self.ends - self.starts
        hashes = (sizes + (seed << 32)).view(np.uint64)
        pending = slice(None)
        for offset in range(0, _MAX_CHUNKED_BYTES, _CHUNK_BYTES):
            excess_bits = 8 * np.maximum(
                offset + _CHUNK_BYTES - sizes[pending], 0
            ).view(np.uint64)
            hashes[pending] = combine_hashes(
                hashes[pending], chunks[starts[pending] + offset] << excess_bits
            )
            is_longer = sizes[pending] > offset + _CHUNK_BYTES
            pending = pending[is_longer] if offset else np.flatnonzero(is_longer)
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : starts[i] + sizes[i]], seed
            )
        return hashes

    def phrases(self, start_indices: np.ndarray, n_words: int) -> pa.Array:
        """Return the ``n_words`` words starting at each word index, joined by single spaces."""
        edges = pa.py_buffer(np.append(self.edges, len(self.data)))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), [None, edges, pa.py_buffer(self.data)]
        )
        words = (words_and_gaps.take(2 * (start_indices + i)) for i in range(n_words))
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))


def is_any_of(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values into one hash per pair."""
    mixed = left * HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> 32
    mixed *= HASH_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by combining the hashes of its halves."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-shift], hashes[shift:])
        current_size += shift
    return hashes


def window_starts(group_ids: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start indices of windows that fit in one group. ``group_ids`` must be ascending."""
    end_group_ids = group_ids[window_size - 1 :]
    return np.flatnonzero(group_ids[: len(end_group_ids)] == end_group_ids)
