"""Find substrings shared across pages using a suffix array over their concatenated tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.byte_words import window_hashes
from duebook.llm.texts import dense_ids


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens and return their start positions and ranks.

    Both arrays are in sorted order, and suffixes that share ``depth`` tokens have equal ranks. Uses
    prefix doubling (Manber and Myers, 1993). The sort is stable, so ties keep their input order.
    """
    ranks, prefix_length = dense_ids(tokens) + 1, 1
    while True:
        shift = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(keys) - shift, 0)] += ranks[shift:]
        order, keys = _stable_sort(keys)
        sorted_ranks = np.cumsum(np.diff(keys, prepend=-1) != 0)
        prefix_length += shift
        if prefix_length == depth:
            return order, sorted_ranks
        ranks[order] = sorted_ranks


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys, using a faster sort if both pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


@dataclass(frozen=True)
class TokenStream:
    """The concatenated 64-bit ``tokens`` of a batch of pages, with the page index of each token.

    A *window* is ``width`` consecutive tokens within one page. Any longer repeated substring is a
    chain of repeated windows, so tracking windows is sufficient.
    """

    tokens: np.ndarray
    pages: np.ndarray
    width: int

    def shared_windows(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of windows on at least ``min_pages`` distinct pages."""
        starts, ranks = build_suffix_array(self.tokens, self.width)
        is_window = self._is_window()[starts]
        starts = starts[is_window]
        ranks = ranks[is_window]
        is_group_start = np.diff(ranks, prepend=0) != 0
        is_new_page = is_group_start | (np.diff(self.pages[starts], prepend=-1) != 0)
        n_pages = np.bincount(np.cumsum(is_group_start)[is_new_page] - 1)
        is_shared = n_pages >= min_pages
        return self._hashes(starts[is_group_start][is_shared]), n_pages[is_shared]

    def windows(self) -> np.ndarray:
        """Return the hash of every window, including duplicates."""
        return self._hashes(np.flatnonzero(self._is_window()))

    def coverage(self, windows: np.ndarray, n_pages: np.ndarray) -> np.ndarray:
        """Return, per token, the maximum ``n_pages`` of the given windows that cover it, or 0."""
        starts, window_indices = self._occurrences(windows)
        max_counts = np.zeros(len(self.tokens), np.int64)
        counts = n_pages[window_indices]
        for shift in range(self.width):
            max_counts[starts + shift] = np.maximum(max_counts[starts + shift], counts)
        return max_counts

    def _occurrences(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in ``windows``."""
        if not len(windows):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        starts = np.flatnonzero(self._is_window())
        indices = (
            pc.index_in(self._hashes(starts), pa.array(windows))
            .fill_null(-1)
            .to_numpy()
        )
        return starts[indices >= 0], indices[indices >= 0]

    def _is_window(self) -> np.ndarray:
        end_pages = np.append(self.pages, [-1] * self.width)[self.width - 1 : -1]
        return self.pages == end_pages

    def _hashes(self, starts: np.ndarray) -> np.ndarray:
        return window_hashes(self.tokens, self.width)[starts]
