"""Plan which chunk lengths share a sequence, using only the length histogram.

Patterns of a few lengths that fill a sequence are enumerated, and non-negative least squares finds
the repeat counts that best match the histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The residual after rounding is packed with best-fit decreasing.
Time and memory depend on the capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_MAX_PIECES = 8
_MAX_TRIPLES = 40_000
# Maximum fraction of a sequence that a pattern may leave empty.
_SLACK = 1 / 2048
_FIT_STEPS = 150


@dataclass(frozen=True)
class PackingLayout:
    """A layout shared by ``repeats`` sequences. Each run is a (length, chunk count) pair."""

    runs: tuple[tuple[int, int], ...]
    repeats: int
    free: int


def plan_packing(histogram: np.ndarray) -> list[PackingLayout]:
    """Return layouts that hold exactly ``histogram[n]`` chunks of each length ``n``.

    The histogram is indexed by length, from 0 to the sequence capacity. ``histogram[0]`` must be 0.
    """
    layouts, residual = fit_patterns(histogram)
    return pack_best_fit(residual, layouts)


def fit_patterns(histogram: np.ndarray) -> tuple[list[PackingLayout], np.ndarray]:
    """Fit and round the pattern repeat counts, and return the layouts and residual histogram."""
    capacity = len(histogram) - 1
    lengths, counts = _enumerate_patterns(np.flatnonzero(histogram), capacity)
    fitted = _solve_nnls(lengths, counts, histogram)
    layouts, residual = [], histogram.tolist()
    for pattern in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted > 0.5)]:
        pairs = zip(lengths[pattern].tolist(), counts[pattern].tolist(), strict=True)
        runs = tuple((length, n) for length, n in pairs if n)
        repeats = min(
            round(fitted[pattern]), *(residual[length] // n for length, n in runs)
        )
        if repeats:
            for length, n in runs:
                residual[length] -= n * repeats
            layouts.append(
                PackingLayout(
                    runs, repeats, capacity - sum(length * n for length, n in runs)
                )
            )
    return layouts, np.array(residual)


def _enumerate_patterns(
    observed_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and chunk counts, three columns each, of patterns that fill a sequence.

    Includes all patterns of one or two lengths with up to ``_MAX_PIECES`` chunks, and an evenly
    spaced subset of the patterns with three chunks of distinct lengths.
    """
    zeros = np.zeros_like(observed_lengths)
    families = []
    for first_count in range(1, _MAX_PIECES + 1):
        families.append(((observed_lengths, zeros, zeros), (first_count, 0, 0)))
        for second_count in range(1, _MAX_PIECES - first_count + 1):
            second_lengths = (capacity - first_count * observed_lengths) // second_count
            families.append(
                (
                    (observed_lengths, second_lengths, zeros),
                    (first_count, second_count, 0),
                )
            )
    stride = (capacity**2 // 12 // _MAX_TRIPLES) | 1
    for shortest in range(0, capacity // 3 + 1, stride):
        third_lengths = shortest + observed_lengths * 3 % stride
        families.append(
            (
                (
                    observed_lengths,
                    capacity - observed_lengths - third_lengths,
                    third_lengths,
                ),
                (1, 1, 1),
            )
        )

    lengths = np.concatenate([np.column_stack(columns) for columns, _ in families])
    counts = np.repeat(
        [family_counts for _, family_counts in families], len(observed_lengths), axis=0
    )
    is_unused = counts == 0
    free = capacity - (lengths * counts).sum(axis=1)
    is_valid = (
        (np.isin(lengths, observed_lengths) | is_unused).all(axis=1)
        & ((np.diff(lengths) < 0) | is_unused[:, 1:]).all(axis=1)
        & (free >= 0)
        & (free <= capacity * _SLACK)
    )
    return lengths[is_valid], counts[is_valid]


def _solve_nnls(
    lengths: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Find the non-negative pattern repeat counts that best approximate the histogram.

    Errors are weighted by length, because long leftover chunks are harder to pack. The solver is
    accelerated projected gradient descent, with a safe step size for each pattern.
    """
    weights = np.arange(len(histogram), dtype=np.float64) ** 2

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        used = np.bincount(
            lengths.ravel(), (counts * repeats[:, None]).ravel(), len(histogram)
        )
        return np.einsum("ij,ij->i", counts, (weights * (used - target))[lengths])

    step_sizes = 1 / gradient(np.ones(len(lengths)), 0)
    repeats = lookahead = np.zeros(len(lengths))
    for step in range(_FIT_STEPS):
        previous, repeats = repeats, np.maximum(
            lookahead - step_sizes * gradient(lookahead, histogram), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def pack_best_fit(
    histogram: np.ndarray, initial_layouts: list[PackingLayout]
) -> list[PackingLayout]:
    """Pack with best-fit decreasing: longest chunk first, into the fullest sequence with room.

    Sequences with the same layout are filled together, so the work does not grow with the counts.
    """
    capacity = len(histogram) - 1

    def free_space(layout: PackingLayout) -> int:
        return layout.free

    layouts = sorted(initial_layouts, key=free_space)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(layouts, length, key=free_space)
            is_new = index == len(layouts)
            target = (
                PackingLayout((), remaining, capacity) if is_new else layouts.pop(index)
            )
            per_sequence = min(target.free // length, remaining)
            n_filled = min(target.repeats, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            extended = PackingLayout(
                (*target.runs, (length, per_sequence)),
                n_filled,
                target.free - per_sequence * length,
            )
            insort(layouts, extended, key=free_space)
            if n_filled < target.repeats and not is_new:
                insort(
                    layouts,
                    PackingLayout(target.runs, target.repeats - n_filled, target.free),
                    key=free_space,
                )
    return layouts
