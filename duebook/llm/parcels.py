"""Encode many small values as one blob per destination, to shuffle far less than a row per value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers by splitting them into byte planes and applying zstd."""
    as_uint64 = np.ascontiguousarray(values, "<u8")
    byte_width = max((int(as_uint64.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_planes = as_uint64.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack_numbers(parcel: bytes) -> np.ndarray:
    """Decode the output of :func:`compress_ints` into a uint64 array."""
    byte_planes = np.frombuffer(zstandard.decompress(parcel[1:]), np.uint8).reshape(
        parcel[0], -1
    )
    padded = np.zeros((byte_planes.shape[1], 8), np.uint8)
    padded[:, : len(byte_planes)] = byte_planes.T
    return padded.view("<u8").ravel()


def compress_sorted_ints(values: np.ndarray) -> bytes:
    """Compress sorted integers with delta encoding, since the deltas need fewer bytes."""
    return compress_ints(np.diff(values, prepend=values.dtype.type(0)))


def unpack_ascending(parcel: bytes) -> np.ndarray:
    """Decode the output of :func:`compress_sorted_ints` into a uint64 array."""
    return np.cumsum(unpack_numbers(parcel))


def group_indices_by_destination(
    destinations: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with the ascending indices at which it occurs."""
    # Downcast so that NumPy can use radix sort, which it applies to small integer types.
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(downcast[order])) + 1):
        if len(indices):
            yield int(downcast[indices[0]]), indices


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[ties]] = mask[order[ties + 1]] = True
    return mask


def split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    """Split ``values`` into arrays with the same lengths as ``parts``."""
    return np.split(values, np.cumsum([len(part) for part in parts])[:-1])
