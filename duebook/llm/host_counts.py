"""Count the pages containing each window across all shards of a host.

Most windows occur in only one shard, so their local counts are already final. The rest are resolved
in two rounds of message passing. First, each shard sends short fingerprints of its windows and
learns which ones also occur in another shard. It then sends full hashes and counts for only those
windows and receives the totals. Both responses identify windows by their index in the sender's
sorted list. A false-positive fingerprint match costs a few bytes in the second round and does not
affect any count.

A host's windows are hash-partitioned into as many partitions as it has shards, so a partition is
about the size of a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.parcels import (
    group_indices_by_destination,
    is_duplicated,
    compress_sorted_ints,
    compress_ints,
    split_like,
    unpack_ascending,
    unpack_numbers,
)

SHARD_KEY = ("host", "shard")
RECEIVER_KEY = ("to_host", "to_shard")

# A host has several bytes per window, so this keeps the false-positive rate to a few percent.
_SPARE_FINGERPRINT_BITS = 2
_MESSAGE_SCHEMA = pa.schema(
    {
        "to_host": pa.string(),
        **dict.fromkeys(("to_shard", "sender"), pa.int32()),
        **dict.fromkeys(("places", "hashes", "counts"), pa.binary()),
    }
)


def compute_host_totals(
    shards: DataFrame,
    get_window_hashes: Callable[[pa.Table], np.ndarray],
    get_page_counts: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return host totals as messages keyed by ``RECEIVER_KEY``, for :func:`merge_host_totals`.

    ``shards`` must have the ``SHARD_KEY`` columns and the host's ``n_shards`` and ``host_bytes``.
    ``get_window_hashes`` returns a shard's unsigned window hashes. ``get_page_counts`` returns the
    distinct hashes in ascending order, along with their page counts.
    """

    def emit_fingerprints(shard: pa.Table) -> pa.Table:
        n_shards = shard["n_shards"][0].as_py()
        if n_shards == 1:
            return _MESSAGE_SCHEMA.empty_table()
        fingerprints = _sorted_unique(
            _truncate_to_fingerprints(shard, get_window_hashes(shard))
        )
        partitions = group_indices_by_destination(fingerprints % n_shards)
        payloads = (
            (dest, {"hashes": compress_sorted_ints(fingerprints[indices] // n_shards)})
            for dest, indices in partitions
        )
        return _build_messages(shard, SHARD_KEY, payloads)

    def emit_counts(shard: pa.Table, collisions: pa.Table) -> pa.Table:
        if not collisions.num_rows:
            return _MESSAGE_SCHEMA.empty_table()
        n_shards = shard["n_shards"][0].as_py()
        windows, n_pages = get_page_counts(shard)
        fingerprints, inverse = np.unique(
            _truncate_to_fingerprints(shard, windows), return_inverse=True
        )
        indices_by_dest = dict(group_indices_by_destination(fingerprints % n_shards))
        has_collision = np.zeros(len(fingerprints), bool)
        for response in collisions.to_pylist():
            has_collision[
                indices_by_dest[response["sender"]][
                    unpack_ascending(response["places"])
                ]
            ] = True
        colliding_indices = np.flatnonzero(has_collision[inverse])

        def build_payload(indices: np.ndarray) -> dict[str, bytes]:
            hashes = compress_sorted_ints(windows[indices])
            counts = compress_ints(n_pages[indices])
            return {
                "places": compress_sorted_ints(indices),
                "hashes": hashes,
                "counts": counts,
            }

        partitions = group_indices_by_destination(windows[colliding_indices] % n_shards)
        return _build_messages(
            shard,
            SHARD_KEY,
            (
                (dest, build_payload(colliding_indices[indices]))
                for dest, indices in partitions
            ),
        )

    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    fingerprints_df = shards.groupBy(*SHARD_KEY).applyInArrow(emit_fingerprints, schema)
    collisions_df = fingerprints_df.groupBy(*RECEIVER_KEY).applyInArrow(
        _find_collisions, schema
    )
    cogrouped = shards.groupBy(*SHARD_KEY).cogroup(collisions_df.groupBy(*RECEIVER_KEY))
    return (
        cogrouped.applyInArrow(emit_counts, schema)
        .groupBy(*RECEIVER_KEY)
        .applyInArrow(_sums, schema)
    )


def merge_host_totals(n_pages: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return a copy of a shard's page counts, updated with the host totals in ``messages``."""
    totals = n_pages.copy()
    for message in messages.to_pylist():
        totals[unpack_ascending(message["places"])] = unpack_numbers(message["counts"])
    return totals


def _truncate_to_fingerprints(shard: pa.Table, windows: np.ndarray) -> np.ndarray:
    return windows >> (
        64 - shard["host_bytes"][0].as_py().bit_length() - _SPARE_FINGERPRINT_BITS
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.append(sorted_values[:1], sorted_values[1:][np.diff(sorted_values) != 0])


def _find_collisions(part: pa.Table) -> pa.Table:
    fingerprints = list(map(unpack_ascending, part["hashes"].to_pylist()))
    sender_masks = zip(
        part["sender"].to_pylist(),
        split_like(is_duplicated(np.concatenate(fingerprints)), fingerprints),
    )
    payloads = (
        (dest, {"places": compress_sorted_ints(np.flatnonzero(mask))})
        for dest, mask in sender_masks
        if mask.any()
    )
    return _build_messages(part, RECEIVER_KEY, payloads)


def _sums(part: pa.Table) -> pa.Table:
    windows = list(map(unpack_ascending, part["hashes"].to_pylist()))
    counts = list(map(unpack_numbers, part["counts"].to_pylist()))
    inverse = np.unique_inverse(np.concatenate(windows)).inverse_indices
    totals = np.bincount(inverse, np.concatenate(counts)).astype(np.uint64)[inverse]
    payloads = []
    for row, shard_counts, host_counts in zip(
        part.to_pylist(), counts, split_like(totals, counts), strict=True
    ):
        if (needs_update := host_counts > shard_counts).any():
            packed_indices = compress_sorted_ints(
                unpack_ascending(row["places"])[needs_update]
            )
            payloads.append(
                (
                    row["sender"],
                    {
                        "places": packed_indices,
                        "counts": compress_ints(host_counts[needs_update]),
                    },
                )
            )
    return _build_messages(part, RECEIVER_KEY, payloads)


def _build_messages(
    group: pa.Table,
    key_cols: tuple[str, str],
    payloads: Iterable[tuple[int, dict[str, bytes]]],
) -> pa.Table:
    """Build one message per receiver, sent from the shard or partition identified by ``key_cols``."""
    host, sender = (group[name][0].as_py() for name in key_cols)
    rows = [
        {"to_host": host, "to_shard": dest, "sender": sender, **payload}
        for dest, payload in payloads
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)
