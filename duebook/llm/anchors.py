"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points.

The anchors are the codewords of a covering code (Afrati et al., "Fuzzy joins using MapReduce", 2012).
Each fingerprint is *indexed* at the anchor within the covering radius and *probes* every anchor
within that radius plus the threshold, so it finds each near neighbour at that neighbour's anchor.

No code over all 64 bits is both selective and cheap to replicate to. However, fingerprints within 4
bits differ by at most 2 in the lower half or at most 1 in the upper half. Each half is therefore
covered separately by the perfect Hamming code on 31 of its bits (radius 1, 2^26 anchors). This takes
172 probes per fingerprint regardless of corpus size, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from duebook.llm.texts import slice_by_size
from duebook.operators.frames import broadcast_if_small, pin_as_table

MAX_DISTANCE = 7
TILE_INDEX_ROWS = 2_048

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_PROBES_PER_INDEX_ROW = 32
_SAMPLES_PER_TILE = 16
_COMPARISON_BATCH_SIZE = 2**20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_residents: int = TILE_INDEX_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned twice. Each task emits a
    spanning forest of the pairs it finds, so a dense cluster's edge count is linear in its size.
    Anchors with more than about ``tile_residents`` index rows, or with very many probe rows, are
    split into tiles.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sort_keys, hashes in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_find_spanning_edges(sort_keys, hashes, max_distance)), ["a", "b"]
            )

    skewed_anchors = _find_skewed_anchors(fingerprints, max_distance, tile_residents)
    # Replicate index rows across one row of the anchor's tile grid, and probes down one column.
    tiles_sql = """CASE WHEN height IS NULL THEN array(0L)
        WHEN visits THEN sequence(pmod(lot, width), height * width - 1, width)
        ELSE sequence(pmod(lot, height) * width, (pmod(lot, height) + 1) * width - 1) END"""
    return (
        _replicate_to_anchors(fingerprints, max_distance)
        .join(broadcast_if_small(skewed_anchors), "anchor", "left")
        .withColumn("lot", xxhash64("fingerprint", "anchor"))
        .withColumn("tile", explode(expr(tiles_sql)))
        .selectExpr("(tile << 33) + (anchor << 1) + int(visits) AS seat", "fingerprint")
        .repartition(shiftright("seat", 1))
        .sortWithinPartitions("seat")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to the anchors of both halves. ``visits`` marks probe rows."""
    parity_masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    )
    syndrome_sql = " + ".join(
        f"(bit_count(bits & {mask}) % 2) * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    # The flip mask table's size depends only on the distance: 5,553 rows for 4 bits.
    flip_masks = broadcast(
        fingerprints.sparkSession.createDataFrame(_build_flip_masks(max_distance))
    )
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0L, 1L)) AS half")
        .selectExpr(
            "*", f"(fingerprint >> int(32 * half)) & {2**_CODE_BITS - 1} AS bits"
        )
        .selectExpr("*", f"bigint({syndrome_sql}) AS syndrome")
        .join(flip_masks, ["half", "syndrome"])
        .selectExpr(
            "fingerprint", f"(half << {_CODE_BITS}) + (bits ^ flip) AS anchor", "visits"
        )
    )


def _build_flip_masks(max_distance: int) -> pa.Table:
    """Build the XOR masks that map a fingerprint half with the same syndrome to an anchor."""
    rows = [
        {
            "half": half,
            "syndrome": reduce(xor, (bit + 1 for bit in bits), 0),
            "flip": sum(1 << bit for bit in bits),
            "visits": is_probe,
        }
        for half, threshold in enumerate((max_distance // 2, (max_distance - 1) // 2))
        if threshold >= 0
        for is_probe, radius in (
            (False, _COVERING_RADIUS),
            (True, _COVERING_RADIUS + threshold),
        )
        for n_bits in range(radius + 1)
        for bits in combinations(range(_CODE_BITS), n_bits)
    ]
    return pa.Table.from_pylist(rows)


def _find_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, tile_residents: int
) -> DataFrame:
    """Return the tile grid ``height`` and ``width`` for each ``anchor`` that needs multiple tiles.

    Row counts are estimated from a sample, which affects load balancing but never correctness.
    """
    sample_interval = max(tile_residents // _SAMPLES_PER_TILE, 1)
    sample_df = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    )

    def tile_count_sql(condition: str, rows_per_tile: int) -> str:
        return f"greatest(ceil(count_if({condition}) * {sample_interval} / {rows_per_tile}), 1)"

    return pin_as_table(
        _replicate_to_anchors(sample_df, max_distance)
        .groupBy("anchor")
        .agg(
            expr(tile_count_sql("NOT visits", tile_residents)).alias("height"),
            expr(
                tile_count_sql("visits", tile_residents * _PROBES_PER_INDEX_ROW)
            ).alias("width"),
        )
        .filter("height * width > 1")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sort keys (``seat``) and fingerprints, rebatched so that no tile spans two batches."""
    sort_keys = hashes = np.empty(0, np.int64)
    for batch in batches:
        sort_keys = np.concatenate([sort_keys, batch["seat"].to_numpy()])
        hashes = np.concatenate([hashes, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(sort_keys, sort_keys[-1] & ~1)
        yield sort_keys[:last_tile_start], hashes[:last_tile_start]
        sort_keys = sort_keys[last_tile_start:]
        hashes = hashes[last_tile_start:]
    yield sort_keys, hashes


def _find_spanning_edges(
    sort_keys: np.ndarray, hashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of matches between each tile's index (even key) and probe (odd) rows."""
    index_rows = np.flatnonzero(sort_keys & 1 == 0)
    probe_starts = np.searchsorted(sort_keys, sort_keys[index_rows] + 1)
    probe_counts = (
        np.searchsorted(sort_keys, sort_keys[index_rows] + 1, side="right")
        - probe_starts
    )
    src = dst = np.empty(0, np.int64)
    for chunk in slice_by_size(probe_counts, _COMPARISON_BATCH_SIZE):
        counts = probe_counts[chunk]
        offsets = probe_starts[chunk] - (np.cumsum(counts) - counts)
        index_hashes = np.repeat(hashes[index_rows[chunk]], counts)
        probe_hashes = hashes[np.repeat(offsets, counts) + np.arange(len(index_hashes))]
        distances = np.bitwise_count((index_hashes ^ probe_hashes).view(np.uint64))
        # Near duplicates probe each other's anchors, so one direction is enough.
        is_match = (distances <= max_distance) & (index_hashes < probe_hashes)
        if is_match.any():
            src, dst = _reduce_to_star_edges(
                np.append(src, index_hashes[is_match]),
                np.append(dst, probe_hashes[is_match]),
            )
    return src, dst


def _reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with edges from its smallest node to the others."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[roots[is_leaf]], nodes[is_leaf]
