"""Exact k-nearest-neighbour search by Euclidean distance, using blocked int8 matrix products.

Queries are broadcast one bounded-size block at a time, and the candidate partitions are scanned
against each block. Products of int8 codes approximate every distance within a proven error bound;
only pairs that the bound cannot prune are rescored on the original vectors. Each task keeps a local
top-k per query, and a heap merges the results of all tasks. No true neighbour is missed.

If every task emitted its top-k for every query, the output would grow quadratically with the input.
To avoid this, a 1/16 sample of the candidates is searched first, in the same way. A query's k-th
distance in the sample is an upper bound (the ``ceiling`` column) that admits about ``16 * k`` of
all candidates, regardless of their total number.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from duebook.operators.frames import empty, pin, pin_as_table, union_by_name
from duebook.operators.running import running_sum, with_running_aggregates

BLOCK_VALUES = 2**22

_SUBSAMPLE_FACTOR = 16
_QUANTIZATION_RANGE = 127
_TILE_QUERIES = 128
_TILE_CANDIDATES = 2048
_VALUES_PER_BATCH = 2**20
# Allowance for floating-point error in an approximate distance, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-7
_RESULT_DTYPE = np.dtype([("query", np.int64), ("score", np.float64), ("id", np.int64)])
_PAIR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "vec_id": pa.int64()}
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_RANKED_SCHEMA_DDL = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
    vec_id: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is
    the distance in double precision, and ties are broken by the lower id. Each query is compared
    with all candidates of the same dimension, except those with its own id. Rows with a null id are
    ignored, as are vectors that are null, all zero or contain a null or non-finite value. Duplicate
    candidates count separately; queries are deduplicated by id, keeping the minimum vector. Other
    columns are dropped. The result is empty if either input is empty.

    A query block holds at most ``block_values`` values plus one vector, which bounds the broadcast
    size and task memory. ``candidates`` is scanned once per block.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    unique_queries = (
        _filter_valid_vectors(queries, vec_id, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    with_totals = with_running_aggregates(
        unique_queries, [], ["id"], n_values=running_sum(F.size("vector"))
    )
    with_block_ids = with_totals.selectExpr(
        "id", "vector", f"(n_values - 1) DIV {block_values} AS block"
    )
    blocks = pin_as_table(with_block_ids)
    (last_block,) = blocks.agg(F.max("block")).first()
    if last_block is None:
        return empty(queries.sparkSession, _RANKED_SCHEMA_DDL)

    *samples, all_candidates = _build_progressive_samples(
        _filter_valid_vectors(candidates, vec_id, vector_col)
    )
    results = []
    for block_id in range(last_block + 1):
        block = blocks.filter(col("block") == block_id).drop("block").toArrow()
        kth_neighbours = _RANKED_SCHEMA.empty_table()
        for sample in samples:
            kth_neighbours = (
                _search_query_block(block, kth_neighbours, sample, k)
                .filter(col("rank") == k)
                .toArrow()
            )
        results.append(_search_query_block(block, kth_neighbours, all_candidates, k))
    return union_by_name(results)


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(vec_id).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return vectors.filter("""id IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> abs(double(x)) < double('inf'))""")


def _build_progressive_samples(candidates: DataFrame) -> list[DataFrame]:
    """Return materialized samples of increasing size, followed by the full candidate set.

    The first DataFrame has only a few partitions.
    """
    n_partitions = candidates.rdd.getNumPartitions()
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    if 2 * n_partitions < parallelism:
        candidates = pin(candidates.repartition(parallelism))
        n_partitions = parallelism
    samples = [candidates]
    while n_partitions > _SUBSAMPLE_FACTOR:
        n_partitions = math.ceil(n_partitions / _SUBSAMPLE_FACTOR)
        is_sampled = (
            pmod(xxhash64("id", lit(len(samples))), lit(_SUBSAMPLE_FACTOR)) == 0
        )
        samples.insert(0, pin(samples[0].filter(is_sampled).repartition(n_partitions)))
    return samples


def _search_query_block(
    block: pa.Table, kth_neighbours: pa.Table, candidates: DataFrame, k: int
) -> DataFrame:
    """Find and materialize the ``k`` nearest candidates for a block of queries.

    ``kth_neighbours`` holds the queries' k-th neighbours in a sample, used as upper bounds.
    """
    kth_neighbours = kth_neighbours.take(
        pc.index_in(block["id"], kth_neighbours["query_id"].combine_chunks())
    )
    block = block.append_column("ceiling", kth_neighbours["score"].fill_null(math.inf))
    block = block.append_column(
        "ceiling_id", kth_neighbours["vec_id"].fill_null(2**63 - 1)
    )
    broadcast_block = candidates.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {
            dim: _TopKSearch(rows, k)
            for dim, rows in _group_by_dimension(broadcast_block.value)
        }
        for batch in batches:
            for dim, rows in _group_by_dimension(pa.Table.from_batches([batch])):
                if dim in searches:
                    searches[dim].meet(rows)
        for search in searches.values():
            yield search.found()

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        ranked = (
            (query_id, rank, candidate_id, score)
            for query_id, query_pairs in groupby(pairs, itemgetter(0))
            for rank, (_, score, candidate_id) in enumerate(
                heapq.nsmallest(k, query_pairs), 1
            )
        )
        for rows in batched(ranked, 10_000):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_RANKED_SCHEMA)

    try:
        return pin_as_table(
            candidates.mapInArrow(
                search_partition, "query_id long, score double, vec_id long"
            )
            .repartition("query_id")
            .sortWithinPartitions("query_id")
            .mapInArrow(merge_top_k, _RANKED_SCHEMA_DDL)
        )
    finally:
        broadcast_block.destroy()


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(table["vector"])
    return ((dim.as_py(), table.filter(pc.equal(dims, dim))) for dim in dims.unique())


@dataclass(frozen=True)
class _QuantizedBlock:
    """Vectors and their int8 codes. Each dequantized vector is within ``errors`` of the original.

    Vectors are sorted by scale so that errors within a tile are similar. ``order`` holds their
    original row indices.
    """

    order: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _QuantizedBlock:
        values = table["vector"].combine_chunks().flatten().to_numpy()
        unsorted = values.reshape(table.num_rows, -1)
        order = np.argsort(np.abs(unsorted).max(axis=1))
        vectors = unsorted[order].astype(np.float64)
        scales = np.abs(vectors).max(axis=1) / _QUANTIZATION_RANGE
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        norms = np.linalg.norm(dequantized, axis=1)
        errors = (
            np.linalg.norm(vectors - dequantized, axis=1) + _ROUNDING_TOLERANCE * norms
        )
        return cls(
            order,
            table["id"].to_numpy()[order],
            vectors,
            codes,
            scales,
            norms**2,
            errors,
        )


class _TopKSearch:
    """Tracks the ``k`` nearest candidates seen so far for queries of the same dimension."""

    def __init__(self, table: pa.Table, k: int):
        self._queries = _QuantizedBlock.of(table)
        self._k = k
        # Upper bound on each query's k-th neighbour, ordered by distance and then by id.
        self._ceilings = table["ceiling"].to_numpy()[self._queries.order]
        self._ceiling_ids = table["ceiling_id"].to_numpy()[self._queries.order]
        self._tiles = list(_tiles(table.num_rows, _TILE_QUERIES))
        self._best = [np.empty(0, _RESULT_DTYPE)] * len(self._tiles)

    def meet(self, table: pa.Table) -> None:
        """Update each query's top-k with a batch of candidates."""
        batch_size = max(_VALUES_PER_BATCH // self._queries.codes.shape[1], 1)
        for batch_slice in _tiles(table.num_rows, batch_size):
            candidates = _QuantizedBlock.of(table[batch_slice])
            for i, tile in enumerate(self._tiles):
                for columns in _tiles(len(candidates.ids), _TILE_CANDIDATES):
                    pairs = self._under_ceilings(tile, candidates, columns)
                    if len(pairs):
                        self._best[i] = self._first(
                            np.concatenate([self._best[i], pairs])
                        )

    def found(self) -> pa.RecordBatch:
        """Return the current top-k pairs of all queries."""
        best = np.concatenate(self._best)
        columns = [self._queries.ids[best["query"]], best["score"], best["id"]]
        return pa.record_batch(columns, schema=_PAIR_SCHEMA)

    def _under_ceilings(
        self, rows: slice, candidates: _QuantizedBlock, columns: slice
    ) -> np.ndarray:
        queries = self._queries
        ids = candidates.ids[columns]
        k = self._k
        sq_distances = _approx_squared_distances(queries, rows, candidates, columns)
        # By the triangle inequality, a distance is off by at most the sum of both vectors' errors.
        errors = queries.errors[rows] + candidates.errors[columns].max()
        is_pruned = queries.ids[rows, None] == ids
        radius = self._ceilings[rows]
        if len(ids) >= k and np.isinf(radius).any():
            kth = np.partition(
                np.where(is_pruned, np.inf, sq_distances), k - 1, axis=1
            )[:, k - 1]
            radius = np.fmin(radius, np.sqrt(np.maximum(kth, 0)) + errors)
        is_pruned |= sq_distances > (radius + errors)[:, None] ** 2
        # A query with k exact duplicates has a bound of 0, so only lower ids can improve its top-k.
        has_k_duplicates = self._ceilings[rows] == 0
        is_pruned[has_k_duplicates] |= (
            ids > self._ceiling_ids[rows][has_k_duplicates, None]
        )

        query_idx, candidate_idx = np.nonzero(~is_pruned)
        query_idx += rows.start
        scores = _exact_distances(
            queries.vectors, query_idx, candidates.vectors[columns], candidate_idx
        )
        upper_bounds = self._ceilings[query_idx]
        wins_tie = ids[candidate_idx] <= self._ceiling_ids[query_idx]
        pairs = np.rec.fromarrays(
            [query_idx, scores, ids[candidate_idx]], _RESULT_DTYPE
        )
        return pairs[(scores < upper_bounds) | ((scores == upper_bounds) & wins_tie)]

    def _first(self, pairs: np.ndarray) -> np.ndarray:
        """Return each query's top ``k`` pairs and tighten its upper bound to the k-th pair."""
        sorted_pairs = pairs[np.lexsort((pairs["id"], pairs["score"], pairs["query"]))]
        ranks = (
            np.arange(len(sorted_pairs))
            - np.searchsorted(sorted_pairs["query"], sorted_pairs["query"])
            + 1
        )
        kth_pairs = sorted_pairs[ranks == self._k]
        self._ceilings[kth_pairs["query"]] = kth_pairs["score"]
        self._ceiling_ids[kth_pairs["query"]] = kth_pairs["id"]
        return sorted_pairs[ranks <= self._k]


def _approx_squared_distances(
    a: _QuantizedBlock, rows: slice, b: _QuantizedBlock, columns: slice
) -> np.ndarray:
    """Compute the squared distances between the dequantized vectors of one tile."""
    # BLAS has no integer matmul, so use a float type that represents the dot products exactly.
    dtype = (
        np.float32 if a.codes.shape[1] * _QUANTIZATION_RANGE**2 < 2**24 else np.float64
    )
    sq_distances = (
        a.codes[rows].astype(dtype) @ b.codes[columns].astype(dtype).T
    ) * b.scales[columns]
    sq_distances *= -2 * a.scales[rows, None]
    sq_distances += b.squared_norms[columns]
    sq_distances += a.squared_norms[rows, None]
    return sq_distances


def _exact_distances(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Compute distances between the indexed rows, summing left to right so equal pairs always tie."""
    distances = np.empty(len(a_idx))
    for chunk in _tiles(len(a_idx), max(_VALUES_PER_BATCH // a.shape[1], 1)):
        distances[chunk] = np.sqrt(
            np.cumsum((a[a_idx[chunk]] - b[b_idx[chunk]]) ** 2, axis=1)[:, -1]
        )
    return distances


def _tiles(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))
