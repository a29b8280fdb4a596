"""Branch-and-bound search for each receipt's best invoice within a tile.

Balance spans are indexed in a k-d tree by dates and amounts. At each node, a receipt is scored
against the span with the lowest line ID. The node's children are visited only if the forest's upper
bound exceeds the best score so far, or ties it with a lower line ID. This skips most pairs but
gives the same result as scoring them all.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from duebook.learning import forests
from duebook.learning.forests import Ceilings, FeatureRanges, Tree
from duebook.learning.receipt_pairs import (
    BLOCKING_KEY,
    HIGHER_PRIORITY_FEATURES,
    MISSING_DUE_MONTH,
    MISSING_REMAINDER,
    RECEIPT_KEY,
    ROUNDING_TOLERANCE,
    SERIAL,
    SHARE_STEPS,
    STRONG_FEATURES,
)
from duebook.operators.tiles import search_in_tiles

# Pickle the search code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(forests)

_GROUP_BATCH_SIZE = 4096

ColumnArrays = Mapping[str, np.ndarray]


def search_invoices(
    receipts_df: DataFrame,
    spans_df: DataFrame,
    trees: Sequence[Tree],
    score_scale: int,
    tile_rows: int,
) -> DataFrame:
    """Return the best ``line_id`` and ``score`` for each receipt in each tile.

    Both inputs must be indexed by blocking key. Scores below a receipt's ``to_beat`` are excluded,
    as are pairs covered by a higher-priority blocking key. The ``trees`` must split on raw amount
    ratios, not their logarithms.
    """
    bounds_by_key_type = {
        key_type: Ceilings(trees, excluded)
        for key_type, excluded in HIGHER_PRIORITY_FEATURES.items()
    }

    def search_tile(receipts: pa.Table, spans: pa.Table) -> pa.Table:
        spans = spans.sort_by("line_id")
        score = receipts["to_beat"].to_numpy().copy()
        place = np.full(len(receipts), len(spans))
        if len(receipts) and len(spans):
            key_type = spans["clue"][0].as_py()
            _Tile(receipts, spans, key_type).improve(
                score, place, bounds_by_key_type[key_type], score_scale
            )
        has_match = place < len(spans)
        matches = (
            receipts.select(RECEIPT_KEY)
            .append_column("score", [score])
            .filter(has_match)
        )
        return matches.append_column("line_id", spans["line_id"].take(place[has_match]))

    receipts_df = receipts_df.selectExpr(
        *BLOCKING_KEY,
        *("receipt_line_id", "credit", "quotes", "numbers", "serials", "to_beat"),
        "unix_date(received_on) AS day",
        "12 * year(received_on) + month(received_on) AS month",
    )
    spans_df = spans_df.selectExpr(
        *BLOCKING_KEY,
        *("line_id", "debit", "balance", "number", "serial"),
        *(
            f"unix_date({name}) AS {name}"
            for name in ("date", "date_maturity", "since", "until")
        ),
        "12 * year(date_maturity) + month(date_maturity) AS due_month",
    )
    schema = "ledger string, receipt_line_id bigint, score bigint, line_id bigint"
    return search_in_tiles(
        receipts_df, spans_df, BLOCKING_KEY, search_tile, schema, tile_rows
    )


class _Tile:
    """Search index for receipts and spans sharing a blocking key. Spans must be sorted by line ID."""

    def __init__(self, receipts: pa.Table, spans: pa.Table, key_type: int):
        self._absent = HIGHER_PRIORITY_FEATURES[key_type]
        self._n_spans = len(spans)
        self._receipts = _to_float_arrays(receipts, "day", "month", "credit", "quotes")
        values = _to_float_arrays(spans, "date", "date_maturity", "debit", "balance")
        weights = dict.fromkeys(values, 1.0) | {"since": 0.1, "until": 0.1}
        values |= _to_float_arrays(spans, "due_month", "since", "until")
        values["until"] = np.nan_to_num(values["until"], nan=math.inf)
        values["place"] = np.arange(len(spans))
        values["is_open"] = ~np.isnan(values["balance"])
        values["is_undated"] = np.isnan(values["date_maturity"])
        self._quoted = {}
        for name in ("number", "serial"):
            distinct_hashes = pc.unique(spans[name])
            references = receipts[f"{name}s"].combine_chunks()
            values[f"by_{name}"] = pc.index_in(spans[name], distinct_hashes).to_numpy()
            offsets = pc.multiply(pc.list_parent_indices(references), len(spans))
            codes = pc.add(
                offsets, pc.index_in(references.flatten(), distinct_hashes)
            ).drop_null()
            self._quoted[f"by_{name}"] = np.sort(codes.to_numpy())
        if key_type == SERIAL:
            weights["by_number"] = 1.0
        self._low, self._high = _build_kd_tree(values, weights)

    def improve(
        self, score: np.ndarray, place: np.ndarray, bounds: Ceilings, scale: int
    ) -> None:
        """Update ``score`` and ``place`` in place with each receipt's best score and span index."""
        min_span_idx = self._low["place"]
        leaf_offset = len(self._low["place"]) // 2
        leaf_by_span = np.empty(self._n_spans, int)
        leaf_by_span[min_span_idx[leaf_offset:]] = np.arange(
            leaf_offset, 2 * leaf_offset
        )
        active_features = [name for name in STRONG_FEATURES if name not in self._absent]

        def can_improve(
            receipt_idx: np.ndarray, node: np.ndarray, bound: np.ndarray
        ) -> np.ndarray:
            return (bound > score[receipt_idx]) | (
                (bound == score[receipt_idx])
                & (min_span_idx[node] < place[receipt_idx])
            )

        def prune_candidates(receipt_idx: np.ndarray, node: np.ndarray) -> np.ndarray:
            day = self._receipts["day"][receipt_idx]
            in_range = (self._low["since"][node] <= day) & (
                day < self._high["until"][node]
            )
            receipt_idx = receipt_idx[in_range]
            node = node[in_range]
            ranges = self._weak(receipt_idx, node) | self._strong(
                receipt_idx, node, active_features
            )
            candidates = np.stack(
                [receipt_idx, node, np.floor(bounds.of(ranges) * scale).astype(int)]
            )
            candidates = candidates[:, can_improve(*candidates)]
            excluded = [
                all_match
                for all_match, _ in self._strong(*candidates[:2], self._absent).values()
            ]
            return candidates[:, ~np.any(excluded, axis=0)] if excluded else candidates

        pending = _split_into_batches(np.arange(len(score)), np.ones(len(score), int))
        while pending:
            candidates = prune_candidates(*pending.pop())
            receipt_idx, leaf, leaf_score = prune_candidates(
                candidates[0], leaf_by_span[min_span_idx[candidates[1]]]
            )
            order = np.lexsort((min_span_idx[leaf], -leaf_score, receipt_idx))
            best = order[np.unique(receipt_idx[order], return_index=True)[1]]
            score[receipt_idx[best]], place[receipt_idx[best]] = (
                leaf_score[best],
                min_span_idx[leaf[best]],
            )
            receipt_idx, node, _ = candidates[
                :, can_improve(*candidates) & (candidates[1] < leaf_offset)
            ]
            pending += _split_into_batches(
                receipt_idx.repeat(2), (2 * node[:, None] + [0, 1]).ravel()
            )

    def _ends(self, name: str, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._low[name][node], self._high[name][node]

    def _weak(self, receipt_idx: np.ndarray, node: np.ndarray) -> FeatureRanges:
        """Return the range of every non-strong feature for each (receipt, node) pair."""
        day, month, credit, reference_count = (
            column[receipt_idx] for column in self._receipts.values()
        )
        is_open = self._ends("is_open", node)
        any_undated = self._high["is_undated"][node]

        def reverse_bounds(name: str) -> np.ndarray:
            return np.stack(self._ends(name, node)[::-1])

        def include_default(
            bounds: np.ndarray, mask: np.ndarray, default: float
        ) -> tuple[np.ndarray, ...]:
            defaults = np.where(mask, default, np.nan)
            return np.fmin(bounds[0], defaults), np.fmax(bounds[1], defaults)

        default_balance_ratio = math.exp(MISSING_REMAINDER)
        return {
            "is_open": is_open,
            "months_overdue": include_default(
                month - reverse_bounds("due_month"), any_undated, MISSING_DUE_MONTH
            ),
            "share_of_billed": credit / reverse_bounds("debit"),
            "share_of_rest": include_default(
                credit / reverse_bounds("balance"), ~is_open[0], default_balance_ratio
            ),
            "age": day - reverse_bounds("date"),
            "days_overdue": include_default(
                day - reverse_bounds("date_maturity"), any_undated, 0
            ),
            "quotes": (reference_count, reference_count),
        }

    def _strong(
        self, receipt_idx: np.ndarray, node: np.ndarray, names: Sequence[str]
    ) -> FeatureRanges:
        """Return, per strong feature, whether all of a node's spans must match and whether any may."""
        if not names:
            return {}
        credit = self._receipts["credit"][receipt_idx]
        flags = {}
        for name, codes in self._quoted.items():
            low, high = (
                receipt_idx * self._n_spans + bound for bound in self._ends(name, node)
            )
            may_match = codes.searchsorted(low) < codes.searchsorted(high, "right")
            flags[name] = may_match & (low == high), may_match
        all_open, any_open = self._ends("is_open", node)
        debit, balance = (
            np.stack(self._ends(name, node)) for name in ("debit", "balance")
        )
        equals_debit = (debit == credit).all(0)
        may_equal_debit = credit == credit.clip(*debit)
        equals_balance = (balance == credit).all(0)
        may_equal_balance = credit == credit.clip(*balance)
        flags["by_billed"] = all_open & equals_debit, any_open & may_equal_debit
        flags["by_rest"] = (
            all_open & equals_balance & ~may_equal_debit,
            may_equal_balance & ~equals_debit,
        )
        steps = np.rint(SHARE_STEPS * credit / debit)
        is_instalment = (
            (steps >= 1)
            & (steps < SHARE_STEPS)
            & (abs(credit - steps * debit / SHARE_STEPS) < ROUNDING_TOLERANCE)
        )
        all_match = is_instalment.all(0) & (steps[0] == steps[1])
        tolerance = ROUNDING_TOLERANCE + (credit + 1) * 1e-12
        min_steps = np.ceil(SHARE_STEPS * (credit - tolerance) / debit[1]).clip(min=1)
        max_steps = np.floor(SHARE_STEPS * (credit + tolerance) / debit[0]).clip(
            max=SHARE_STEPS - 1
        )
        may_match = np.where(debit[0] == debit[1], all_match, min_steps <= max_steps)
        flags["by_instalment"] = all_open & all_match, any_open & may_match
        return {name: flags[name] for name in names}


def _build_kd_tree(
    values: ColumnArrays, weights: Mapping[str, float]
) -> tuple[ColumnArrays, ColumnArrays]:
    """Build a k-d tree and return the minimum and maximum of each column at every node.

    Node 1 is the root, and node n has children 2n and 2n + 1. Each node is split on the column with
    the widest weighted rank range. Rows are repeated to pad the leaf count to a power of two.
    """
    n_rows = len(values["place"])
    depth = (n_rows - 1).bit_length()
    order = np.arange(2**depth) * n_rows >> depth
    ranks = np.empty((len(weights), n_rows), np.float32)
    for row, (name, weight) in zip(ranks, weights.items(), strict=True):
        _, inverse, counts = np.unique(
            values[name], return_inverse=True, return_counts=True
        )
        row[:] = weight * (counts.cumsum() - counts / 2)[inverse]
    for level in range(depth):
        order = order.reshape(2**level, -1)
        split_dim = np.ptp(ranks.take(order, axis=1), axis=2).argmax(axis=0)
        split_order = ranks[split_dim[:, None], order].argpartition(order.shape[1] // 2)
        order = np.take_along_axis(order, split_order, axis=1).ravel()

    def aggregate_by_node(column: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        levels = [column[order]]
        for _ in range(depth):
            levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
        return np.concatenate([levels[-1], *reversed(levels)])

    return tuple(
        {name: aggregate_by_node(column, reducer) for name, column in values.items()}
        for reducer in (np.fmin, np.fmax)
    )


def _to_float_arrays(table: pa.Table, *names: str) -> dict[str, np.ndarray]:
    return {name: table[name].cast("double").to_numpy() for name in names}


def _split_into_batches(receipt_idx: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
    n_batches = math.ceil(len(receipt_idx) / _GROUP_BATCH_SIZE)
    return (
        np.array_split(np.stack([receipt_idx, node]), n_batches, axis=1)
        if n_batches
        else []
    )
