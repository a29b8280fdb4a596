"""Extract trees from Spark ML random forests and compute upper bounds on their predictions."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)
_UNBOUNDED_RANGE = (-math.inf, math.inf)
_WORD_BITS = 64


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node. Rows go to ``low`` if their feature value is at most the threshold."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


# A leaf is represented by its predicted value.
Tree = SplitNode | float
# A bounding box in feature space: (lower, upper) bounds for a subset of the features.
FeatureBounds = Mapping[str, tuple[float, float]]
# Vectorized FeatureBounds: arrays of lower and upper bounds for a batch of boxes.
FeatureRanges = dict[str, Sequence[np.ndarray]]


def extract_trees(
    model: RandomForestClassificationModel | RandomForestRegressionModel,
    features: Sequence[str],
) -> tuple[Tree, ...]:
    """Extract the trees from a model fitted on the named continuous features."""
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return tuple(_parse_tree(nodes, features) for _ in model.treeWeights)


def ceiling(
    trees: Sequence[Tree], bounds: FeatureBounds, refinements: int = 200
) -> float:
    """Return an upper bound on the trees' mean prediction within ``bounds``.

    The mean of each tree's highest reachable leaf is a valid bound, but those leaves may be
    mutually exclusive. Branch and bound tightens it by repeatedly splitting the box with the
    highest bound; a split never increases the result.
    """

    def make_heap_entry(
        box: FeatureBounds, tiebreaker: int
    ) -> tuple[float, int, FeatureBounds, SplitNode | None]:
        best_leaves = [_find_best_leaf(tree, box) for tree in trees]
        split_candidates = (result for result in best_leaves if result[1])
        split = max(split_candidates, key=lambda result: result[0], default=(0, None))[
            1
        ]
        return (
            -sum(value for value, _ in best_leaves) / len(trees),
            tiebreaker,
            box,
            split,
        )

    heap = [make_heap_entry(bounds, 0)]
    for step in range(1, refinements + 1):
        _, _, box, split = heap[0]
        if split is None:
            break
        lower, upper = box.get(split.feature, _UNBOUNDED_RANGE)
        low_range = (lower, split.threshold)
        high_range = (math.nextafter(split.threshold, math.inf), upper)
        heapq.heapreplace(
            heap, make_heap_entry({**box, split.feature: low_range}, -step)
        )
        heapq.heappush(heap, make_heap_entry({**box, split.feature: high_range}, step))
    return -heap[0][0]


class Ceilings:
    """Vectorized upper bounds: the mean of each tree's highest reachable leaf, per bounding box.

    For a single point, the bound equals the prediction. Each tree's leaves are stored as a bitmask
    in descending order of value. Each feature's range clears the bits of unreachable leaves, so the
    first set bit is the highest reachable leaf. The ``absent`` features are fixed at 0.
    """

    def __init__(self, trees: Sequence[Tree], absent: Collection[str] = ()):
        leaves, self._words_of_trees = [], []
        for tree in trees:
            start_word = len(leaves) // _WORD_BITS
            leaves += sorted(_iter_leaves(tree, absent, {}), key=lambda leaf: -leaf[0])
            leaves += [(-math.inf, {})] * (-len(leaves) % _WORD_BITS)
            self._words_of_trees.append(range(start_word, len(leaves) // _WORD_BITS))
        values = np.array([value for value, _ in leaves]).reshape(-1, _WORD_BITS)
        self._values = np.pad(values, ((0, 0), (0, 1)), constant_values=-math.inf)
        self._reach = {}
        for feature in {feature for _, box in leaves for feature in box}:
            lower, upper = np.array(
                [box.get(feature, _UNBOUNDED_RANGE) for _, box in leaves]
            ).T
            edges = np.unique([*lower, *upper, math.inf])
            is_reachable = (edges[:, None, None] <= upper) & (
                edges[None, :, None] > lower
            )
            self._reach[feature] = edges, np.packbits(
                is_reachable, -1, bitorder="little"
            ).view("<u8")

    def of(self, ranges: FeatureRanges) -> np.ndarray:
        """Return each box's upper bound, summing trees in Spark's order to match its rounding."""
        n_boxes = len(next(iter(ranges.values()))[0])
        leaf_mask = np.full((n_boxes, len(self._values)), 2**_WORD_BITS - 1, np.uint64)
        for feature, (edges, feature_masks) in self._reach.items():
            lower_idx, upper_idx = map(edges.searchsorted, ranges[feature])
            leaf_mask &= feature_masks.reshape(len(edges) ** 2, -1).take(
                lower_idx * len(edges) + upper_idx, axis=0
            )
        first_set_bits = np.bitwise_count(~leaf_mask & (leaf_mask - 1)).T
        tree_maxima = (
            reduce(
                np.maximum,
                (self._values[word].take(first_set_bits[word]) for word in words),
            )
            for words in self._words_of_trees
        )
        return reduce(np.add, tree_maxima) / len(self._words_of_trees)


def convert_log_thresholds(
    spark: SparkSession, trees: Sequence[Tree], features: Collection[str]
) -> tuple[Tree, ...]:
    """Convert splits on ``ln(x)`` to exactly equivalent splits on ``x`` for the given features.

    Each threshold becomes the largest number whose logarithm does not exceed it. This is computed
    in Spark because other libraries may round the last bit of a logarithm differently.
    """
    boxes = [box for tree in trees for _, box in _iter_leaves(tree, (), {})]
    endpoints = {
        endpoint for box in boxes for name in features for endpoint in box.get(name, ())
    }
    log_thresholds = sorted(filter(math.isfinite, endpoints))
    candidates_sql = (
        f"transform(sequence(-1024, 1024), n -> exp(log) + n * exp(log) / {2**54})"
    )
    thresholds_sql = f"transform(logs, log -> array_max(filter({candidates_sql}, x -> ln(x) <= log)))"
    logs_df = spark.range(1, numPartitions=1).select(
        lit(log_thresholds).cast("array<double>").alias("logs")
    )
    log_to_linear = dict(
        zip(log_thresholds, logs_df.selectExpr(thresholds_sql).first()[0], strict=True)
    )

    def convert_tree(tree: Tree) -> Tree:
        if not isinstance(tree, SplitNode):
            return tree
        threshold = (
            log_to_linear[tree.threshold]
            if tree.feature in features
            else tree.threshold
        )
        return SplitNode(
            tree.feature, threshold, convert_tree(tree.low), convert_tree(tree.high)
        )

    return tuple(map(convert_tree, trees))


def _iter_leaves(
    tree: Tree, absent: Collection[str], path: FeatureBounds
) -> Iterator[tuple[float, FeatureBounds]]:
    """Yield each leaf's value and its feature bounds (lower exclusive, upper inclusive)."""
    if not isinstance(tree, SplitNode):
        yield tree, path
    elif tree.feature in absent:
        yield from _iter_leaves(
            tree.low if tree.threshold >= 0 else tree.high, absent, path
        )
    else:
        lower, upper = path.get(tree.feature, _UNBOUNDED_RANGE)
        low_range = (lower, min(upper, tree.threshold))
        high_range = (max(lower, tree.threshold), upper)
        yield from _iter_leaves(tree.low, absent, {**path, tree.feature: low_range})
        yield from _iter_leaves(tree.high, absent, {**path, tree.feature: high_range})


def _parse_tree(nodes: Iterator[re.Match], features: Sequence[str]) -> Tree:
    """Parse the next tree from nodes listed in pre-order."""
    node = next(nodes)
    if node["value"]:
        return float(node["value"])
    feature = features[int(node["feature"])]
    threshold = float(node["threshold"])
    return SplitNode(
        feature, threshold, _parse_tree(nodes, features), _parse_tree(nodes, features)
    )


def _find_best_leaf(
    tree: Tree, bounds: FeatureBounds
) -> tuple[float, SplitNode | None]:
    """Return the highest leaf value reachable in ``bounds`` and the first split they straddle."""
    while isinstance(tree, SplitNode):
        lower, upper = bounds.get(tree.feature, _UNBOUNDED_RANGE)
        if lower <= tree.threshold < upper:
            return (
                max(
                    _find_best_leaf(tree.low, bounds)[0],
                    _find_best_leaf(tree.high, bounds)[0],
                ),
                tree,
            )
        tree = tree.low if upper <= tree.threshold else tree.high
    return tree, None
