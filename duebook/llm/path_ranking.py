"""Shortest paths through a layered state graph, with ties broken lexicographically by arc label.

Dynamic programming marks the arcs that lie on shortest paths. Prefix doubling then ranks every node
by the smallest label sequence along these arcs over its next 1, 2, 4, ... layers, without
materializing any path. The final ranks select each node's arc, and pointer jumping follows them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NO_RANK = np.iinfo(np.int64).max


class ShortestPaths(NamedTuple):
    """The path ``cost`` and the state ``after`` each layer, for each entry state of a chain."""

    cost: np.ndarray
    after: np.ndarray


def find_shortest_paths(
    costs: np.ndarray, labels: np.ndarray, lengths: np.ndarray, exit_states: np.ndarray
) -> ShortestPaths:
    """Find the shortest paths for a batch of chains of layers.

    Chain ``i`` has ``lengths[i]`` layers (at least 1) and ends in state ``exit_states[i]``.
    ``costs[layer, a, b]`` is the cost of crossing a layer from state ``a`` to ``b``, infinite if
    there is no such arc, and ``labels`` holds a non-negative integer for each arc. Ties in both
    cost and labels are broken in favour of the lower states.
    """
    last_layers = np.cumsum(lengths) - 1
    layers_after = np.repeat(last_layers, lengths) - np.arange(len(costs))
    layers_before = np.repeat(lengths, lengths) - layers_after - 1
    total_costs = _compute_costs_to_exit(costs, last_layers, lengths, exit_states)
    cost_to_go = total_costs.min(axis=2)
    is_optimal = total_costs == cost_to_go[:, :, None]

    ranks = _compute_lexicographic_ranks(is_optimal, labels, layers_after)
    next_ranks = np.where(layers_after[:, None] > 0, np.roll(ranks, -1, axis=0), 0)
    sort_keys = labels * ranks.size + next_ranks[:, None, :]
    pointers = np.where(is_optimal, sort_keys, _NO_RANK).argmin(axis=2)
    for span in _spans(layers_before):
        idx = np.flatnonzero(layers_before >= span)
        pointers[idx] = np.take_along_axis(pointers[idx], pointers[idx - span], axis=1)
    return ShortestPaths(cost_to_go[layers_before == 0], pointers)


def _compute_costs_to_exit(
    costs: np.ndarray,
    last_layers: np.ndarray,
    lengths: np.ndarray,
    exit_states: np.ndarray,
) -> np.ndarray:
    """Return each arc's cost plus the minimum cost from its target state to the exit."""
    total_costs = np.empty(costs.shape)
    cost_to_go = np.where(np.arange(costs.shape[1]) == exit_states[:, None], 0, np.inf)
    for step in range(lengths.max()):
        is_active = lengths > step
        last_layers = last_layers[is_active]
        lengths = lengths[is_active]
        total_costs[last_layers - step] = layer_costs = (
            costs[last_layers - step] + cost_to_go[is_active, None, :]
        )
        cost_to_go = layer_costs.min(axis=2)
    return total_costs


def _compute_lexicographic_ranks(
    is_optimal: np.ndarray, labels: np.ndarray, layers_after: np.ndarray
) -> np.ndarray:
    """Rank the nodes so that those in one layer are ordered by their smallest label sequence.

    Along with its rank, each node tracks all the states in which that sequence can end.
    """
    first_labels = np.where(is_optimal, labels, _NO_RANK)
    ranks = _dense_rank(first_labels.min(axis=2))
    is_end_state = first_labels == first_labels.min(axis=2, keepdims=True)
    for span in _spans(layers_after):
        idx = np.flatnonzero(layers_after >= span)
        suffix_ranks = np.where(is_end_state[idx], ranks[idx + span, None, :], _NO_RANK)
        min_suffix_ranks = suffix_ranks.min(axis=2)
        is_end_state[idx] = (
            suffix_ranks == min_suffix_ranks[:, :, None]
        ) @ is_end_state[idx + span]
        sort_keys = ranks * (ranks.size + 1)
        sort_keys[idx] += min_suffix_ranks + 1
        ranks = _dense_rank(sort_keys)
    return ranks


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique_inverse(values).inverse_indices


def _spans(distances: np.ndarray) -> list[int]:
    """Return the powers of two up to the maximum distance."""
    return [2**power for power in range(int(distances.max()).bit_length())]
