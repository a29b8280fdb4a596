"""Select the edits that make a conversation's role sequence valid, based on its row kinds.

A *kind* encodes everything the selection depends on: the row's role initial and fault. A *step* is
the edit applied to one row plus any insertions before it; a final, insertion-only step closes the
conversation. The edit codes of row steps are prefix-free, so audit strings can be compared
lexicographically one step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from duebook.llm.path_ranking import find_shortest_paths

# Usable rows have kind ``USABLE + 2 * initial_index + is_truncated``; the index is 1-based.
CLOSING, UNUSABLE, USABLE = range(3)

_STEP_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "cost": pa.int64(), "role": pa.string()})
)


@dataclass(frozen=True)
class RepairRules:
    """A state machine of valid role sequences, and the cost of each edit.

    ``transitions[state]`` maps a role initial to the next state, starting from state 0. The default
    accepts ``(s?(ua)+)?``. Only ``writable`` roles can be used for role changes and insertions.
    """

    transitions: tuple[Mapping[str, int], ...] = (
        {"s": 1, "u": 2},
        {"u": 2},
        {"a": 3},
        {"u": 2},
    )
    accepting: tuple[int, ...] = (0, 3)
    writable: tuple[str, ...] = ("user", "assistant")
    rerole_cost: int = 1
    delete_cost: int = 2
    insert_cost: int = 5
    truncated_cost: int = 5

    def __post_init__(self) -> None:
        if 0 not in self.accepting or self.insert_cost < 1:
            raise ValueError(
                "an empty conversation must be legal, and an insertion must cost"
            )

    @property
    def initials(self) -> list[str]:
        """The role initials allowed in a valid conversation."""
        return sorted(
            {initial for outgoing in self.transitions for initial in outgoing}
        )

    @property
    def legal_pairs(self) -> list[str]:
        """The pairs of role initials allowed in consecutive rows."""
        edges = [edge for outgoing in self.transitions for edge in outgoing.items()]
        return sorted(
            {
                first + second
                for first, state in edges
                for second in self.transitions[state]
            }
        )


class _Edit(NamedTuple):
    edit: str
    cost: int
    role: str | None


class StepTable:
    """Lookup table of the optimal step for each row kind, source state and target state."""

    def __init__(self, rules: RepairRules):
        n_states = len(rules.transitions)
        shape = (USABLE + 2 * (len(rules.initials) + 1), n_states, n_states)
        steps = [
            min(
                _steps(rules, kind, source_state, target_state),
                key=_step_sort_key,
                default=None,
            )
            for kind, source_state, target_state in np.ndindex(shape)
        ]
        costs, audits = zip(
            *((np.inf, "") if s is None else _step_sort_key(s) for s in steps)
        )
        self._costs = np.reshape(costs, shape)
        self._labels = np.unique_inverse(np.array(audits)).inverse_indices.reshape(
            shape
        )
        self._steps = pa.array(steps, _STEP_TYPE)

    def choose(
        self, kinds: pa.ListArray, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> pa.ListArray:
        """Return the optimal steps from the entry to the exit state for each list of kinds."""
        flat_kinds = kinds.flatten().to_numpy()
        lengths = kinds.value_lengths().to_numpy()
        offsets = np.cumulative_sum(lengths, include_initial=True)
        paths = find_shortest_paths(
            self._costs[flat_kinds], self._labels[flat_kinds], lengths, exit_states
        )
        target_states = paths.after[
            np.arange(len(flat_kinds)), np.repeat(entry_states, lengths)
        ]
        source_states = np.roll(target_states, 1)
        source_states[offsets[:-1]] = entry_states
        step_indices = np.ravel_multi_index(
            (flat_kinds, source_states, target_states), self._costs.shape
        )
        return pa.ListArray.from_arrays(offsets, self._steps.take(step_indices))

    def crossings(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reduce a chunk to one layer: the minimum cost and its audit rank per entry/exit pair."""
        states = np.arange(self._costs.shape[1])
        tiled_kinds = np.tile(kinds, len(states))
        lengths = np.full(len(states), len(kinds))
        paths = find_shortest_paths(
            self._costs[tiled_kinds], self._labels[tiled_kinds], lengths, states
        )
        target_states = paths.after.T.reshape(len(states), len(states), -1)
        source_states = np.roll(target_states, 1, axis=2)
        source_states[:, :, 0] = states[:, None]
        audits = (
            self._labels[kinds, source_states, target_states]
            .reshape(-1, len(kinds))
            .tolist()
        )
        return paths.cost.T.ravel(), np.array(list(map(sorted(audits).index, audits)))

    def exits(self, costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the exit state of each chunk in a conversation, given their :meth:`crossings`."""
        costs, ranks = (
            values.reshape(-1, *self._costs.shape[1:]) for values in (costs, ranks)
        )
        return find_shortest_paths(
            costs, ranks, np.array([len(costs)]), np.array([0])
        ).after[:, 0]


def _step_sort_key(step: list[_Edit]) -> tuple[int, str]:
    return sum(edit.cost for edit in step), "".join(edit.edit for edit in step)


def _steps(
    rules: RepairRules, kind: int, source_state: int, target_state: int
) -> Iterator[list[_Edit]]:
    """Yield all steps with no redundant insertions. The closing step always targets state 0."""
    initial_index, is_truncated = divmod(kind - USABLE, 2)
    keep_cost = is_truncated * rules.truncated_cost
    for state, insertions in _find_shortest_insertions(rules, source_state):
        outgoing = rules.transitions[state]
        if kind == CLOSING and state in rules.accepting and target_state == 0:
            yield insertions
        if kind != CLOSING and state == target_state:
            yield [*insertions, _Edit("D", rules.delete_cost, None)]
        if kind >= USABLE:
            if (
                initial_index
                and outgoing.get(rules.initials[initial_index - 1]) == target_state
            ):
                yield [*insertions, _Edit("K", keep_cost, None)]
            for role in rules.writable:
                if outgoing.get(role[0]) == target_state:
                    yield [*insertions, _Edit("R", rules.rerole_cost + keep_cost, role)]


def _find_shortest_insertions(
    rules: RepairRules, source_state: int
) -> list[tuple[int, list[_Edit]]]:
    """Return each state reachable by insertions alone, with its shortest insertion sequence."""
    reachable: list[tuple[int, list[_Edit]]] = [(source_state, [])]
    for state, insertions in reachable:
        for role in rules.writable:
            next_state = rules.transitions[state].get(role[0])
            if next_state is not None and next_state not in dict(reachable):
                reachable.append(
                    (next_state, [*insertions, _Edit("I", rules.insert_cost, role)])
                )
    return reachable
