"""Tests comparing conversation repair with exhaustive search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.llm import jobs
from duebook.llm.path_ranking import find_shortest_paths
from duebook.llm.repair import (
    FAULTS,
    repair_conversations,
    get_repaired_turns,
    summarize_repairs,
)
from duebook.llm.repair_steps import RepairRules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    write_corpus,
)


def find_min_cost_repair(rows, faults):
    """Search edits in (cost, audit) order until all rows are consumed and the roles are valid."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_consumed, lines = heapq.heappop(heap)
        initials = "".join(line[0] for line in lines)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((n_consumed, initials[-1:]))
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        edits = [(5, "I", 0, [f"{role}:"]) for role in ("user", "assistant")]
        if n_consumed < len(rows):
            (_, original_role, text), penalty = rows[n_consumed], 5 * (
                faults[n_consumed] == "truncated"
            )
            edits.append((2, "D", 1, []))
            if faults[n_consumed] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [f"{original_role}:{text}"]))
                edits += [
                    (1 + penalty, "R", 1, [f"{new_role}:{text}"])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, new_lines in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    n_consumed + step,
                    (*lines, *new_lines),
                ),
            )


def brute_force_summaries(turns, expected_ids=()):
    """Return the reference repair summary for each conversation, keyed by conversation ID."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, *messages in turns:
        conversations[conv_id].append(
            (turn, *(" " if field is None else field for field in messages))
        )
    summaries = {}
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults, messages = [], set()
        for _, role, text in rows:
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault_flags = (
                not last_char,
                (role, text) in messages,
                last_char not in ".!?",
            )
            faults.append(next(itertools.compress(FAULTS, fault_flags), None))
            messages.add((role, text))
        turn_numbers = {row[0] for row in rows} - {None}
        n_gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        transitions = (a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows))
        n_invalid = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        fault_counts = map(faults.count, FAULTS)
        summaries[conv_id] = (
            n_gaps,
            *fault_counts,
            n_invalid,
            *find_min_cost_repair(rows, faults),
        )
    return summaries


def index_by_conv_id(summaries):
    rows = summaries.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: row[1:] for row in rows}


def generate_corrupted_turns(seed, n_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]

    def random_text():
        edge_cases = [None, "", " \t", "Again.", "Again", "Wait?\v\n", "é😀"]
        return rng.choice(
            [f"{rng.random()}!"] * 14 + [f"{rng.random()},"] * 3 + edge_cases
        )

    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn + 3, None]),
            rng.choice(roles),
            random_text(),
        )
        for conv_id in [None, *range(n_conversations)]
        for turn in range(rng.randint(1, max_turns))
    ]


def test_repairs_match_hand_computed_audits(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    audits = {"sua": "KKK", "u": "D", "uu": "KR", "uau": "KKD", "uua": "DKK", "s": "D"}
    audits |= {"tt": "RR", "su": "RR", "uaaua": "KDKKK"}
    turns = [
        (conv_id, turn, roles[initial], f"Turn {turn}.")
        for conv_id, initials in enumerate(audits)
        for turn, initial in enumerate(initials)
    ]
    summaries = summarize_repairs(
        repair_conversations(create_df(spark, "conversations", turns))
    )
    assert [row.audit for row in summaries.orderBy("conv_id").collect()] == [
        *audits.values()
    ]


@pytest.mark.parametrize("stretch_rows", [4096, 7, 1])
def test_finds_lexicographically_first_min_cost_repair_for_any_segment_size(
    spread_spark, stretch_rows
):
    turns = generate_corrupted_turns(1, 400, 12) + [
        (-1, *turn[1:]) for turn in generate_corrupted_turns(2, 8, 250)
    ]
    turns_df = create_df(spread_spark, "conversations", turns)
    repairs = repair_conversations(turns_df, stretch_rows=stretch_rows)
    assert index_by_conv_id(summarize_repairs(repairs)) == brute_force_summaries(turns)


def test_long_conversation_is_split_across_partitions(spread_spark):
    turns = [
        (1, n, ("user", "assistant")[n % 2], f"{n}." * (n % 99 > 0))
        for n in range(3000)
    ]
    repairs = repair_conversations(
        create_df(spread_spark, "conversations", turns), stretch_rows=100
    )
    segments = repairs.selectExpr(
        "spark_partition_id() AS task", "size(edits) AS n"
    ).collect()
    assert len(segments) == 30 and len({row.task for row in segments}) > 1
    assert max(row.n for row in segments) <= 101


def test_repaired_conversations_are_valid_and_match_their_digests(spark):
    repairs = repair_conversations(
        create_df(spark, "conversations", generate_corrupted_turns(3, 60, 12))
    )
    lines = defaultdict(list)
    for row in get_repaired_turns(repairs).orderBy("turn").collect():
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    for conv_id, summary in index_by_conv_id(summarize_repairs(repairs)).items():
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines[conv_id]))
        assert (
            summary[-1]
            == hashlib.sha256("\n".join(lines[conv_id]).encode()).hexdigest()
        )


def test_later_edits_break_ties_when_one_edit_code_reaches_two_states(spark):
    # The valid role sequences are "uxa" and "tay". Both need two edits, but "RKR" sorts before "RRK".
    transitions = ({"u": 1, "t": 3}, {"x": 2}, {"a": 5}, {"a": 4}, {"y": 5}, {})
    rules = RepairRules(
        transitions, accepting=(0, 5), writable=("user", "tool", "x", "y")
    )
    turns = [
        (1, 0, "nobody", "One."),
        (1, 1, "assistant", "Two."),
        (1, 2, "assistant", "Three."),
    ]
    repairs = repair_conversations(create_df(spark, "conversations", turns), rules)
    assert [(entry.edit, entry.role) for entry in repairs.first().edits] == [
        ("R", "tool"),
        ("K", "assistant"),
        ("R", "y"),
    ]


def test_inserts_turns_when_deletion_costs_more(spark):
    single_turn_rows = [(1, 0, "system", "Be brief."), (2, 5, "assistant", "Hi.")]
    turns_df = create_df(spark, "conversations", single_turn_rows)
    repairs = repair_conversations(
        turns_df, RepairRules(rerole_cost=20, delete_cost=20)
    )
    assert get_repaired_turns(repairs).orderBy("conv_id", "turn").collect() == [
        *[(1, 0, "system", "Be brief."), (1, 1, "user", ""), (1, 2, "assistant", "")],
        *[(2, 0, "user", ""), (2, 1, "assistant", "Hi.")],
    ]


def test_handles_edge_case_turns_conflicting_columns_and_missing_conversations(spark):
    turns = [
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [
        (2, -(2**63), "user", "Long ago."),
        (2, 2**63 - 1, "assistant", "word " * 2_500_000),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, "conversations", turns), "rows", "place", "stretch", "cost"
    )
    expected_ids_df = create_df(spark, "conversations", [(1,), (3,), (3,), (None,)])
    summaries = summarize_repairs(repair_conversations(turns_df), expected_ids_df)
    assert index_by_conv_id(summaries) == brute_force_summaries(turns, [3, None])


def test_job_matches_brute_force_on_sample_and_handles_empty_table(
    spark, samples, tmp_path
):
    sample_rows = pq.read_table(samples / "sf0.01/conversations.parquet").to_pylist()
    summaries = jobs.conversation_repairs(spark, str(samples / "sf0.01"))
    assert index_by_conv_id(summaries) == brute_force_summaries(
        [tuple(row.values()) for row in sample_rows]
    )
    assert jobs.conversation_repairs(spark, write_corpus(tmp_path)).isEmpty()


def test_shortest_paths_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 8, 150)
    end_states = rng.integers(0, 3, 150)
    costs = rng.choice([0, 0, 0, 1, np.inf], (lengths.sum(), 3, 3))
    labels = rng.integers(0, 2, costs.shape)
    paths = find_shortest_paths(costs, labels, lengths, end_states)
    for chain, layers in enumerate(
        np.split(np.arange(len(costs)), np.cumsum(lengths)[:-1])
    ):
        all_paths = []
        for inner_states in itertools.product(range(3), repeat=len(layers) - 1):
            arcs = layers, [0, *inner_states], [*inner_states, end_states[chain]]
            all_paths.append((costs[arcs].sum(), labels[arcs].tolist(), arcs[2]))
        cost, _, states = min(all_paths)
        assert paths.cost[chain, 0] == cost
        assert cost == np.inf or paths.after[layers, 0].tolist() == states
