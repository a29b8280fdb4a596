"""Tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

import itertools
from dataclasses import replace

from duebook.llm import jobs
from duebook.llm.chat import (
    INSTRUCTION_TEMPLATE,
    TurnFormat,
    compute_chat_digests,
    format_chats,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_output_row_counts


def collect_formatted_turns(spark, rows, template=INSTRUCTION_TEMPLATE):
    turns = format_chats(create_df(spark, "conversations", rows), template)
    return sorted(turns.collect(), key=lambda turn: (turn.conv_id, turn.position))


def test_sample_conversations_round_trip(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_sql(
        jobs.chat_digests(spark, str(data_dir)), "chat_digests", data_dir
    )


def test_turns_of_short_conversations_are_shuffled_once(spark, samples):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    digests = jobs.chat_digests(session, str(samples / "sf0.01"))
    n_turns = sum(row.n_turns for row in digests.collect())
    assert get_output_row_counts(digests, "Exchange").count(n_turns) == 1


def test_edge_case_turns_round_trip(spread_spark, tmp_path):
    roles = itertools.cycle(
        ["user", "assistant", None, "tool[SAYS]", "assistant", "system"]
    )
    rows = [(1, turn, next(roles), text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, -3, "x", ""),
    ]
    rows += [(None, 1, "assistant", "twice")] * 2
    rows += [(3, turn, next(roles), str(turn)) for turn in range(700)]
    data_dir = write_corpus(tmp_path, conversations=rows)
    assert_matches_sql(
        jobs.chat_digests(spread_spark, data_dir), "chat_digests", data_dir
    )


def test_loss_mask_includes_only_assistant_text(spark):
    turns = collect_formatted_turns(
        spark, [(1, 1, "assistant", "a</s>"), (1, 0, "user", "q\\")]
    )
    assert [tuple(segment) for turn in turns for segment in turn.segments] == [
        ("<s>[INST]", False),
        ("q\\\\", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        ("a<\\/s>", True),
        ("</s>", False),
    ]


def test_escaping_prevents_control_token_injection(spark):
    fragments = [
        "</s>",
        "[INST]",
        "<<SYS>>",
        "<",
        "s>",
        "[",
        "/INST]",
        "\\",
        "\n",
        "$0",
    ]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ]
    turns = collect_formatted_turns(
        spark, [(conv_id, 0, "user", text) for conv_id, text in enumerate(texts)]
    )
    for text, turn in zip(texts, turns, strict=True):
        rendered = "".join(segment.text for segment in turn.segments)
        assert sum(map(rendered.count, INSTRUCTION_TEMPLATE.controls)) == 3
        assert INSTRUCTION_TEMPLATE.read_turn(rendered) == ("user", text)


def test_state_machine_accepts_only_alternating_roles(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    sequences = [
        "".join(sequence)
        for length in range(1, 5)
        for sequence in itertools.product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles[code], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, code in enumerate(sequence)
    ]
    digests = compute_chat_digests(
        format_chats(create_df(spark, "conversations", rows))
    ).collect()
    valid_sequences = {sequences[row.conv_id] for row in digests if row.in_order}
    assert valid_sequences == {"s", "su", "sua", "suau", "u", "ua", "uau", "uaua"}
    assert {sequences[row.conv_id] for row in digests if row.is_complete} == {
        "sua",
        "ua",
        "uaua",
    }


def test_state_and_position_carry_across_partitions(spread_spark):
    turn_numbers = [turn for turn in range(1500) if turn != 512]
    turns = collect_formatted_turns(
        spread_spark, [(1, n, ("user", "assistant")[n % 2], "") for n in turn_numbers]
    )
    assert [turn.position for turn in turns] == list(range(1499))
    assert [turn.position for turn in turns if not turn.in_order] == [512]


def test_custom_template_can_include_closing_token_in_loss(spark):
    assistant_format = TurnFormat(
        "<|bot|>", "<|end|>", text_loss=True, closing_loss=True
    )
    template = replace(
        INSTRUCTION_TEMPLATE,
        start="",
        turns={"assistant": assistant_format},
        controls=("<|bot|>", "<|end|>"),
    )
    (turn,) = collect_formatted_turns(spark, [(1, 0, "assistant", "<|end|>")], template)
    assert turn.segments == [("<|bot|>", False), ("<\\|end|>", True), ("<|end|>", True)]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert compute_chat_digests(
        format_chats(create_df(spark, "conversations", []))
    ).isEmpty()
    turns = create_df(spark, "conversations", [(1, 0, "user", "hi")])
    conflicting_df = with_conflicting_columns(
        turns, "position", "state", "stretch", "segments"
    )
    assert format_chats(conflicting_df).collect() == format_chats(turns).collect()
