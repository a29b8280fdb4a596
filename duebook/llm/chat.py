"""Format conversations for training, with turn markers, escaped text and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnull,
    lag,
    least,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

_TURNS_PER_CHUNK = 256
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "is_complete": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine whose state is the previous turn's role, or ``None`` at the start."""

    transitions: Mapping[str | None, tuple[str, ...]]
    accepting: tuple[str, ...]

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` is a valid transition from ``state``."""
        allowed = lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return allowed


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a role's text, and whether the loss covers the text and closing marker."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how conversations are formatted. ``start`` is prepended to the first turn.

    Roles missing from ``turns`` use the ``other`` format, with the role name and ``name_end``
    before the text. ``controls`` are the control tokens, each at least two characters long, that
    may appear only in markers.
    """

    start: str
    turns: Mapping[str, TurnFormat]
    other: TurnFormat
    name_end: str
    controls: tuple[str, ...]
    machine: RoleStateMachine

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and after each control token's first character."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def read_turn(self, formatted_turn: str) -> tuple[str, str]:
        """Parse a formatted turn into its role and original text."""
        turn = formatted_turn.removeprefix(self.start)
        for role, turn_format in (*self.turns.items(), (None, self.other)):
            if turn.startswith(turn_format.opening) and turn.endswith(
                turn_format.closing
            ):
                body = turn[
                    len(turn_format.opening) : len(turn) - len(turn_format.closing)
                ]
                if role is not None:
                    return role, unescape(body)
                name, _, text = body.partition(self.name_end)
                return unescape(name), unescape(text)
        raise ValueError("the text is no turn of this template")


def unescape(text: str) -> str:
    """Undo :meth:`ChatTemplate.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCTION_TEMPLATE = ChatTemplate(
    start="<s>",
    turns={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", text_loss=True),
    },
    other=TurnFormat("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[ROLE]", "[SAYS]", "[/ROLE]"),
    ),
    machine=RoleStateMachine(
        transitions={
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        },
        accepting=("assistant",),
    ),
)


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are dropped.

    Each output row has ``conv_id``, a zero-based ``position``, ``role``, ``segments`` (structs of
    ``text`` and ``loss``), ``in_order`` (the state machine allows the turn) and ``may_end`` (the
    conversation can end after it). Out-of-order turns are flagged but still formatted. The result
    is partitioned by ``stretch``, a chunk of consecutive turns. If ``is_short`` is true, the chunk
    holds the whole conversation.

    Rows are ordered by turn (nulls last), then by role and text; duplicates are kept. A null text
    or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    role = col("role")
    text = template.escape(col("text"))
    start_marker = when(col("position") == 0, template.start).otherwise("")

    def build_segments(turn_format: TurnFormat, *name_parts: Column) -> Column:
        parts = (
            (concat(start_marker, lit(turn_format.opening), *name_parts), False),
            (text, turn_format.text_loss),
            (lit(turn_format.closing), turn_format.closing_loss),
        )
        return array(
            *(
                struct(part.alias("text"), lit(loss).alias("loss"))
                for part, loss in parts
            )
        )

    segments = build_segments(
        template.other, template.escape(role), lit(template.name_end)
    )
    for known_role, turn_format in template.turns.items():
        segments = when(role == known_role, build_segments(turn_format)).otherwise(
            segments
        )
    return _add_position_and_state(turns_df).select(
        "conv_id",
        "position",
        "role",
        segments.alias("segments"),
        template.machine.allows(col("state"), role).alias("in_order"),
        role.isin(*template.machine.accepting).alias("may_end"),
        "stretch",
        "is_short",
    )


def _add_position_and_state(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and the ``state`` before it.

    Long conversations are split across tasks in chunks of turn numbers. One summary row per chunk,
    computed without reading the text column, carries the turn count and state into the next chunk.
    """
    chunk_index_sql = f"ifnull(floor(turn / {_TURNS_PER_CHUNK}), {2**63 - 1})"
    chunked_df = turns_df.selectExpr(
        f"struct(conv_id, {chunk_index_sql} AS number) AS stretch",
        "turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    conv_window = Window.partitionBy("conv_id")
    chunk_window = conv_window.orderBy("number")
    chunk_summary_df = (
        chunked_df.groupBy("stretch")
        .agg(
            count("*").alias("n"),
            F.max(struct("turn", "role"))["role"].alias("last_role"),
        )
        .select("*", "stretch.*")
        .select(
            "stretch",
            (F.sum("n").over(chunk_window) - col("n")).alias("n_before"),
            lag("last_role").over(chunk_window).alias("first_state"),
            (F.sum("n").over(conv_window) > least("n", lit(_TURNS_PER_CHUNK))).alias(
                "long"
            ),
        )
        .filter("long")
    )
    turn_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    return chunked_df.join(chunk_summary_df, "stretch", "left").select(
        "stretch.conv_id",
        (zeroifnull("n_before") + row_number().over(turn_window) - 1).alias("position"),
        coalesce(lag("role").over(turn_window), "first_state").alias("state"),
        "role",
        "text",
        "stretch",
        isnull("long").alias("is_short"),
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse and checksum :func:`format_chats` output to verify nothing was lost or mislabelled.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the
    loss; ``formatted_chars``; ``in_order`` (true for all turns); and ``is_complete`` (in order and
    ending in an accepting state). SHA-256 does not support partial aggregation, so turns are
    streamed through it in constant memory.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        digests = (
            {"conv_id": conv_id, **_digest(conv_turns, template)}
            for conv_id, conv_turns in groupby(turns, itemgetter("conv_id"))
        )
        for rows in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)

    # Short conversations reuse the existing partitioning; only long ones are shuffled again.
    columns = ("conv_id", "position", "segments", "in_order", "may_end")
    sorted_turns = sort_array(collect_list(struct(*columns))).alias("turns")
    short_df = (
        formatted_df.filter("is_short")
        .groupBy("stretch")
        .agg(sorted_turns)
        .select(inline("turns"))
    )
    long_df = (
        formatted_df.filter("NOT is_short").select(*columns).repartition("conv_id")
    )
    ordered_df = short_df.union(long_df.sortWithinPartitions("conv_id", "position"))
    return ordered_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _digest(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    in_order, may_end = True, False
    for turn in turns:
        formatted_turn = "".join(segment["text"] for segment in turn["segments"])
        loss_text = "".join(
            unescape(segment["text"]) for segment in turn["segments"] if segment["loss"]
        )
        role, text = template.read_turn(formatted_turn)
        turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(loss_text.encode())
        n_turns += 1
        loss_chars += len(loss_text)
        formatted_chars += len(formatted_turn)
        in_order = in_order and turn["in_order"]
        may_end = turn["may_end"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "in_order": in_order,
        "is_complete": in_order and may_end,
    }
