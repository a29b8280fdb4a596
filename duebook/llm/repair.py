"""Repair the structure of conversations with a minimum-cost sequence of edits.

Spark SQL orders the rows and detects faults, so the edit search only receives one small integer per
row. Long conversations are split into chunks (the ``stretch`` column) processed by separate tasks.
Each chunk is reduced to one layer of costs and audit ranks, the same search runs over these layers
to determine the boundary states, and each chunk is then repaired independently.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    left,
    lit,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.repair_steps import CLOSING, UNUSABLE, USABLE, RepairRules, StepTable
from duebook.llm.texts import to_struct_array, slice_by_size
from duebook.operators.frames import broadcast_if_small, join_skewed, pin_as_table
from duebook.operators.running import (
    WindowFrame,
    nearest,
    row_number,
    with_running_aggregates,
)

CHUNK_ROWS = 4096
FAULTS = ("blank", "duplicate", "truncated")

_SORT_COLUMNS = ("turn", "role", "text")
_BATCH_ROWS = 50_000
_WHITESPACE = " \t\n\v\f\r"
_SUM_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_MAX_SUM = 2**63 - 1
_SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", *_SUM_COLUMNS), pa.int64()),
        **dict.fromkeys(("audit", "repaired_sha256"), pa.string()),
    }
)


def repair_conversations(
    turns_df: DataFrame,
    rules: RepairRules = RepairRules(),
    stretch_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute the repair ``edits`` for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation and chunk (``stretch``) of up to ``stretch_rows`` rows, with
    ``is_whole`` set for single-chunk conversations. Each ``edit`` is K (keep), R (change the role),
    D (delete) or I (insert an empty text), and has a ``cost`` and the resulting ``role`` and
    ``text``. Edits other than insertions also include the source row's ``turn``, its ``fault``, the
    preceding ``gap`` in turn numbers, and whether the transition from the previous row
    ``is_illegal``. Ties on cost are broken by the lexicographic order of the edit codes.

    Faults are checked in order: a row is *blank* if its text is empty or whitespace, a *duplicate*
    if an earlier row has the same role and text, and *truncated* if it does not end in ``.``, ``!``
    or ``?``. Blank and duplicate rows are always deleted.

    Rows are ordered by turn (nulls first), role and text; identical rows count as duplicates. A
    null role or text becomes a single space, rows with a null ``conv_id`` form one conversation,
    other columns are dropped, and empty input produces empty output. Each task holds the texts of
    one chunk at a time.
    """
    rows_df = turns_df.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS conversation",
        "bigint(turn) AS turn",
        "ifnull(role, ' ') AS role",
        "ifnull(text, ' ') AS text",
    )
    step_table = StepTable(rules)
    row_counts_df = rows_df.groupBy("conversation").agg(count("*").alias("n_rows"))
    long_convs_df = broadcast_if_small(
        pin_as_table(row_counts_df.filter(col("n_rows") > stretch_rows))
    )
    repairs_df = _compute_edits(
        _chunk_short_conversations(
            rows_df.join(long_convs_df, "conversation", "left_anti"), rules
        ),
        step_table,
    )
    if long_convs_df.isEmpty():
        return repairs_df
    chunks_df = _chunk_long_conversations(
        join_skewed(rows_df, long_convs_df, ["conversation"]), rules, stretch_rows
    )
    return repairs_df.unionByName(
        _compute_edits(_with_boundary_states(chunks_df, step_table), step_table)
    )


def get_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id``, ``turn``, ``role`` and ``text``.

    Turn numbers start at 0 and are increasing, but not contiguous across chunk boundaries.
    """
    explode_retained_sql = (
        "posexplode(filter(edits, row -> row.edit != 'D')) AS (place, row)"
    )
    return repairs_df.selectExpr("conv_id", "stretch", explode_retained_sql).selectExpr(
        "conv_id", "shiftleft(stretch, 32) + place AS turn", "row.role", "row.text"
    )


def summarize_repairs(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize ``gaps``, faults, ``illegal`` transitions, ``cost`` and ``audit`` per ``conv_id``.

    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Any ``conv_id`` in
    ``expected_df`` without rows gets zero counts and the hash of the empty string. Gap totals
    saturate at 2^63 - 1. SHA-256 cannot be merged from partial results, so all chunks of a long
    conversation are streamed through a single task.
    """

    def count_edits(predicate: str) -> Column:
        return expr(f"bigint(size(filter(edits, row -> {predicate})))")

    def sum_field(field: str) -> Column:
        saturating_add_sql = (
            f"ifnull(try_add(so_far, ifnull(row.{field}, 0)), {_MAX_SUM})"
        )
        return expr(f"aggregate(edits, 0L, (so_far, row) -> {saturating_add_sql})")

    lines_sql = "transform(filter(edits, row -> row.edit != 'D'), row -> row.role || ':' || row.text)"
    chunk_stats_df = repairs_df.select(
        *("conv_id", "stretch", "is_whole", sum_field("gap").alias("gaps")),
        *(count_edits(f"row.fault = '{fault}'").alias(fault) for fault in FAULTS),
        count_edits("row.is_illegal").alias("illegal"),
        sum_field("cost").alias("cost"),
        array_join("edits.edit", "").alias("audit"),
        array_join(expr(lines_sql), "\n").cast("binary").alias("repaired"),
    )
    single_chunk_df = chunk_stats_df.filter("is_whole").withColumn(
        "repaired_sha256", sha2("repaired", 256)
    )
    summaries_df = single_chunk_df.select(_SUMMARY_SCHEMA.names).unionByName(
        chunk_stats_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
        .mapInArrow(_merge_chunk_summaries, from_arrow_schema(_SUMMARY_SCHEMA))
    )
    if expected_df is None:
        return summaries_df
    expected_ids_df = expected_df.select(
        col("conv_id").cast("long").alias("expected_id")
    ).distinct()
    empty_defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        summaries_df.join(
            expected_ids_df, col("conv_id").eqNullSafe(col("expected_id")), "full"
        )
        .withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(dict.fromkeys(_SUM_COLUMNS, 0) | empty_defaults)
    )


def _chunk_short_conversations(rows_df: DataFrame, rules: RepairRules) -> DataFrame:
    """Classify rows and collect each conversation into one chunk, using a single shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    numbered_df = rows_df.select(
        "*",
        F.row_number().over(turn_window).cast("long").alias("place"),
        lag(struct("turn", "role")).over(turn_window).alias("previous"),
    )
    first_occurrence = F.min("place").over(
        Window.partitionBy("conversation", "role", "text")
    )
    return (
        numbered_df.withColumn("first_said", first_occurrence)
        .groupBy("conversation")
        .agg(_collect_classified_rows(rules))
        .selectExpr(
            "*",
            "0L stretch",
            "true is_whole",
            "true is_last",
            "0L entry_state",
            "0L exit_state",
        )
    )


def _chunk_long_conversations(
    rows_df: DataFrame, rules: RepairRules, stretch_rows: int
) -> DataFrame:
    """Classify and chunk conversations of any size, avoiding a window over a whole conversation."""
    previous = nearest(struct("turn", "role"), WindowFrame.BEFORE)
    numbered_df = with_running_aggregates(
        rows_df, ["conversation"], _SORT_COLUMNS, place=row_number(), previous=previous
    )
    hashed_df = numbered_df.withColumn("digest", sha2("text", 256))
    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences_df = hashed_df.groupBy(*dedup_keys).agg(
        F.min("place").alias("first_said")
    )
    return pin_as_table(
        join_skewed(hashed_df, first_occurrences_df, dedup_keys)
        .groupBy(
            "conversation", expr(f"(place - 1) DIV {stretch_rows}").alias("stretch")
        )
        .agg(
            _collect_classified_rows(rules),
            bool_or(col("place") == col("n_rows")).alias("is_last"),
        )
    ).withColumn("is_whole", lit(False))


def _collect_classified_rows(rules: RepairRules) -> Column:
    """Build an aggregate that collects ``rows`` in order, annotated with their faults and kind."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    role_initial = left("role", lit(1))
    is_blank = last_char == ""
    is_duplicate = col("place") > col("first_said")
    is_truncated = ~last_char.isin(".", "!", "?")
    fault = coalesce(*map(when, (is_blank, is_duplicate, is_truncated), FAULTS))
    initial_index = array_position(lit(rules.initials), role_initial)
    usable_kind = USABLE + 2 * initial_index + is_truncated.cast("int")
    role_pair = concat(left("previous.role", lit(1)), role_initial)
    gap_sql = f"ifnull(try_subtract(turn, previous.turn) - 1, {_MAX_SUM})"
    row = struct(
        *("place", "turn", "role", "text", fault.alias("fault")),
        expr(f"if(turn > previous.turn, {gap_sql}, 0)").alias("gap"),
        coalesce(~role_pair.isin(rules.legal_pairs), lit(False)).alias("is_illegal"),
        when(is_blank | is_duplicate, UNUSABLE).otherwise(usable_kind).alias("kind"),
    )
    return sort_array(collect_list(row)).alias("rows")


def _row_kinds() -> Column:
    return expr(f"if(is_last, array_append(rows.kind, {CLOSING}), rows.kind)")


def _with_boundary_states(chunks_df: DataFrame, step_table: StepTable) -> DataFrame:
    """Add each chunk's entry and exit state under the optimal repair of its conversation."""

    @arrow_udf("struct<costs: array<double>, ranks: array<long>>")
    def compute_layers(kinds: pa.Array) -> pa.Array:
        costs, ranks = zip(
            *(
                step_table.crossings(chunk_kinds.values.to_numpy())
                for chunk_kinds in kinds
            ),
            strict=True,
        )
        return to_struct_array(
            costs=pa.array(costs, pa.list_(pa.float64())), ranks=pa.array(ranks)
        )

    def resolve_boundary_states(layers: pa.Table) -> pa.Table:
        layers = layers.sort_by("stretch")
        costs_and_ranks = (
            layers[name].combine_chunks().flatten().to_numpy()
            for name in ("costs", "ranks")
        )
        exit_states = step_table.exits(*costs_and_ranks)
        keys = {name: layers[name] for name in ("conversation", "stretch")}
        return pa.table(
            {
                **keys,
                "entry_state": np.append(0, exit_states[:-1]),
                "exit_state": exit_states,
            }
        )

    states_df = (
        chunks_df.select(
            "conversation", "stretch", compute_layers(_row_kinds()).alias("layer")
        )
        .select("conversation", "stretch", "layer.*")
        .groupBy("conversation")
        .applyInArrow(
            resolve_boundary_states,
            "conversation struct<conv_id: long>, stretch long, entry_state long, exit_state long",
        )
    )
    return chunks_df.join(states_df, ["conversation", "stretch"])


def _compute_edits(chunks_df: DataFrame, step_table: StepTable) -> DataFrame:
    @arrow_udf("array<array<struct<edit: string, cost: long, role: string>>>")
    def choose_steps(
        kinds: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                step_table.choose(
                    kinds[batch],
                    entry_states[batch].to_numpy(),
                    exit_states[batch].to_numpy(),
                )
                for batch in slice_by_size(
                    kinds.value_lengths().to_numpy(), _BATCH_ROWS
                )
            ]
        )

    row_fields_sql = ", ".join(
        f"if(made.edit = 'I', NULL, rows[n].{name}) AS {name}"
        for name in ("turn", "fault", "gap", "is_illegal")
    )
    edits_sql = f"""flatten(transform(steps, (step, n) -> transform(step, made -> struct(
        made.edit AS edit, made.cost AS cost, coalesce(made.role, get(rows, n).role) AS role,
        if(made.edit = 'I', '', rows[n].text) AS text, {row_fields_sql}))))"""
    return chunks_df.withColumn(
        "steps", choose_steps(_row_kinds(), "entry_state", "exit_state")
    ).selectExpr("conversation.conv_id", "stretch", "is_whole", f"{edits_sql} AS edits")


def _merge_chunk_summaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive chunks with the same ``conv_id`` into one summary row."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for conv_id, conv_chunks in groupby(chunks, itemgetter("conv_id")):
        sums, audit_parts, hasher, separator = Counter(), [], hashlib.sha256(), b""
        for chunk in conv_chunks:
            sums.update({name: chunk[name] for name in _SUM_COLUMNS})
            audit_parts.append(chunk["audit"])
            if chunk["repaired"]:
                hasher.update(separator + chunk["repaired"])
                separator = b"\n"
        capped_sums = (min(sums[name], _MAX_SUM) for name in _SUM_COLUMNS)
        summary = (conv_id, *capped_sums, "".join(audit_parts), hasher.hexdigest())
        yield pa.record_batch([[value] for value in summary], schema=_SUMMARY_SCHEMA)
