"""Pack document chunks into as few training sequences as possible.

Only the length histogram is collected to the driver. The packing plan built from it numbers the
slots for each length. Chunks are ranked within their length and assigned to the matching slot.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duebook.llm.columns import unique_column_name, expand_struct
from duebook.llm.packing_plan import PackingLayout, plan_packing
from duebook.llm.texts import to_struct_array
from duebook.operators.frames import pin_as_table
from duebook.operators.running import row_number, with_running_aggregates


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Chunks of equal length are
    assigned to slots in row-hash order, which mixes sources; duplicate rows each get their own
    slot. Empty input gives no sequences. A null or out-of-range length raises ``ValueError``.
    Existing columns with the same names as the added ones are replaced.
    """
    hashable_cols = (
        f"`{name}`" for name, dtype in chunks.dtypes if "map<" not in dtype
    )
    keyed = pin_as_table(
        chunks.select(
            col("length").cast("long").alias("length"),
            xxhash64(*hashable_cols).alias("lot"),
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("piece"),
        )
    )
    layouts = plan_packing(_compute_length_histogram(keyed, capacity))
    # Rank without the payload, which may hold all token ids, so that it is shuffled only once.
    ranked = with_running_aggregates(
        keyed.drop("piece"), ["length"], ["lot", "serial"], rank=row_number()
    )
    slot = _place(layouts, capacity, col("length"), col("rank"))
    slot_col = unique_column_name(chunks, "_place")
    assigned = keyed.join(
        ranked.select("serial", slot.alias(slot_col)), "serial"
    ).select("piece.*", slot_col)
    return expand_struct(assigned, col(slot_col)).drop(slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _compute_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = df.groupBy(length.alias("length")).count().toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _place(
    layouts: Sequence[PackingLayout], capacity: int, length: Column, rank: Column
) -> Column:
    """Return a chunk's sequence id and offset, given its 1-based ``rank`` within its length."""
    runs, first_sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for size, n in layout.runs:
            runs.append((size, first_sequence_id, offset, layout.repeats, n))
            offset += size * n
        first_sequence_id += layout.repeats
    sizes, sequence_ids, offsets, repeats, chunk_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = np.cumulative_sum(repeats * chunk_counts, include_initial=True)
    length_starts = run_starts[np.searchsorted(sizes, np.arange(capacity + 1))]

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slot_idx = length_starts[lengths.to_numpy()] + ranks.to_numpy() - 1
        run = np.searchsorted(run_starts, slot_idx, side="right") - 1
        # Assign round-robin so that duplicates, which have adjacent ranks, go to different sequences.
        position, repeat = np.divmod(slot_idx - run_starts[run], repeats[run])
        return to_struct_array(
            sequence_id=sequence_ids[run] + repeat,
            offset=offsets[run] + position * sizes[run],
        )

    return assign_slots(length, rank)
