"""Convert line updates into a changelog of additions and retractions for streaming aggregation."""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from duebook.functions.money import TOTAL

# Lines whose IDs differ only in this many low-order bits share one state entry.
_BLOCK_BITS = 8
_AMOUNT_TYPE = TOTAL.simpleString()


def track_revisions(updates: DataFrame) -> DataFrame:
    """Emit a changelog for a stream of non-null ``ledger``, ``line_id``, ``label`` and ``amount``.

    The state store holds each line's maximum label and the sum of its amounts. When either changes,
    the old values are emitted with ``sign`` -1 and the new values with ``sign`` 1. Nothing is
    emitted for a line whose label is still empty.
    """

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        line_states = (
            {line_id: tuple(values) for line_id, *values in zip(*state.get)}
            if state.exists
            else {}
        )
        previous_states = {}
        with decimal.localcontext(prec=38):
            for batch in batches:
                for line_id, label, amount in zip(
                    batch["line_id"], batch["label"], batch["amount"]
                ):
                    current = line_states.get(line_id, ("", 0))
                    previous_states.setdefault(line_id, current)
                    line_states[line_id] = (max(current[0], label), current[1] + amount)
        state.update((list(line_states), *map(list, zip(*line_states.values()))))
        changelog_rows = [
            (key[0], *values, sign)
            for line_id, previous in previous_states.items()
            for values, sign in ((previous, -1), (line_states[line_id], 1))
            if values[0] and previous != line_states[line_id]
        ]
        if changelog_rows:
            yield pd.DataFrame(
                changelog_rows, columns=["ledger", "label", "amount", "sign"]
            )

    return (
        updates.selectExpr("*", f"shiftright(line_id, {_BLOCK_BITS}) AS block")
        .groupBy("ledger", "block")
        .applyInPandasWithState(
            update_state,
            outputStructType=f"ledger string, label string, amount {_AMOUNT_TYPE}, sign long",
            stateStructType=f"ids array<long>, labels array<string>, amounts array<{_AMOUNT_TYPE}>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
