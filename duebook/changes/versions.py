"""Slowly changing dimension (SCD Type 2) history of changed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from duebook.operators.running import WindowFrame, nearest, with_running_aggregates
from duebook.sources.books import LINE_KEY


def build_residual_history(changes: DataFrame) -> DataFrame:
    """Return one row per validity period of each line's residual and due date.

    A delete closes the current period without opening a new one. A redelivered change has the same
    state as the preceding row, so it does not open a period either.
    """
    states = changes.selectExpr(
        *LINE_KEY,
        "change_id",
        "changed_at",
        """struct(op = 'delete' AS deleted,
                  if(op = 'delete', NULL, amount_residual) AS amount_residual,
                  if(op = 'delete', NULL, date_maturity) AS date_maturity) AS state""",
    )
    transitions = (
        with_running_aggregates(
            states,
            LINE_KEY,
            ["change_id"],
            previous=nearest(col("state"), WindowFrame.BEFORE),
        )
        .filter("NOT state <=> previous")
        .drop("previous")
    )
    next_transition = nearest(struct("change_id", "changed_at"), WindowFrame.AFTER)
    return (
        with_running_aggregates(
            transitions, LINE_KEY, ["change_id"], following=next_transition
        )
        .filter("NOT state.deleted")
        .selectExpr(
            *LINE_KEY,
            "change_id AS from_change_id",
            "following.change_id AS to_change_id",
            "changed_at AS valid_from",
            "following.changed_at AS valid_to",
            "state.amount_residual",
            "state.date_maturity",
        )
    )
