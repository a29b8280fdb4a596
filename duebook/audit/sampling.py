"""Audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col

from duebook.functions.money import TOTAL
from duebook.operators.running import WindowFrame, running_sum, with_running_aggregates
from duebook.plans.items import open_items
from duebook.plans.rules import RECEIVABLE_FILTERED
from duebook.sources.books import LINE_KEY, Books


def monetary_unit_sample(books: Books, num_points: int) -> DataFrame:
    """Return a deterministic sample of open receivables, weighting every monetary unit equally.

    Each ledger's open amounts are accumulated in id order and the total is split into
    ``num_points`` equal sampling intervals. ``hits`` is the number of interval midpoints that fall
    within a line's cumulative range.
    """
    population = open_items(books, [RECEIVABLE_FILTERED]).select(
        *LINE_KEY, "partner_id", col("balance").alias("amount")
    )
    with_totals = with_running_aggregates(
        population,
        ["ledger"],
        ["line_id"],
        end=running_sum(col("amount")),
        length=running_sum(col("amount"), WindowFrame.ALL),
    )
    running_total = col("end").cast(TOTAL)
    ledger_total = col("length").cast(TOTAL)

    def count_midpoints_up_to(offset: Column) -> Column:
        """Compute floor(offset / (ledger_total / num_points) + 1/2) using integer division."""
        return call_function(
            "div", offset * (2 * num_points) + ledger_total, ledger_total * 2
        )

    hits = count_midpoints_up_to(running_total) - count_midpoints_up_to(
        running_total - col("amount")
    )
    return with_totals.select(
        *population.columns, hits.cast("int").alias("hits")
    ).filter("hits > 0")
