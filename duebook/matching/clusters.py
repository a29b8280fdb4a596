"""Cluster invoices and payments that have already been reconciled with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from duebook.functions.money import is_material, total
from duebook.operators.frames import pin_as_table
from duebook.operators.graphs import connected_components
from duebook.plans.lines import join_reconciled_line
from duebook.sources.books import Books


def find_reconciliation_clusters(books: Books) -> DataFrame:
    """Return one row per connected component of reconciled lines, keyed by its lowest line id."""
    edges = books.reconciliations
    for side in ("debit", "credit"):
        edges = join_reconciled_line(edges, side, books.lines, "amount_residual")
    edges = pin_as_table(
        edges.selectExpr(
            "ledger",
            "amount",
            "debit_line_id AS a",
            "credit_line_id AS b",
            "debit_amount_residual",
            "credit_amount_residual",
        )
    )
    # Count each edge on its debit side only, to avoid double counting.
    line_totals = (
        edges.selectExpr(
            "ledger",
            """stack(2, a, debit_amount_residual, 1, amount, b, credit_amount_residual, 0, NULL)
               AS (node, residual, links, amount)""",
        )
        .groupBy("ledger", "node")
        .agg(
            F.max("residual").alias("residual"),
            F.sum("links").alias("links"),
            total("amount").alias("amount"),
        )
    )
    return (
        line_totals.join(connected_components(edges, ["ledger"]), ["ledger", "node"])
        .groupBy("ledger", "component")
        .agg(
            F.min("node").alias("cluster_id"),
            count("*").alias("line_count"),
            F.sum("links").alias("link_count"),
            total("amount").alias("reconciled"),
            total("residual").alias("residual"),
            (count_if(is_material("residual")) == 0).alias("settled"),
        )
        .drop("component")
    )
