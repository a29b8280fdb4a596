"""Match receipts to debts by the invoice numbers in the payment reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from duebook.functions.text import normalize_move_number, extract_normalized_numbers
from duebook.matching.open_amounts import get_open_receipts_and_debts
from duebook.sources.books import Books


def match_by_move_number(books: Books) -> DataFrame:
    """Join each receipt to every open debt whose move number it references, across partners."""
    lines = get_open_receipts_and_debts(books)
    receipt_refs = lines.filter("is_receipt").select(
        "ledger",
        explode(extract_normalized_numbers("ref")).alias("number"),
        col("line_id").alias("receipt_line_id"),
        col("partner_id").alias("payer_id"),
        col("open_amount").alias("receipt_open"),
    )
    debts = lines.filter("NOT is_receipt").withColumn(
        "number", normalize_move_number(col("move_name"))
    )
    return receipt_refs.join(debts, ["ledger", "number"]).selectExpr(
        "ledger",
        "receipt_line_id",
        "line_id AS debt_line_id",
        "move_name",
        "receipt_open",
        "open_amount AS debt_open",
        "coalesce(payer_id = partner_id, false) AS same_partner",
    )
