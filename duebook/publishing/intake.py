"""Data quality checks to run on an extract before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, nullif, when

from duebook.functions.money import TOTAL, total
from duebook.operators.frames import broadcast_if_small, union_by_name
from duebook.plans.rules import CUSTOMER_INVOICE, SIDES, VENDOR_BILL
from duebook.sources.books import ACCOUNT_KEY, MOVE_KEY, PARTNER_KEY, Books
from duebook.sources.schemas import LEDGER_TABLES
from duebook.sources.tables import publish_table

# The column summed for each table's control total.
_CONTROL_AMOUNT_COLUMNS = {"move_lines": "debit", "reconciliations": "amount"}

# Errors that would drop or misclassify a line in an aging report, in the order they are reported.
_LINE_ERROR_CONDITIONS = {
    "no_move": "is_invoice IS NULL",
    "no_account": "has_side IS NULL",
    "no_date": "date IS NULL",
    "no_amount": "debit IS NULL OR credit IS NULL OR amount_residual IS NULL",
    "negative_amount": "debit < 0 OR credit < 0",
    "both_sides": "debit != 0 AND credit != 0",
    "no_partner": "has_side AND has_partner IS NULL",
    "no_due_date": "has_side AND is_invoice AND date_maturity IS NULL",
}


def load_books(spark: SparkSession, folder: str) -> Books:
    """Load an extract, eagerly validate all eight tables, and expose each ledger by name.

    In Python, select a ledger with ``books.ledger("north")``. In SQL, each table has a table-valued
    function that takes the ledger name: ``SELECT * FROM ledger_moves('north')``.
    """
    books = Books.from_folder(spark, folder)
    tables = {table.name: books.table(table.name) for table in LEDGER_TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(f"duebook_all_{name}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION ledger_{name}(ledger_name STRING) RETURNS TABLE "
            f"RETURN SELECT * FROM duebook_all_{name} WHERE ledger = ledger_name"
        )
    return books


def compute_control_totals(books: Books) -> DataFrame:
    """Compute counts and sums per table and ledger, for comparison with the source system."""
    return union_by_name(
        _compute_table_control_totals(books.table(table.name), table.name)
        for table in LEDGER_TABLES
    )


def _compute_table_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    occurrences = col("count")
    null_count = expr(" + ".join(f"int({column} IS NULL)" for column in df.columns))
    amount = lit(None).cast(TOTAL)
    if table_name in _CONTROL_AMOUNT_COLUMNS:
        amount = total(col(_CONTROL_AMOUNT_COLUMNS[table_name]) * occurrences)
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(lit(table_name).alias("table_name"), "ledger")
        .agg(
            F.sum(occurrences).alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(null_count * occurrences).alias("null_cells"),
            amount.alias("amount_total"),
        )
    )


def flag_invalid_lines(books: Books) -> DataFrame:
    """Return every raw line with ``reasons``: its comma-separated error codes, or null if valid."""
    is_invoice = col("move_type").isin(CUSTOMER_INVOICE, VENDOR_BILL).eqNullSafe(True)
    has_side = col("internal_type").isin(*SIDES).eqNullSafe(True)
    accounts = books.accounts.select(*ACCOUNT_KEY, has_side.alias("has_side"))
    reasons = concat_ws(
        ",",
        *(
            when(expr(condition), code)
            for code, condition in _LINE_ERROR_CONDITIONS.items()
        ),
    )
    lines = books.table("move_lines")
    return (
        lines.join(broadcast_if_small(accounts), ACCOUNT_KEY, "left")
        .join(
            books.partners.select(*PARTNER_KEY, lit(True).alias("has_partner")),
            PARTNER_KEY,
            "left",
        )
        .join(
            books.moves.select(*MOVE_KEY, is_invoice.alias("is_invoice")),
            MOVE_KEY,
            "left",
        )
        .select(*lines.columns, nullif(reasons, lit("")).alias("reasons"))
    )


def quarantine_lines(books: Books, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and quarantined lines, and return both as written.

    The outputs are the ``verdict=accepted`` and ``verdict=quarantined`` partitions of a single
    write, so lines are validated once and a rerun replaces both atomically.
    """
    verdict = when(col("reasons").isNull(), "accepted").otherwise("quarantined")
    published = publish_table(
        flag_invalid_lines(books).withColumn("verdict", verdict), path, ["verdict"]
    )
    return (
        published.filter("verdict = 'accepted'").drop("verdict", "reasons"),
        published.filter("verdict = 'quarantined'").drop("verdict"),
    )
