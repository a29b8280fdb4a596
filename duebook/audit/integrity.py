"""Internal consistency checks for the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    last_day,
    regexp_extract,
    struct,
    substring_index,
    trunc,
    when,
)

from duebook.functions.dates import utc_day
from duebook.functions.money import TOTAL, is_material, net_debit, coalesce_zero, total
from duebook.operators.frames import join_skewed
from duebook.operators.running import WindowFrame, nearest, with_running_aggregates
from duebook.plans.lines import (
    get_posted_lines,
    get_posted_moves,
    get_lines_on_sides,
    join_reconciled_line,
)
from duebook.plans.rules import CUSTOMER_INVOICE, to_outstanding_amount
from duebook.sources.books import LINE_KEY, MOVE_KEY, Books

# Matches "<series>/<number>". The series may contain any character; the number must fit a bigint.
_INVOICE_NUMBER_PATTERN = r"(?s)\A(.*)/([0-9]{1,18})\z"


def find_stale_residuals(books: Books) -> DataFrame:
    """Return lines whose stored residual is null or inconsistent with their reconciliations.

    The reports use the stored residual for invoices but the reconciliations for payments.
    """
    reconciled = (
        books.reconciliations.selectExpr(
            "ledger",
            "stack(2, debit_line_id, -amount, credit_line_id, amount) AS (line_id, change)",
        )
        .groupBy(*LINE_KEY)
        .agg(total("change").alias("change"))
    )
    return (
        get_lines_on_sides(books)
        .select(
            *LINE_KEY,
            "side",
            "partner_id",
            "amount_residual",
            net_debit().alias("booked"),
        )
        .join(reconciled, LINE_KEY, "left")
        .withColumnRenamed("amount_residual", "stored")
        .withColumn("expected", (col("booked") + coalesce_zero("change")).cast(TOTAL))
        .withColumn("difference", (col("stored") - col("expected")).cast(TOTAL))
        .filter(col("stored").isNull() | is_material("difference"))
        .drop("booked", "change")
    )


def find_invalid_reconciliations(books: Books) -> DataFrame:
    """Return reconciliations that would distort netting, with the first matching ``reason``."""
    # Struct comparison treats null fields as equal, so the whole row works as a null-safe join key.
    reconciliations = books.reconciliations.withColumn("whole_row", struct("*"))
    duplicates = (
        reconciliations.groupBy("whole_row")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    lines = books.lines.join(get_posted_moves(books), MOVE_KEY, "left").withColumn(
        "posted", col("state").isNotNull()
    )
    reconciliations = join_skewed(reconciliations, duplicates, ["whole_row"], "left")
    for leg in ("debit", "credit"):
        reconciliations = join_reconciled_line(
            reconciliations,
            leg,
            lines,
            "account_id",
            "partner_id",
            "posted",
            how="left",
        )

    def is_mismatched(column: str) -> Column:
        return ~col(f"debit_{column}").eqNullSafe(col(f"credit_{column}"))

    reason = (
        when(
            col("debit_posted").isNull() | col("credit_posted").isNull(), "missing_line"
        )
        .when(coalesce_zero("amount") <= 0, "bad_amount")
        .when(is_mismatched("account_id"), "account_mismatch")
        .when(is_mismatched("partner_id"), "partner_mismatch")
        .when(~(col("debit_posted") & col("credit_posted")), "unposted")
        .when(col("copies").isNotNull(), "repeated")
    )
    return reconciliations.select(
        "ledger",
        col("debit_line_id").alias("debit_move_id"),
        col("credit_line_id").alias("credit_move_id"),
        "amount",
        reason.alias("reason"),
    ).filter("reason IS NOT NULL")


def unbalanced_moves(books: Books) -> DataFrame:
    """Return posted moves that have no lines or whose debits and credits do not balance."""
    move_totals = books.lines.groupBy(*MOVE_KEY).agg(
        count("*").alias("line_count"),
        total("debit").alias("debit"),
        total("credit").alias("credit"),
    )
    total_columns = [
        coalesce_zero(name).alias(name) for name in ("line_count", "debit", "credit")
    ]
    return (
        get_posted_moves(books)
        .join(move_totals, MOVE_KEY, "left")
        .select(
            *MOVE_KEY,
            "move_name",
            *total_columns,
            net_debit().cast(TOTAL).alias("difference"),
        )
        .filter("difference != 0 OR line_count = 0")
    )


def find_invoice_numbering_errors(books: Books) -> DataFrame:
    """Return unused ranges (``gap``) and duplicate numbers (``repeat``) in each invoice series."""
    move_name = col("move_name")
    number_counts = (
        books.moves.filter(
            (col("move_type") == CUSTOMER_INVOICE)
            & move_name.rlike(_INVOICE_NUMBER_PATTERN)
        )
        .groupBy(
            "ledger",
            regexp_extract(move_name, _INVOICE_NUMBER_PATTERN, 1).alias("series"),
            substring_index(move_name, "/", -1).try_cast("bigint").alias("number"),
        )
        .agg(count("*").alias("uses"))
    )
    with_previous = with_running_aggregates(
        number_counts,
        ["ledger", "series"],
        ["number"],
        previous=nearest(col("number"), WindowFrame.BEFORE),
    )
    return with_previous.selectExpr(
        "ledger",
        "series",
        """stack(2, previous + 1, number - 1, 'gap', 0L, number, number, 'repeat', uses)
           AS (first_number, last_number, kind, move_count)""",
    ).filter("first_number <= last_number AND move_count != 1")


def late_postings(books: Books, grace_days: int) -> DataFrame:
    """Summarize, per month, the lines created more than ``grace_days`` after month end."""
    lag_days = datediff(utc_day("created_at"), last_day("date"))
    is_late = lag_days > grace_days
    return (
        get_posted_lines(books)
        .filter("date IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("ledger", "side", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_late).alias("late_lines"),
            total(when(is_late, to_outstanding_amount(net_debit()))).alias(
                "late_amount"
            ),
            F.max(when(is_late, lag_days)).alias("max_lag"),
        )
    )
