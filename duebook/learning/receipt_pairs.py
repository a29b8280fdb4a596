"""Features and blocking keys for (receipt, invoice) pairs.

Features use the books as of the day before the receipt. Reconciliations on or after the receipt
date are used only as labels. Each invoice is therefore represented as *spans*, or date ranges with a
constant balance, and a receipt is paired with the span that contains its date.

Both sides are indexed by *blocking key*, whose type is stored in the ``clue`` column. A pair with
any of the ``STRONG_FEATURES`` shares a ``SERIAL``, ``BILLED`` or ``REST`` key, and every pair shares
either an ``OPEN`` or a ``SETTLED`` key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    floor,
    inline,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.functions.money import TOLERANCE
from duebook.functions.text import normalize_move_number, extract_normalized_numbers
from duebook.plans.balances import (
    build_balance_spans,
    get_collections,
    get_invoice_lines,
)
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import RECEIVABLE
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books

RECEIPT_KEY = ["ledger", "receipt_line_id"]
PAIR_KEY = [*RECEIPT_KEY, "line_id"]
BLOCKING_KEY = [*PARTNER_KEY, "clue", "value"]
BLOCKING_KEY_TYPES = range(5)
SERIAL, BILLED, REST, OPEN, SETTLED = BLOCKING_KEY_TYPES

RECEIPT_IN_SPAN_SQL = "since <= received_on AND (until IS NULL OR received_on < until)"

# Instalments are usually multiples of 5% of the invoice amount, rounded to cents.
SHARE_STEPS = 20
ROUNDING_TOLERANCE = 0.015
_SHARE_SQL = f"rint({SHARE_STEPS} * credit / debit)"
# Sentinel feature values for invoices with no due date and for settled invoices, respectively.
MISSING_DUE_MONTH = -99
MISSING_REMAINDER = -10

STRONG_FEATURES = {
    "by_number": "array_contains(numbers, number) <=> true",
    "by_serial": "array_contains(serials, serial) <=> true",
    "by_billed": "balance IS NOT NULL AND credit = debit",
    "by_rest": "credit <=> balance AND balance != debit",
    "by_instalment": f"""balance IS NOT NULL AND {_SHARE_SQL} BETWEEN 1 AND {SHARE_STEPS - 1}
        AND abs(credit - {_SHARE_SQL} * debit / {SHARE_STEPS}) < {ROUNDING_TOLERANCE}""",
}
FEATURES = {
    **STRONG_FEATURES,
    "is_open": "balance IS NOT NULL",
    "months_overdue": f"""coalesce(12 * (year(received_on) - year(date_maturity))
        + month(received_on) - month(date_maturity), {MISSING_DUE_MONTH})""",
    "share_of_billed": "ln(credit / debit)",
    "share_of_rest": f"coalesce(ln(credit / balance), {MISSING_REMAINDER})",
    "age": "datediff(received_on, date)",
    "days_overdue": "coalesce(datediff(received_on, date_maturity), 0)",
    "quotes": "quotes",
}
LOG_FEATURES = ("share_of_billed", "share_of_rest")
# For each blocking key type, the features that guarantee a pair also shares a higher-priority key.
HIGHER_PRIORITY_FEATURES = {
    SERIAL: (),
    BILLED: ("by_number", "by_serial"),
    REST: ("by_number", "by_serial", "by_billed", "by_instalment"),
    OPEN: tuple(STRONG_FEATURES),
    SETTLED: tuple(STRONG_FEATURES),
}


def get_receipts(books: Books) -> DataFrame:
    """Return receipts with hashes of the invoice ``numbers`` and ``serials`` they reference."""
    referenced_numbers = coalesce(extract_normalized_numbers("ref"), array())
    return (
        get_posted_lines(books, RECEIVABLE, move_type="entry")
        .filter("credit > 0 AND date IS NOT NULL AND partner_id IS NOT NULL")
        .withColumn("quoted", referenced_numbers)
        .select(
            *PARTNER_KEY,
            col("line_id").alias("receipt_line_id"),
            col("date").alias("received_on"),
            col("credit").cast("double"),
            size("quoted").alias("quotes"),
            transform("quoted", lambda number: xxhash64(number)).alias("numbers"),
            transform("quoted", _serial_hash).alias("serials"),
        )
    )


def build_invoice_spans(books: Books) -> DataFrame:
    """Build the balance spans of each invoice line. ``balance`` is null while it is settled."""
    number = normalize_move_number(col("move_name"))
    invoices = (
        get_invoice_lines(books)
        .filter("date IS NOT NULL AND partner_id IS NOT NULL")
        .withColumn("number", when(number.isNotNull(), xxhash64(number)))
        .withColumn("serial", when(number.isNotNull(), _serial_hash(number)))
        .select(
            *LINE_KEY,
            "partner_id",
            "date",
            "date_maturity",
            "debit",
            "number",
            "serial",
        )
    )
    # Lag payments by one day so a receipt's features exclude same-day payments.
    lagged_payments = get_collections(books).withColumn("day", col("day") + 1)
    open_balance = when(col("balance") > TOLERANCE, col("balance"))
    return build_balance_spans(invoices, "debit", lagged_payments).withColumns(
        {"balance": open_balance.cast("double"), "debit": col("debit").cast("double")}
    )


def get_reconciled_pairs(
    books: Books, receipts: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the reconciled (receipt, span) pairs with the columns of both sides."""
    reconciliations = books.reconciliations.selectExpr(
        "ledger", "credit_line_id AS receipt_line_id", "debit_line_id AS line_id"
    )
    pairs_df = (
        reconciliations.distinct()
        .join(receipts, RECEIPT_KEY)
        .join(spans, [*LINE_KEY, "partner_id"])
    )
    return pairs_df.filter(RECEIPT_IN_SPAN_SQL)


def index_spans_by_blocking_key(
    spans: DataFrame, key_types: Sequence[int] = BLOCKING_KEY_TYPES
) -> DataFrame:
    """Explode each span into one row for each of the ``key_types`` that applies to it."""
    is_open = col("balance").isNotNull()
    key_values = {
        SERIAL: col("serial"),
        BILLED: when(is_open, floor("debit")),
        REST: when(col("balance") != col("debit"), xxhash64("balance")),
        OPEN: when(is_open, 0),
        SETTLED: when(~is_open, 0),
    }
    blocking_keys = array(
        *(
            _blocking_key_struct(key_type, key_values[key_type])
            for key_type in key_types
        )
    )
    return spans.select("*", inline(blocking_keys)).filter("value IS NOT NULL")


def index_receipts_by_blocking_key(
    receipts: DataFrame, key_types: Sequence[int] = BLOCKING_KEY_TYPES
) -> DataFrame:
    """Explode each receipt into one row per blocking key of the given ``key_types``.

    ``BILLED`` keys cover every floored invoice amount that the receipt could pay in full or as an
    instalment. A ``SERIAL`` row keeps only the numbers ending in that serial, so a reference with
    thousands of numbers is not copied thousands of times.
    """
    low, high = (
        f"floor((credit {sign} {ROUNDING_TOLERANCE}) * {SHARE_STEPS} / n)"
        for sign in "-+"
    )
    billed_amounts = expr(
        f"flatten(transform(sequence(1, {SHARE_STEPS}), n -> sequence({low}, {high})))"
    )
    keys_by_type = {
        SERIAL: transform(
            array_distinct("serials"),
            lambda serial: _blocking_key_struct(SERIAL, serial),
        ),
        BILLED: transform(
            array_distinct(billed_amounts),
            lambda amount: _blocking_key_struct(BILLED, amount),
        ),
        REST: array(_blocking_key_struct(REST, xxhash64("credit"))),
        OPEN: array(_blocking_key_struct(OPEN, lit(0))),
        SETTLED: array(_blocking_key_struct(SETTLED, lit(0))),
    }
    reference_filters = {
        "numbers": f"if(clue = {SERIAL}, filter(numbers, (_, n) -> serials[n] = value), numbers)",
        "serials": f"if(clue = {SERIAL}, array(value), serials)",
    }
    indexed_df = receipts.select(
        "*", inline(concat(*(keys_by_type[key_type] for key_type in key_types)))
    )
    return indexed_df.withColumns(
        {name: expr(sql) for name, sql in reference_filters.items()}
    )


def _blocking_key_struct(key_type: int, value: Column) -> Column:
    return struct(lit(key_type).alias("clue"), value.cast("long").alias("value"))


def _serial_hash(number: Column) -> Column:
    """Hash a number's trailing digits without leading zeros, since some payers quote only those."""
    digits = nullif(regexp_extract(number, "(?<![0-9])0*([0-9]++)$", 1), lit(""))
    return xxhash64(coalesce(digits, number))
