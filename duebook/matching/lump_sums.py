"""Split lump-sum receipts across the open debts that sum to them exactly.

With hundreds of debts, almost any amount equals some subset sum by coincidence, so only subsets
that a customer would plausibly pay together are considered. The same rules apply regardless of the
number of debts. They run in order, each on the lines that earlier rules left unmatched:

``quoted``
    All open documents listed in the payment reference, or all but one of them.
``equal``
    A single debt of any age.
``due_month``
    All debts due in the same month.
``run``
    A contiguous run of debts in posting order that starts with the oldest debt or ends with the
    last one before the receipt. A run that overlaps another run ending no later is ambiguous and
    is skipped.

Every receipt appears in the result: as ``no_match`` if no rule matches it, and as ``no_customer``
if it has no partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    when,
)

from duebook.functions.dates import month_number
from duebook.functions.money import coalesce_zero
from duebook.functions.text import normalize_move_number, extract_normalized_numbers
from duebook.matching.open_amounts import get_open_receipts_and_debts
from duebook.operators.frames import join_skewed, pin_as_table, union_by_name
from duebook.operators.running import (
    WindowFrame,
    nearest,
    row_number,
    running_sum,
    with_running_aggregates,
)
from duebook.sources.books import LINE_KEY, PARTNER_KEY, Books

_RECEIPT_KEY = ["ledger", "receipt_line_id"]
_MATCH_COLUMNS = [*_RECEIPT_KEY, "line_id AS debt_line_id", "open_amount AS amount"]


def split_lump_sums(books: Books) -> DataFrame:
    """Return one row per receipt and matched debt, with the ``outcome``.

    An unmatched receipt gets a single row with a null debt. For a matched receipt, the debts' open
    ``amount`` sums to ``receipt_open``. No debt appears twice.
    """
    columns = [
        "partner_id",
        "date",
        "date_maturity",
        "is_receipt",
        "open_amount",
        "ref",
        "move_name",
    ]
    all_lines = pin_as_table(
        get_open_receipts_and_debts(books).select(*LINE_KEY, *columns)
    )
    rules = {
        "quoted": _quoted,
        "equal": lambda lines: _match_bundles(lines, col("line_id")),
        "due_month": lambda lines: _match_bundles(lines, month_number("date_maturity")),
        "run": _match_contiguous_runs,
    }
    unmatched_lines = all_lines.filter("partner_id IS NOT NULL")
    matches = []
    for outcome, rule in rules.items():
        rule_matches = pin_as_table(rule(unmatched_lines).selectExpr(*_MATCH_COLUMNS))
        matches.append(rule_matches.withColumn("outcome", lit(outcome)))
        matched_ids = rule_matches.selectExpr(
            "ledger", "stack(2, receipt_line_id, debt_line_id) AS line_id"
        )
        unmatched_lines = unmatched_lines.join(
            matched_ids.distinct(), LINE_KEY, "left_anti"
        )
    default_outcome = when(col("partner_id").isNull(), "no_customer").otherwise(
        "no_match"
    )
    return (
        all_lines.filter("is_receipt")
        .withColumnsRenamed(
            {"line_id": "receipt_line_id", "open_amount": "receipt_open"}
        )
        .join(union_by_name(matches), _RECEIPT_KEY, "left")
        .withColumn("outcome", coalesce("outcome", default_outcome))
        .select(
            *_RECEIPT_KEY,
            "partner_id",
            "receipt_open",
            "debt_line_id",
            "amount",
            "outcome",
        )
    )


def _quoted(lines: DataFrame) -> DataFrame:
    """Match receipts to the documents they reference. On conflict, the first one entered wins."""
    document_key = [*PARTNER_KEY, "number"]
    debts = lines.filter("NOT is_receipt").withColumn(
        "number", normalize_move_number(col("move_name"))
    )
    receipt_refs = lines.filter("is_receipt").withColumn(
        "number", explode(extract_normalized_numbers("ref"))
    )
    document_totals = debts.groupBy(*document_key).agg(
        F.sum("open_amount").alias("amount")
    )
    excluded_number_sql = "array_max(filter(documents, named -> named.amount = quoted - open_amount).number)"
    candidates = pin_as_table(
        join_skewed(receipt_refs, document_totals, document_key)
        .groupBy(*PARTNER_KEY, col("line_id").alias("receipt_line_id"), "open_amount")
        .agg(
            F.sum("amount").alias("quoted"),
            collect_list(struct("number", "amount")).alias("documents"),
        )
        .withColumn("left_out", expr(excluded_number_sql))
        .withColumn("number", explode("documents.number"))
        .filter("quoted = open_amount OR number != left_out")
        .select(*PARTNER_KEY, "receipt_line_id", "number")
    )
    first_receipts = candidates.groupBy(*document_key).agg(
        F.min("receipt_line_id").alias("receipt_line_id")
    )
    conflicts = candidates.join(
        first_receipts, [*document_key, "receipt_line_id"], "left_anti"
    )
    return candidates.join(conflicts, _RECEIPT_KEY, "left_anti").join(
        debts, document_key
    )


def _match_bundles(lines: DataFrame, bundle_key: Column) -> DataFrame:
    """Match a customer's nth receipt of an amount to its nth group of debts with that total.

    Debts are grouped by ``bundle_key``.
    """
    group_key = when(col("is_receipt"), col("line_id")).otherwise(bundle_key)
    bundled = lines.withColumn("bundle", group_key).filter("bundle IS NOT NULL")
    totals = bundled.groupBy(*PARTNER_KEY, "is_receipt", "bundle").agg(
        F.sum("open_amount").alias("total"), F.min("date").alias("date")
    )
    amount_key = [*PARTNER_KEY, "total"]
    pairs = (
        with_running_aggregates(
            totals, [*amount_key, "is_receipt"], ["date", "bundle"], turn=row_number()
        )
        .groupBy(*amount_key, "turn")
        .agg(
            expr("max(if(is_receipt, bundle, NULL))").alias("receipt_line_id"),
            expr("max(if(is_receipt, NULL, bundle))").alias("bundle"),
        )
        .filter("receipt_line_id IS NOT NULL")
    )
    return join_skewed(
        bundled.filter("NOT is_receipt"), pairs, [*PARTNER_KEY, "bundle"]
    )


def _match_contiguous_runs(lines: DataFrame) -> DataFrame:
    """Match receipts to contiguous runs of debts, using each customer's cumulative debt.

    A run is an interval of the cumulative sum that starts and ends on a debt boundary.
    """
    cumulative_debt = running_sum(
        when(~col("is_receipt"), col("open_amount")).otherwise(0)
    )
    timeline = with_running_aggregates(
        lines.select(*LINE_KEY, "partner_id", "date", "is_receipt", "open_amount"),
        PARTNER_KEY,
        ["date", "is_receipt", "line_id"],
        upto=cumulative_debt,
    )
    timeline = pin_as_table(timeline)
    debts = timeline.filter("NOT is_receipt").select(
        *LINE_KEY, "partner_id", "open_amount", "upto"
    )
    # Both kinds of run have one end on a debt boundary by construction; check the other end.
    candidate_runs = (
        timeline.filter("is_receipt")
        .selectExpr(
            *PARTNER_KEY,
            "line_id AS receipt_line_id",
            "open_amount AS paid",
            """inline(array(struct(open_amount AS upto, open_amount AS border),
                            struct(upto AS upto, upto - open_amount AS border)))""",
        )
        .join(
            debts.selectExpr(*PARTNER_KEY, "upto AS border"),
            [*PARTNER_KEY, "border"],
            "left_semi",
        )
        .groupBy(*PARTNER_KEY, "receipt_line_id", "paid")
        .agg(F.min("upto").alias("upto"))
    )
    is_run = col("paid").isNotNull()
    run = struct("receipt_line_id", (col("upto") - col("paid")).alias("start"))
    with_nearest_runs = with_running_aggregates(
        union_by_name([debts, candidate_runs]),
        PARTNER_KEY,
        ["upto", "receipt_line_id"],
        claim=nearest(when(is_run, run), WindowFrame.AFTER),
        claimed_upto=nearest(when(is_run, col("upto")), WindowFrame.BEFORE),
    )
    run_start = col("claim.start")
    return with_nearest_runs.filter(
        ~is_run
        & (col("upto") > run_start)
        & (coalesce_zero("claimed_upto") <= run_start)
    ).withColumn("receipt_line_id", col("claim.receipt_line_id"))
