"""Collection metrics: roll rates, overdue roll-forward, cohorts, survival and payment delay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    product,
    when,
)

from duebook.functions.dates import (
    closed_month_range,
    month_end,
    month_number,
    month_start,
)
from duebook.functions.money import TOLERANCE, TOTAL, coalesce_zero, share, total
from duebook.operators.frames import fill_missing_steps
from duebook.plans.balances import (
    explode_month_ends,
    invoice_durations,
    build_unpaid_spans,
)
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import (
    CUSTOMER_INVOICE,
    PAYABLE,
    RECEIVABLE,
    VENDOR_BILL,
    case_by_side,
)
from duebook.sources.books import LINE_KEY, Books

# Terminal bucket for invoices that are no longer open.
PAID_BUCKET = 6


def bucket_roll_rates(books: Books, width: int, as_of: date, months: int) -> DataFrame:
    """Compute the bucket transition rates of open invoices between consecutive month ends."""
    period = closed_month_range(as_of, months)
    line_window = Window.partitionBy(*LINE_KEY).orderBy("month")
    is_open_next_month = lead("month").over(line_window) == col("month") + 1
    to_bucket = when(is_open_next_month, lead("bucket").over(line_window)).otherwise(
        PAID_BUCKET
    )
    from_bucket_total = F.sum("transitions").over(
        Window.partitionBy("ledger", "from_bucket")
    )
    return (
        explode_month_ends(
            build_unpaid_spans(books).filter(col("balance") > TOLERANCE), period, width
        )
        .withColumn("to_bucket", to_bucket)
        .filter(col("month") < period[-1])
        .groupBy("ledger", col("bucket").alias("from_bucket"), "to_bucket")
        .agg(count("*").alias("transitions"), total("balance").alias("amount"))
        .withColumn("rate", col("transitions") / from_bucket_total)
    )


def overdue_roll_forward(books: Books, as_of: date, months: int) -> DataFrame:
    """Split each month's change in overdue balance into newly overdue and recovered amounts.

    ``opening + newly_overdue - recovered = closing``. An invoice that becomes overdue and is paid
    between two month ends is counted in neither amount.
    """
    period = closed_month_range(as_of, months + 1)
    line_window = Window.partitionBy(*LINE_KEY).orderBy("month")
    was_overdue = lag("month").over(line_window) == col("month") - 1
    monthly_totals = (
        explode_month_ends(
            build_unpaid_spans(books).filter(col("balance") > TOLERANCE),
            period,
            width=0,
        )
        .filter("days > 0")
        .withColumn("carried", when(was_overdue, col("balance")))
        .groupBy("ledger", "month")
        .agg(total("carried").alias("carried"), total("balance").alias("closing"))
    )
    recovered = (col("opening") - col("carried")).cast(TOTAL)
    return (
        fill_missing_steps(monthly_totals, ["ledger"], "month", period)
        .withColumns(
            {"carried": coalesce_zero("carried"), "closing": coalesce_zero("closing")}
        )
        .withColumn(
            "opening",
            lag("closing").over(Window.partitionBy("ledger").orderBy("month")),
        )
        .filter("opening IS NOT NULL")
        .select(
            "ledger",
            month_end(col("month")).alias("month_end"),
            "opening",
            (col("closing") - col("carried")).cast(TOTAL).alias("newly_overdue"),
            recovered.alias("recovered"),
            "closing",
            share(recovered, "opening").alias("recovery_rate"),
        )
    )


def collection_cohorts(books: Books, as_of: date, horizon: int = 12) -> DataFrame:
    """Compute the share of each monthly invoice cohort collected after 0 to ``horizon`` months.

    Exactly one span per invoice covers any given month end, so spans can be pre-aggregated by the
    range of month ends they cover before being exploded.
    """
    last_month = closed_month_range(as_of, 1)[0]
    cohort = month_number("date")
    first_offset = month_number("since") - cohort
    last_offset = (
        least(month_number("until") - 1, lit(last_month), cohort + horizon) - cohort
    )
    agg_exprs = [
        total("invoiced").alias("invoiced"),
        total("collected").alias("collected"),
    ]
    return (
        build_unpaid_spans(books)
        .withColumns(
            {"invoiced": col("debit"), "collected": col("debit") - col("balance")}
        )
        .groupBy(
            "ledger",
            cohort.alias("cohort"),
            first_offset.alias("first"),
            last_offset.alias("last"),
        )
        .agg(*agg_exprs)
        .withColumn(
            "months_after",
            expr("explode(if(first <= last, sequence(first, last), NULL))"),
        )
        .groupBy(
            "ledger", month_start(col("cohort")).alias("cohort_month"), "months_after"
        )
        .agg(*agg_exprs)
        .withColumn("collected_share", share("collected", "invoiced"))
    )


def compute_survival_curve(books: Books, as_of: date) -> DataFrame:
    """Estimate the probability that an invoice is still unpaid after ``days`` (Kaplan-Meier)."""
    ledger_window = Window.partitionBy("ledger")
    survival_rate = 1 - col("settled") / col("at_risk")
    return (
        invoice_durations(build_unpaid_spans(books), as_of)
        .groupBy("ledger", col("duration").alias("days"))
        .agg(count("*").alias("ended"), count_if("settled").alias("settled"))
        .withColumn("at_risk", F.sum("ended").over(ledger_window.orderBy(desc("days"))))
        .filter("settled > 0")
        .withColumn(
            "still_unpaid", product(survival_rate).over(ledger_window.orderBy("days"))
        )
        .select("ledger", "days", "at_risk", "settled", "still_unpaid")
    )


def payment_delay(books: Books) -> DataFrame:
    """Compute payment delay statistics, in days past due, for each customer and vendor.

    The exact median is derived from each partner's delay histogram instead of its individual
    settlements.
    """
    partner_key = ["ledger", "side", "partner_id"]
    partner_window = Window.partitionBy(*partner_key)
    delay_histogram = (
        _get_settlements(books)
        .groupBy(*partner_key, "delay")
        .agg(count("*").alias("settlements"), total("amount").alias("amount"))
        .withColumn(
            "reached", 2 * F.sum("settlements").over(partner_window.orderBy("delay"))
        )
        .withColumn("count", F.sum("settlements").over(partner_window))
    )

    def min_delay_where(condition: str) -> Column:
        return F.min(when(expr(condition), col("delay")))

    total_amount = total("amount")
    return delay_histogram.groupBy(*partner_key).agg(
        F.sum("settlements").alias("settlements"),
        total_amount.alias("amount"),
        share(F.sum(col("amount") * col("delay")), total_amount).alias("mean_delay"),
        (
            (min_delay_where("reached >= count") + min_delay_where("reached > count"))
            / 2
        ).alias("median_delay"),
        share(total(when(col("delay") > 0, col("amount"))), total_amount).alias(
            "late_share"
        ),
    )


def _get_settlements(books: Books) -> DataFrame:
    """Return positive invoice and bill reconciliations with the payment ``delay`` in days."""
    line_pairs = books.reconciliations.filter("amount > 0").selectExpr(
        "ledger",
        "amount",
        f"""stack(2, '{RECEIVABLE}', debit_line_id, credit_line_id,
                     '{PAYABLE}', credit_line_id, debit_line_id) AS (side, line_id, payment_id)""",
    )
    invoice_type = case_by_side(
        {RECEIVABLE: f"'{CUSTOMER_INVOICE}'", PAYABLE: f"'{VENDOR_BILL}'"}
    )
    invoices = (
        get_posted_lines(books)
        .filter(col("move_type").isin(CUSTOMER_INVOICE, VENDOR_BILL))
        .filter((col("move_type") == invoice_type) & col("date_maturity").isNotNull())
        .select(*LINE_KEY, "side", "partner_id", "date_maturity")
    )
    payments = books.lines.filter("date IS NOT NULL").selectExpr(
        "ledger", "line_id AS payment_id", "date"
    )
    return (
        line_pairs.join(invoices, [*LINE_KEY, "side"])
        .join(payments, ["ledger", "payment_id"])
        .withColumn("delay", datediff("date", "date_maturity"))
    )
