"""Weekly forecast of customer cash receipts.

Weeks are relative to the forecast date: week 0 ends on that date and week 1 starts the next day.
Data dated after the forecast date is excluded, so forecasts can be backtested against actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    lit,
    product,
    sequence,
    when,
)

from duebook.functions.money import TOTAL, coalesce_zero, share, total
from duebook.operators.frames import pin, union_by_name, fill_missing_steps
from duebook.plans.balances import build_unpaid_spans
from duebook.plans.lines import join_reconciled_line, with_side
from duebook.plans.rules import RECEIVABLE
from duebook.sources.books import MOVE_KEY, Books

# Settlement rates are estimated per age bin. Bins are one week wide near the due date and widen
# proportionally beyond roughly this many weeks, where history is sparse.
_AGE_BIN_SCALE = 16
_COHORT_KEY = ["ledger", "is_put_off"]


def forecast_weekly_receipts(
    books: Books,
    as_of: date,
    weeks: int,
    half_life: float = 13,
    max_term_weeks: int = 26,
) -> DataFrame:
    """Forecast cash receipts per ledger for each of the ``weeks`` weeks after ``as_of``.

    ``from_open_invoices`` applies the ledger's historical weekly settlement rates, by weeks past
    due, to the amounts unpaid at ``as_of``. ``from_new_invoices`` estimates receipts from invoices
    not yet issued, using an exponentially weighted average over all history with a half-life of
    ``half_life`` weeks. Both exclude the share that is typically settled by credit note instead of
    in cash.

    A due date more than ``max_term_weeks`` weeks after the invoice date is treated as deferred or
    mistyped. Such invoices are still included, but age from their issue date and use separate rates.
    """
    movements = pin(_aggregate_weekly_movements(books, as_of, max_term_weeks))
    forecast = (
        union_by_name(
            [
                _forecast_from_open_invoices(movements, weeks),
                _forecast_from_new_invoices(movements, weeks, half_life),
            ]
        )
        .groupBy("ledger", "week")
        .agg(F.sum("open").alias("open"), F.sum("new").alias("new"))
    )

    def cash_portion(amount_col: str) -> Column:
        cash = greatest(amount_col, lit(0.0)) * coalesce("cash_share", lit(1.0))
        return F.round(cash, 2).cast(TOTAL)

    return (
        fill_missing_steps(forecast, ["ledger"], "week", range(1, weeks + 1))
        .join(_compute_cash_shares(books, as_of), "ledger", "left")
        .select(
            "ledger",
            "week",
            (lit(as_of) + (col("week") * 7 - 6)).alias("week_start"),
            cash_portion("open").alias("from_open_invoices"),
            cash_portion("new").alias("from_new_invoices"),
            (cash_portion("open") + cash_portion("new"))
            .cast(TOTAL)
            .alias("expected_receipts"),
        )
    )


def _aggregate_weekly_movements(
    books: Books, as_of: date, max_term_weeks: int
) -> DataFrame:
    """Sum ``billed`` and ``settled`` amounts by cohort, issue week, due week and ``week``."""

    def week_offset(date_col: Column | str) -> Column:
        return ceil(datediff(date_col, lit(as_of)) / 7).cast("int")

    issue_week = week_offset("date")
    stated_due_week = greatest(week_offset("date_maturity"), issue_week)
    is_deferred = stated_due_week - issue_week > max_term_weeks
    due_week = when(is_deferred, issue_week).otherwise(stated_due_week)
    # Add the cumulative paid amount at span start and subtract it at span end; the net is the payment.
    return (
        build_unpaid_spans(books)
        .withColumn("paid", expr("debit - least(greatest(balance, 0), debit)"))
        .selectExpr(
            "ledger",
            "date",
            "date_maturity",
            """stack(2, since, if(since = date, debit, NULL), paid, until, NULL, -paid)
               AS (day, billed, settled)""",
        )
        .filter(col("day") <= as_of)
        .withColumn("is_put_off", is_deferred)
        .groupBy(
            *_COHORT_KEY,
            issue_week.alias("issued"),
            due_week.alias("due"),
            week_offset("day").alias("week"),
        )
        .agg(
            *(total(name).cast("double").alias(name) for name in ("billed", "settled"))
        )
    )


def _forecast_from_open_invoices(movements: DataFrame, weeks: int) -> DataFrame:
    prior_weeks_window = (
        Window.partitionBy(*_COHORT_KEY, "due")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_share = coalesce(product(1 - col("rate")).over(prior_weeks_window), lit(1.0))
    return (
        movements.groupBy(*_COHORT_KEY, "due")
        .agg(expr("sum(billed - settled)").alias("unpaid"))
        .withColumn("week", explode(sequence(lit(1), lit(weeks))))
        .withColumn("age", _age_bin(col("week")))
        .join(_compute_settlement_rates(movements), [*_COHORT_KEY, "age"], "left")
        .withColumn("rate", coalesce_zero("rate"))
        .select(
            "ledger", "week", (col("unpaid") * open_share * col("rate")).alias("open")
        )
    )


def _compute_settlement_rates(movements: DataFrame) -> DataFrame:
    """Compute the share of the open balance settled within a week, by cohort and ``age`` bin."""
    week_window = Window.partitionBy(*_COHORT_KEY, "due").orderBy("week")
    weekly_balances = (
        movements.groupBy(*_COHORT_KEY, "due", "week")
        .agg(F.sum("billed").alias("billed"), F.sum("settled").alias("settled"))
        .withColumn("left", expr("sum(billed - settled)").over(week_window))
        .withColumn("quiet_until", lead("week", default=1).over(week_window) - 1)
        .withColumn("each_week", explode(sequence("week", "quiet_until")))
        .withColumn("settled", expr("if(each_week = week, settled, 0)"))
    )
    rate = expr("least(greatest(try_divide(sum(settled), sum(left + settled)), 0), 1)")
    return weekly_balances.groupBy(
        *_COHORT_KEY, _age_bin(col("each_week")).alias("age")
    ).agg(rate.alias("rate"))


def _forecast_from_new_invoices(
    movements: DataFrame, weeks: int, half_life: float
) -> DataFrame:
    """Forecast week ``k`` as the weighted mean of amounts settled under ``k`` weeks after issue."""
    decay = 0.5 ** (1 / half_life)
    lag = col("week") - col("issued")
    # Normalize by the total weight of the weeks in which a settlement with this lag was observable.
    observable_weeks = 1 - F.min("issued").over(Window.partitionBy("ledger")) - lag
    weight = (
        F.pow(decay, -col("week")) * (1 - decay) / (1 - F.pow(decay, observable_weeks))
    )
    return (
        movements.withColumn("new", col("settled") * weight)
        .filter(lag < weeks)
        .select("ledger", explode(sequence(lag + 1, lit(weeks))).alias("week"), "new")
    )


def _compute_cash_shares(books: Books, as_of: date) -> DataFrame:
    """Compute each ledger's share of customer settlements made in cash, not by credit note."""
    lines = books.lines.filter(col("date") <= as_of).join(books.moves, MOVE_KEY)
    receivable_lines = with_side(lines, books, [RECEIVABLE])
    settlements = join_reconciled_line(
        books.reconciliations.filter("amount > 0"),
        "credit",
        receivable_lines,
        "move_type",
    )
    cash_amount = when(~col("credit_move_type").eqNullSafe("out_refund"), col("amount"))
    return settlements.groupBy("ledger").agg(
        share(total(cash_amount), total("amount")).alias("cash_share")
    )


def _age_bin(week: Column) -> Column:
    return F.round(_AGE_BIN_SCALE * asinh((week - col("due")) / _AGE_BIN_SCALE)).cast(
        "int"
    )
