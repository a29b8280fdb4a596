"""Credit exposure by partner."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lead,
    least,
    lit,
    when,
)

from duebook.functions.buckets import age_in_days
from duebook.functions.money import TOTAL, net_debit, share, total
from duebook.functions.text import display_name
from duebook.operators.running import (
    WindowFrame,
    row_number,
    running_sum,
    with_running_aggregates,
)
from duebook.plans.items import build_aging_items, join_reported_partners
from duebook.plans.lines import get_posted_lines
from duebook.plans.rules import BASIC_RULES, PAYABLE, RECEIVABLE, RECEIVABLE_BASIC
from duebook.sources.books import PARTNER_KEY, Books


def compute_net_positions(books: Books) -> DataFrame:
    """Compute each company's receivable, payable, net and offsettable balances."""

    def balance_for(side: str) -> Column:
        return when(col("side") == side, col("balance"))

    role = (
        when(F.count(balance_for(PAYABLE)) == 0, "customer")
        .when(F.count(balance_for(RECEIVABLE)) == 0, "vendor")
        .otherwise("both")
    )
    totals = (
        build_aging_items(books, BASIC_RULES)
        .groupBy(*PARTNER_KEY)
        .agg(
            role.alias("role"),
            *(total(balance_for(side)).alias(side) for side in (RECEIVABLE, PAYABLE)),
        )
    )
    return join_reported_partners(totals, books).select(
        *PARTNER_KEY,
        display_name("name").alias("partner_name"),
        "role",
        RECEIVABLE,
        PAYABLE,
        (col(RECEIVABLE) - col(PAYABLE)).cast(TOTAL).alias("net"),
        greatest(least(RECEIVABLE, PAYABLE), lit(0)).alias("offsettable"),
    )


def get_top_overdue_partners(books: Books, as_of: date, count: int) -> DataFrame:
    """Return the top ``count`` companies by overdue amount, per ledger and side.

    Spark applies the rank limit within each partition before shuffling a ledger's rows.
    """
    days_overdue = age_in_days("date", as_of)
    totals = (
        build_aging_items(books, BASIC_RULES)
        .groupBy(*PARTNER_KEY, "side")
        .agg(
            total(when(days_overdue > 0, col("balance"))).alias("overdue"),
            total("balance").alias("balance"),
            F.max(when(col("balance") > 0, days_overdue)).alias("oldest_days"),
        )
        .filter("overdue > 0")
    )
    window = Window.partitionBy("ledger", "side").orderBy(desc("overdue"), "partner_id")
    partner_columns = ["partner_id", display_name("name").alias("partner_name")]
    return (
        join_reported_partners(totals, books)
        .withColumn("position", F.row_number().over(window))
        .filter(col("position") <= count)
        .select(
            "ledger",
            "side",
            "position",
            *partner_columns,
            "overdue",
            "balance",
            "oldest_days",
        )
    )


def concentration(books: Books, tier_percents: Sequence[int] = (80, 95)) -> DataFrame:
    """Rank all debtors by balance and add their cumulative share and an A, B or C ``tier``.

    A debtor is in tier A or B if the share held by higher-ranked debtors is below that tier's
    percentage.
    """
    balances = (
        build_aging_items(books, [RECEIVABLE_BASIC])
        .groupBy(*PARTNER_KEY)
        .agg(total("balance").alias("balance"))
        .filter("balance > 0")
    )
    ranked = with_running_aggregates(
        join_reported_partners(balances, books).drop("name"),
        ["ledger"],
        [desc("balance"), "partner_id"],
        position=row_number(),
        so_far=running_sum(col("balance")),
        whole=running_sum(col("balance"), WindowFrame.ALL),
    )
    running_total = col("so_far").cast(TOTAL)
    ledger_total = col("whole").cast(TOTAL)
    in_tier_a, in_tier_b = (
        (running_total - col("balance")) * 100 < ledger_total * limit
        for limit in tier_percents
    )
    return ranked.select(
        *PARTNER_KEY,
        "position",
        "balance",
        running_total.alias("cumulative_balance"),
        share(running_total, ledger_total).alias("cumulative_share"),
        when(in_tier_a, "A").when(in_tier_b, "B").otherwise("C").alias("tier"),
    )


def find_credit_limit_breaches(books: Books, as_of: date) -> DataFrame:
    """Find each continuous period up to ``as_of`` in which a customer exceeded its credit limit.

    Postings are aggregated by day first, so a partner's window has at most one row per day.
    """
    limits = books.partners.filter("credit_limit > 0").select(
        *PARTNER_KEY, "credit_limit"
    )
    window = Window.partitionBy(*PARTNER_KEY).orderBy("date")
    is_over_limit = col("balance") > col("credit_limit")
    return (
        get_posted_lines(books, RECEIVABLE)
        .filter(col("date") <= as_of)
        .groupBy(*PARTNER_KEY, "date")
        .agg(total(net_debit()).alias("movement"))
        .join(limits, PARTNER_KEY)
        .withColumn("balance", F.sum("movement").over(window).cast(TOTAL))
        .withColumn("held_to", coalesce(lead("date").over(window) - 1, lit(as_of)))
        # Gaps and islands: the rows of one breach share the same running count of within-limit days.
        .withColumn("run", count_if(~is_over_limit).over(window))
        .filter(is_over_limit)
        .groupBy(*PARTNER_KEY, "credit_limit", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("held_to").alias("end_date"),
            F.max("balance").alias("peak_balance"),
        )
        .withColumn("ongoing", col("end_date") == as_of)
        .select(
            *PARTNER_KEY,
            "start_date",
            "end_date",
            "credit_limit",
            "peak_balance",
            "ongoing",
        )
    )
