"""Streaming aggregations of ledger postings and edits over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, explode, lit, max_by, sequence

from duebook.functions.dates import utc_day, utc_hour_start
from duebook.functions.money import total
from duebook.plans.balances import get_invoice_lines
from duebook.plans.lines import get_posted_lines
from duebook.sources.books import PARTNER_KEY, Books
from duebook.streaming.runner import (
    StreamingResult,
    stage_batch_facts,
    stage_stream_rows,
    upsert_streaming_aggregate,
)


def daily_postings(
    books: Books, folder: str, every: str | None = None
) -> StreamingResult:
    """Aggregate the streamed lines by ledger, side and UTC entry day."""
    group_keys = ["ledger", "side", "entry_day"]

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("line_count").alias("line_count"),
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            F.sum("backdated_lines").alias("backdated_lines"),
        )

    def build_facts(batch_books: Books) -> DataFrame:
        return aggregate_by_day(
            get_posted_lines(batch_books)
            .filter("created_at IS NOT NULL")
            .withColumn("entry_day", utc_day("created_at"))
            .selectExpr(
                "*", "1 AS line_count", "if(date < entry_day, 1, 0) AS backdated_lines"
            )
        )

    upstream_query, facts = stage_batch_facts(
        books, "move_lines", build_facts, folder, every
    )
    daily_totals = aggregate_by_day(facts.dropDuplicates([*group_keys, "batch"]))
    return upsert_streaming_aggregate(
        upstream_query, daily_totals, group_keys, folder, every
    )


def credit_alerts(
    books: Books, folder: str, every: str | None = None, days: int = 7
) -> StreamingResult:
    """Flag each sliding window of ``days`` UTC days in which a customer is invoiced above its credit limit."""
    credit_limits = books.partners.filter("credit_limit > 0").select(
        *PARTNER_KEY, "credit_limit"
    )
    window_keys = [*PARTNER_KEY, "window_start"]

    def build_facts(batch_books: Books) -> DataFrame:
        # Aggregate before joining the limits, so a high-volume customer has only one row per day.
        return (
            get_invoice_lines(batch_books)
            .filter("created_at IS NOT NULL")
            .groupBy(*PARTNER_KEY, utc_day("created_at").alias("day"))
            .agg(count("*").alias("line_count"), total("debit").alias("invoiced"))
            .join(credit_limits, PARTNER_KEY)
        )

    upstream_query, facts = stage_batch_facts(
        books, "move_lines", build_facts, folder, every
    )
    window_totals = (
        facts.dropDuplicates([*PARTNER_KEY, "day", "batch"])
        .withColumn("days_before", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("window_start", date_sub("day", "days_before"))
        .groupBy(*window_keys)
        .agg(
            F.sum("line_count").alias("line_count"),
            total("invoiced").alias("invoiced"),
            max_by("credit_limit", "batch").alias("credit_limit"),
        )
    )
    return upsert_streaming_aggregate(
        upstream_query,
        window_totals.filter("invoiced > credit_limit"),
        window_keys,
        folder,
        every,
    )


def count_hourly_edits(
    books: Books, folder: str, every: str | None = None
) -> StreamingResult:
    """Count the streamed changes per UTC hour, staging them in a log deduplicated by ``change_id``."""
    unique_changes = books.table("line_changes").dropDuplicates(["change_id"])
    upstream_query, change_log = stage_stream_rows(unique_changes, folder, every)
    group_keys = ["ledger", "op", "hour_start"]
    hourly_totals = (
        change_log.withColumn("hour_start", utc_hour_start("changed_at"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("changes"),
            total(F.abs("amount_residual")).alias("residual_touched"),
        )
    )
    return upsert_streaming_aggregate(
        upstream_query, hourly_totals, group_keys, folder, every
    )
