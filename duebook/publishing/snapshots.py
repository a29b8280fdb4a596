"""History of the two aging summaries, stored as one snapshot per report date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.functions.buckets import AMOUNT_COLUMNS
from duebook.functions.money import TOTAL, total
from duebook.operators.frames import pin
from duebook.plans.items import build_aging_items
from duebook.plans.rules import BASIC_RULES
from duebook.reports.aging import summarize
from duebook.sources import files
from duebook.sources.books import PARTNER_KEY, Books
from duebook.sources.tables import StoredTable

_SNAPSHOT_SCHEMA = ", ".join(
    [
        "report_date date",
        "ledger string",
        "side string",
        "partner_id bigint",
        "partner_name string",
    ]
    + [f"{name} {TOTAL.simpleString()}" for name in AMOUNT_COLUMNS]
)


def publish_snapshots(
    books: Books, path: str, report_dates: Iterable[date], width: int
) -> None:
    """Publish both summaries for each date, overwriting only that date's previous snapshot.

    Each date is a separate stored table, so it is published atomically. The aging items do not
    depend on the report date and are computed once.
    """
    grouped_items = build_aging_items(books, BASIC_RULES).groupBy(
        *PARTNER_KEY, "side", "date"
    )
    balances = pin(grouped_items.agg(total("balance").alias("balance")))
    for report_date in report_dates:
        snapshot = summarize(balances, books, width, report_date).select(
            lit(report_date).alias("report_date"), "*"
        )
        StoredTable(
            books.spark, f"{path}/{report_date.isoformat()}", _SNAPSHOT_SCHEMA
        ).replace(snapshot)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed snapshot for every report date."""
    tables = (
        StoredTable(spark, f"{path}/{name}", _SNAPSHOT_SCHEMA)
        for name in files.list_child_names(spark, path)
    )
    return spark.read.schema(_SNAPSHOT_SCHEMA).parquet(
        *(table.current_folder() for table in tables if table.exists())
    )
