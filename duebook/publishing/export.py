"""Export reports as CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.plans.rules import BASIC_RULES
from duebook.reports.aging import DETAIL_COLUMNS, build_detail_rows
from duebook.sources.books import Books
from duebook.sources.tables import StoredTable, get_schema_ddl

# Standard CSV: quotes are doubled, null is an empty field and an empty string is "". Spark's
# defaults would trim whitespace, escape with backslashes and rewrite line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so cap their size.
_ROWS_PER_FILE = 1_000_000


def write_csv_export(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Write ``df`` as CSV with headers, overwriting any previous export."""
    table = StoredTable(
        df.sparkSession,
        path,
        get_schema_ddl(df),
        "csv",
        write_options={**_CSV_OPTIONS, "maxRecordsPerFile": str(_ROWS_PER_FILE)},
        # Spark reads any string equal to nullValue as null, so use a sentinel no value will match.
        read_options={**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex},
    )
    table.replace(df, partition_by)
    return table


def export_details(books: Books, path: str, width: int, as_of: date) -> StoredTable:
    """Export both detail reports, partitioned by ledger and side."""
    details = build_detail_rows(books, BASIC_RULES, width, as_of).select(
        "ledger", "side", *DETAIL_COLUMNS
    )
    return write_csv_export(details, path, partition_by=["ledger", "side"])
