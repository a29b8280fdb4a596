"""Merge CDC inserts, updates and deletes into the journal lines.

Changes are ordered by ``change_id`` only; ``changed_at`` and arrival order are ignored. Merging is
idempotent, so a redelivered change has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from duebook.sources.schemas import LINE_VALUE_COLUMNS, TABLES
from duebook.sources.tables import UpsertTable, StoredTable

LINE_MERGE_KEY = ["ledger", "id"]

_MOVE_LINES_TABLE = TABLES["move_lines"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed line, with its ``change_id`` and ``deleted`` flag."""
    after_image = struct(
        *LINE_VALUE_COLUMNS, "change_id", (col("op") == "delete").alias("deleted")
    )
    return (
        changes.groupBy(col("line_id").alias("id"), "ledger")
        .agg(max_by(after_image, "change_id").alias("after"))
        .select("id", "ledger", "after.*")
    )


def apply_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`get_latest_changes` to ``lines``."""
    unchanged_lines = lines.join(latest_changes, LINE_MERGE_KEY, "left_anti")
    return unchanged_lines.unionByName(
        latest_changes.filter("NOT deleted").select(*lines.columns)
    )


class LineStore:
    """A merge-on-read store of journal lines.

    A merge writes only the changed lines, separately from the base extract, and reads no existing
    data. The record with the highest ``change_id`` takes precedence, even if it is a tombstone, so
    a late-arriving older change has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._extract = StoredTable(spark, f"{path}/extract", _MOVE_LINES_TABLE.ddl)
        changes_schema = f"{_MOVE_LINES_TABLE.ddl}, change_id bigint, deleted boolean"
        self._changed = UpsertTable(
            spark,
            f"{path}/changed",
            changes_schema,
            LINE_MERGE_KEY,
            newest_by="change_id",
        )

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the store with a base extract, unless it already has one."""
        if not self._extract.exists():
            self._extract.replace(lines)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically."""
        self._changed.upsert(get_latest_changes(changes))

    def lines(self) -> DataFrame:
        """Return the current lines with the ``move_lines`` schema."""
        return apply_changes(self._extract.read(), self._changed.read()).select(
            *_MOVE_LINES_TABLE.columns
        )
