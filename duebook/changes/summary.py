"""A materialized receivable summary that is updated incrementally when lines change.

An incremental update is valid only for the source data that the summary reflects. That data is
identified by a digest, the sum of its row hashes. An extract is hashed once, when its id is first
seen; a change feed then adjusts the digest using only the hashes of the changed lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from duebook.changes.merge import LINE_MERGE_KEY, get_latest_changes, apply_changes
from duebook.functions.buckets import AMOUNT_COLUMNS, aged, amount_totals, bucket_totals
from duebook.functions.money import TOTAL
from duebook.functions.text import display_name
from duebook.operators.bitmaps import prefilter_by_keys
from duebook.operators.frames import pin_as_table, union_by_name
from duebook.plans.items import build_aging_items_staged, join_reported_partners
from duebook.plans.lines import get_side_or_referenced_lines
from duebook.plans.rules import RECEIVABLE, RECEIVABLE_BASIC
from duebook.reports.aging import SUMMARY_COLUMNS
from duebook.sources.books import PARTNER_KEY, Books
from duebook.sources.tables import UpsertTable

SUMMARY_TABLES = ("move_lines", "moves", "accounts", "reconciliations", "partners")

# Line columns that the summary does not use.
_UNUSED_COLUMN_TYPES = {"ref": "string", "created_at": "timestamp"}
_SUMMARY_SCHEMA = ", ".join(
    ["ledger string", "partner_id bigint", "partner_name string", "items bigint"]
    + [f"{name} {TOTAL.simpleString()}" for name in AMOUNT_COLUMNS]
)


def sum_buckets_by_partner(items: DataFrame, width: int, as_of: date) -> DataFrame:
    """Sum aging buckets and ``items`` counts per partner. Negative counts are retractions."""
    item_count = F.sum("items").alias("items")
    return (
        aged(items, as_of, width)
        .groupBy(*PARTNER_KEY)
        .agg(item_count, *bucket_totals())
    )


def join_company_names(partner_totals: DataFrame, books: Books) -> DataFrame:
    """Filter to the partners included in the summary and add ``partner_name``."""
    return (
        join_reported_partners(partner_totals, books)
        .withColumn("partner_name", display_name("name"))
        .drop("name")
    )


class MaterializedSummary:
    """The receivable summary for one bucket width and report date, materialized as a table."""

    def __init__(self, books: Books, path: str, width: int, as_of: date):
        self._books = books
        self._width = width
        self._as_of = as_of
        self._table = UpsertTable(
            books.spark, path, _SUMMARY_SCHEMA, PARTNER_KEY, shown_if="items > 0"
        )
        self._extracts = UpsertTable(
            books.spark,
            f"{path}/extracts",
            "extract_id string, digest string",
            ["extract_id"],
        )
        refresh_log_schema = "version int, before string, feed string, after string"
        self._refreshes = UpsertTable(
            books.spark, f"{path}/refreshes", refresh_log_schema, ["version"]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current summary, or the snapshot preceding version ``before``."""
        return self._table.read(before).select("ledger", *SUMMARY_COLUMNS)

    def bring_up_to_date(
        self, changes: DataFrame, extract_id: str, continues: bool = False
    ) -> int:
        """Apply ``changes`` to the summary and return the resulting table version.

        ``extract_id`` must change whenever the source data does. With ``continues``, the caller
        guarantees that a new extract equals the previous one with its changes applied, and hashing
        is skipped.

        If the stored summary matches this extract, or did before its last refresh, it is updated
        incrementally; otherwise it is fully recomputed first. Replaying a completed refresh is a
        no-op that returns its original version, so rerunning an earlier day does not roll the
        table back.
        """
        refresh_log = self._refreshes.read()
        # An interrupted refresh leaves no log entry for the current version.
        last_refresh = refresh_log.filter(
            col("version") == lit(self._table.version())
        ).first()
        before_digest = self._extract_digest(
            extract_id, last_refresh.after if last_refresh and continues else None
        )
        latest_changes = pin_as_table(
            get_latest_changes(_add_null_unused_columns(changes))
        )
        feed_digest = str(_digest(latest_changes))
        matching_refreshes = refresh_log.filter(
            (col("before") == before_digest) & (col("feed") == feed_digest)
        )
        (applied_version,) = matching_refreshes.agg(F.max("version")).first()
        if (
            last_refresh
            and applied_version is not None
            and (
                applied_version == last_refresh.version
                or before_digest != last_refresh.after
            )
        ):
            return applied_version
        books, all_items = self._books, None
        if not last_refresh or before_digest not in (
            last_refresh.before,
            last_refresh.after,
        ):
            books = _prune_unrelated_lines(books, latest_changes)
            all_items = pin_as_table(_items(books, 1))
            self._table.replace(self._sums(all_items).select(*self._table.columns))
        elif before_digest != last_refresh.after:
            self._table.replace(self._table.read(before=last_refresh.version))
        after_digest = str(
            int(before_digest) + self._refresh(books, latest_changes, all_items)
        )
        version = self._table.version()
        self._record(self._refreshes, version, before_digest, feed_digest, after_digest)
        return version

    def movements(self, version: int) -> DataFrame:
        """Return the ``status``, new amounts and old balance of each partner for a version.

        Includes every partner present either before or after that version.
        """
        old_summary = self.read(version).select(
            *PARTNER_KEY, struct(*AMOUNT_COLUMNS).alias("old")
        )
        new_summary = self.read(version + 1).select(
            *PARTNER_KEY, struct(*AMOUNT_COLUMNS).alias("new")
        )
        status = (
            when(col("old").isNull(), "added")
            .when(col("new").isNull(), "removed")
            .when(col("old") == col("new"), "same")
            .otherwise("changed")
        )
        return old_summary.join(new_summary, PARTNER_KEY, "full").select(
            *PARTNER_KEY,
            status.alias("status"),
            "new.*",
            col("old.balance").alias("old_balance"),
        )

    def _refresh(
        self, books: Books, latest_changes: DataFrame, all_items: DataFrame | None
    ) -> int:
        """Upsert the totals of the affected partners and return the source digest delta.

        A change can affect the items of its own line and of any payment reconciled against that
        line. Those lines are selected with all their reconciliations, and their items are computed
        before and after the changes. Lines included only as counterparts produce the same items
        both times and cancel out. The large tables are only scanned; little more than the selected
        subset is shuffled.

        If ``all_items`` is available from a full recompute, it is reused for the old items.
        """
        changed_keys = latest_changes.select(*LINE_MERGE_KEY)
        reconciliations = books.table("reconciliations")
        payment_keys = _ends(
            _filter_links_by_lines(reconciliations, "debit_move_id", changed_keys),
            "credit_move_id",
        )
        affected_keys = pin_as_table(
            union_by_name([changed_keys, payment_keys]).distinct()
        )
        reconciliations = pin_as_table(
            _filter_links_by_lines(reconciliations, "credit_move_id", affected_keys)
        )
        required_keys = union_by_name(
            [affected_keys, _ends(reconciliations, "debit_move_id")]
        )
        old_lines = pin_as_table(
            _semi_join_keys(
                _add_null_unused_columns(books.table("move_lines")), required_keys
            )
        )
        new_lines = pin_as_table(apply_changes(old_lines, latest_changes))
        added_items = _items(
            books.replacing(move_lines=new_lines, reconciliations=reconciliations), 1
        )
        if all_items is None:
            retracted_items = _items(
                books.replacing(move_lines=old_lines, reconciliations=reconciliations),
                -1,
            )
            item_deltas = union_by_name([added_items, retracted_items])
        else:
            item_deltas = union_by_name([added_items, _apply_sign(all_items, -1)])
            item_deltas = item_deltas.join(affected_keys, LINE_MERGE_KEY, "left_semi")
        has_nonzero_delta = " OR ".join(
            f"{name} != 0" for name in ("items", *AMOUNT_COLUMNS)
        )
        partner_deltas = pin_as_table(self._sums(item_deltas).filter(has_nonzero_delta))
        self._table.upsert(
            union_by_name(
                [
                    partner_deltas,
                    self._table.read().join(partner_deltas, PARTNER_KEY, "left_semi"),
                ]
            )
            .groupBy(*PARTNER_KEY, "partner_name")
            .agg(F.sum("items").alias("items"), *amount_totals())
        )
        return _digest(new_lines) - _digest(old_lines)

    def _sums(self, items: DataFrame) -> DataFrame:
        return join_company_names(
            sum_buckets_by_partner(items, self._width, self._as_of), self._books
        )

    def _extract_digest(self, extract_id: str, assumed_digest: str | None) -> str:
        if (
            cached := self._extracts.read()
            .filter(col("extract_id") == extract_id)
            .first()
        ):
            return cached.digest
        lines, *other_tables = map(self._books.table, SUMMARY_TABLES)
        digest = assumed_digest or str(
            _digest(_add_null_unused_columns(lines), *other_tables)
        )
        self._record(self._extracts, extract_id, digest)
        return digest

    def _record(self, table: UpsertTable, *values: object) -> None:
        row_df = self._books.spark.range(1, numPartitions=1).select(*map(lit, values))
        table.upsert(row_df.toDF(*table.columns))


def _prune_unrelated_lines(books: Books, latest_changes: DataFrame) -> Books:
    """Materialize just the receivable, credited and changed lines needed to build and refresh."""
    credit_keys = _ends(books.table("reconciliations"), "credit_move_id")
    lines = get_side_or_referenced_lines(
        books,
        union_by_name([credit_keys, latest_changes.select(*LINE_MERGE_KEY)]),
        [RECEIVABLE],
    )
    return books.replacing(
        move_lines=pin_as_table(_add_null_unused_columns(lines).drop("is_named"))
    )


def _items(books: Books, sign: int) -> DataFrame:
    (items,) = build_aging_items_staged(books, [RECEIVABLE_BASIC])
    return _apply_sign(
        items.selectExpr(*PARTNER_KEY, "line_id AS id", "date", "balance"), sign
    )


def _apply_sign(items: DataFrame, sign: int) -> DataFrame:
    balance = col("balance") if sign > 0 else -col("balance")
    return items.withColumns({"balance": balance, "items": lit(sign)})


def _digest(*tables: DataFrame) -> int:
    def hash_rows(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash each column's null indicator.
        columns = sorted(df.columns)
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38,0)")
        return df.select(row_hash.alias("hash"))

    return int(union_by_name(map(hash_rows, tables)).agg(F.sum("hash")).first()[0] or 0)


def _add_null_unused_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in _UNUSED_COLUMN_TYPES.items()
        }
    )


def _filter_links_by_lines(
    reconciliations: DataFrame, end: str, line_keys: DataFrame
) -> DataFrame:
    return _semi_join_keys(reconciliations, line_keys.withColumnRenamed("id", end))


def _semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return prefilter_by_keys(df, keys).join(keys.distinct(), keys.columns, "left_semi")


def _ends(reconciliations: DataFrame, end: str) -> DataFrame:
    return reconciliations.select("ledger", col(end).alias("id"))
