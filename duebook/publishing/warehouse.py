"""Write a bucketed copy of the books, optimized for repeated reporting."""

from __future__ import annotations

import uuid

from duebook.operators.frames import estimate_size_bytes
from duebook.sources.books import Books
from duebook.sources.schemas import LEDGER_TABLES

# The join key that the reports use for each large table.
_BUCKET_COLUMNS = {
    "move_lines": "id",
    "moves": "id",
    "reconciliations": "debit_move_id",
}
_TARGET_BUCKET_BYTES = 256 * 1024 * 1024
_MAX_BUCKETS = 100_000


def write_bucketed_tables(
    books: Books, folder: str, buckets: int | None = None, database: str | None = None
) -> Books:
    """Copy the eight tables into a database in the session catalog and return them as ``Books``.

    A netted payment can be any line of the ledger, so every report joins all lines by id, and that
    shuffle is its largest cost. Bucketing lines and moves by id lets Spark join them in place and
    shuffle only the items. If ``buckets`` is omitted, the bucket count targets a few hundred
    megabytes of lines per bucket.

    The default database name is derived from ``folder``. A rerun writes to a new subfolder and
    repoints the tables, so no files are deleted. Refuses to overwrite Spark-managed tables.
    """
    spark = books.spark
    if buckets is None:
        buckets_by_size = min(
            estimate_size_bytes(books.lines) // _TARGET_BUCKET_BYTES, _MAX_BUCKETS
        )
        buckets = max(buckets_by_size, spark.sparkContext.defaultParallelism)
    database = database or f"duebook_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    db_params = {"name": database, "location": f"{folder}/{database}"}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args=db_params,
    )
    managed_tables = {
        existing.name
        for existing in spark.catalog.listTables(database)
        if existing.tableType == "MANAGED"
    }
    if conflicts := sorted(managed_tables & {table.name for table in LEDGER_TABLES}):
        raise ValueError(
            f"{database} has tables of its own named {', '.join(conflicts)}"
        )
    output_path = f"{db_params['location']}/copy-{uuid.uuid4().hex}"
    for table in LEDGER_TABLES:
        df = books.table(table.name)
        writer = df.write
        if table.name in _BUCKET_COLUMNS:
            bucket_key = ["ledger", _BUCKET_COLUMNS[table.name]]
            # Rebalance to limit the number of files per bucket while still splitting skewed buckets.
            writer = (
                df.hint("rebalance", buckets, *bucket_key)
                .write.bucketBy(buckets, bucket_key)
                .sortBy(bucket_key)
            )
        writer.saveAsTable(
            f"{database}.{table.name}",
            "parquet",
            "overwrite",
            path=f"{output_path}/{table.name}",
        )
    return Books.from_database(spark, database)
