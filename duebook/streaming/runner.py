"""Helpers for reading tables as streams and starting the queries that consume them.

Spark disables adaptive execution in stateful queries, so a skewed join would send all lines of a
large move to one task. Most results therefore use two queries. The upstream query is stateless: it
joins and aggregates each micro-batch and appends the resulting *facts* to a staging folder. The
downstream query reads that folder as a stream and keeps the totals in Spark's state store.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duebook.operators.frames import empty, holding
from duebook.sources import files
from duebook.sources.books import Books
from duebook.sources.schemas import TABLES
from duebook.sources.tables import UpsertTable, get_schema_ddl

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Spark rejects chained stateful operators where a watermark could drop late rows. No watermark is used here.
_LATE_ROW_CHECK_CONFIG_KEY = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingResult:
    """A chain of streaming queries and a reader for the last query's stored output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    @property
    def query(self) -> StreamingQuery:
        """The first query in the chain, which reads the source tables."""
        return self.queries[0]

    def final(self) -> DataFrame:
        """Wait for the queries to terminate and return their result. If one fails, all are stopped."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints if restarted with the same folder."""
        for query in self.queries:
            query.stop()


def open_streaming_books(
    spark: SparkSession,
    data_dir: str,
    *streamed: str,
    files_per_batch: int | None = None,
) -> Books:
    """Open the books in ``data_dir``, reading the ``streamed`` tables as Parquet file streams."""
    books = Books.from_folder(spark, data_dir)
    read_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    streams = {}
    for name in streamed:
        # Validate the stored schema first, since a stream reads missing columns as null.
        books.table(name)
        # A glob lets the path be either a single file or a folder.
        path_glob = f"{data_dir}/{{{name}.parquet}}"
        streams[name] = (
            spark.readStream.schema(TABLES[name].ddl)
            .options(**read_options)
            .parquet(path_glob)
        )
    # Deduplicating tells the optimizer that account keys are unique, so a batch joined to them stays
    # small. Spark then broadcasts the batch instead of shuffling the large static tables every time.
    accounts = books.table("accounts").dropDuplicates(["ledger", "id"])
    return books.replacing(accounts=accounts, **streams)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query, or resume it from the checkpoint in ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes all
    available data and stops. The state store defaults to RocksDB unless the session configures one.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    defaults = {
        _STATE_STORE_CONFIG_KEY: _ROCKSDB_PROVIDER,
        _LATE_ROW_CHECK_CONFIG_KEY: "false",
    }
    # A query copies the session config on start, so the defaults only need to be set temporarily.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def stage_batch_facts(
    books: Books,
    streamed: str,
    build_facts: Callable[[Books], DataFrame],
    folder: str,
    every: str | None,
) -> tuple[StreamingQuery, DataFrame]:
    """Start a query that stages facts for each micro-batch, and return it with a stream of the facts.

    ``build_facts`` receives books whose ``streamed`` table holds one micro-batch, read once and with
    the free-text ``ref`` column nulled. Facts carry their ``batch`` ID so replays can be deduplicated.
    """
    source_stream = books.table(streamed)
    path = f"{folder}/facts"

    def build_facts_with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        facts = build_facts(books.replacing(**{streamed: batch_df}))
        return facts.withColumn("batch", lit(batch_id).cast("bigint"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with holding() as materialize:
            append_facts(
                path, build_facts_with_batch_id(materialize(batch_df), batch_id)
            )

    schema = build_facts_with_batch_id(
        empty(books.spark, get_schema_ddl(source_stream)), 0
    ).schema
    files.touch(books.spark, f"{path}/_STARTED")
    writer = source_stream.withColumn(
        "ref", expr("string(NULL)")
    ).writeStream.foreachBatch(process_batch)
    query = _await_upstream_if_bounded(start(books.spark, writer, folder, every), every)
    return query, books.spark.readStream.schema(schema).parquet(path)


def append_facts(path: str, facts: DataFrame) -> None:
    """Append facts to the staging folder that the downstream query reads."""
    facts.write.mode("append").parquet(path)


def stage_stream_rows(
    stream_df: DataFrame, folder: str, every: str | None
) -> tuple[StreamingQuery, DataFrame]:
    """Start a query that writes each row exactly once to ``log``, and return it with a stream of the log."""
    spark = stream_df.sparkSession
    path = f"{folder}/log"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    query = _await_upstream_if_bounded(start(spark, writer, folder, every), every)
    return query, spark.readStream.schema(stream_df.schema).parquet(path)


def upsert_streaming_aggregate(
    upstream_query: StreamingQuery | None,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    every: str | None,
    shown_if: str = "true",
    finish: Callable[[DataFrame], DataFrame] = lambda updates: updates,
) -> StreamingResult:
    """Upsert a streaming aggregate into a stored table, writing only the rows each micro-batch updates.

    ``finish`` may join the updated rows to static tables. A row is removed from the table when it no
    longer satisfies ``shown_if``. Replaying a batch is idempotent, as it upserts the same rows again.
    """
    spark = aggregate_df.sparkSession
    schema = get_schema_ddl(finish(empty(spark, get_schema_ddl(aggregate_df))))
    table = UpsertTable(spark, f"{folder}/table", schema, keys, shown_if)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with holding() as materialize:
            table.upsert(finish(materialize(batch_df)))

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    query = start(spark, writer, f"{folder}/totals", every)
    return StreamingResult(
        (upstream_query, query) if upstream_query else (query,), table.read
    )


def _await_upstream_if_bounded(
    query: StreamingQuery, every: str | None
) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, so the downstream query sees all of its output."""
    if not every:
        query.awaitTermination()
    return query
