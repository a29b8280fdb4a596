"""Access to the input tables of one or more ledgers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from duebook.operators.frames import empty, union_by_name
from duebook.sources import files
from duebook.sources.schemas import TABLES, SchemaError

# IDs are unique only within a ledger, so every key includes the ledger.
LINE_KEY = ["ledger", "line_id"]
MOVE_KEY = ["ledger", "move_id"]
ACCOUNT_KEY = ["ledger", "account_id"]
PARTNER_KEY = ["ledger", "partner_id"]


class Books:
    """A set of ledgers, exposed as one DataFrame per table with a ``ledger`` column.

    Tables are loaded lazily and validated against their declared schema on first use, so a job
    only accesses the tables it needs. :meth:`table` keeps the source column names. The properties
    rename ambiguous ID and name columns (``line_id``, ``move_name``) so tables can be joined by
    column name.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame | None]
    ):
        """``load_table`` takes a table name and returns its DataFrame, or None if it is missing."""
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **options: str,
    ) -> Books:
        """Read tables from ``<folder>/<table>.<file_format>``, each a file or a folder of files."""

        def load_table(name: str) -> DataFrame | None:
            path = f"{folder}/{name}.{file_format}"
            modified_at = files.get_modification_time(spark, path)
            if modified_at is None:
                return None
            if files.is_empty_folder(spark, path):
                return empty(spark, TABLES[name].ddl)
            schema = _read_stored_schema(
                spark, path, modified_at, file_format, **options
            )
            return spark.read.load(path, file_format, schema, **options)

        return cls(spark, load_table)

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Books:
        """Read tables from a database in any catalog registered with the session."""

        def load_table(name: str) -> DataFrame | None:
            qualified_name = f"{database}.{name}"
            return (
                spark.table(qualified_name)
                if spark.catalog.tableExists(qualified_name)
                else None
            )

        return cls(spark, load_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Books:
        """Wrap existing DataFrames, passed by table name."""
        return cls(spark, tables.get)

    @classmethod
    def combine(cls, ledgers: Mapping[str, Books]) -> Books:
        """Union separately stored ledgers, setting the ``ledger`` column to each mapping key."""
        if not ledgers:
            raise ValueError("at least one ledger is needed")

        def load_table(name: str) -> DataFrame | None:
            ledger_dfs = []
            for ledger, source in ledgers.items():
                df = source._open_table(name)
                if df is not None:
                    ledger_dfs.append(
                        TABLES[name].conform(df.withColumn("ledger", lit(ledger)))
                    )
                elif not TABLES[name].optional:
                    raise SchemaError(
                        f"ledger {ledger} lacks the required table {name}"
                    )
            return union_by_name(ledger_dfs) if ledger_dfs else None

        return cls(next(iter(ledgers.values())).spark, load_table)

    def only(self, ledgers: Iterable[str]) -> Books:
        """Filter to the given ledgers. The predicate is pushed down to each ledger table's scan."""
        ledger_names = sorted(set(ledgers))

        def load_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df.filter(col("ledger").isin(ledger_names))
                if "ledger" in df.columns
                else df
            )

        return Books(self.spark, load_table)

    def ledger(self, name: str) -> Books:
        """Filter to a single ledger."""
        return self.only([name])

    def replacing(self, **tables: DataFrame) -> Books:
        """Return a copy with the given tables overridden, e.g. with a stream of journal lines."""
        return Books(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def table(self, name: str) -> DataFrame:
        """Return a table with its source column names, cast to the declared types."""
        if name not in self._opened:
            spec = TABLES[name]
            source_df = self._open_table(name)
            if source_df is None:
                if not spec.optional:
                    raise SchemaError(f"the required table {name} is missing")
                source_df = empty(self.spark, spec.ddl)
            self._opened[name] = spec.conform(source_df)
        return self._opened[name]

    @cached_property
    def lines(self) -> DataFrame:
        """Journal lines, keyed by ``line_id``."""
        return self.table("move_lines").withColumnRenamed("id", "line_id")

    @cached_property
    def moves(self) -> DataFrame:
        """Journal entries, keyed by ``move_id``, with the entry number in ``move_name``."""
        return self.table("moves").withColumnsRenamed(
            {"id": "move_id", "name": "move_name"}
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """The chart of accounts, keyed by ``account_id``."""
        return self.table("accounts").withColumnRenamed("id", "account_id")

    @cached_property
    def reconciliations(self) -> DataFrame:
        """Amounts matched between a ``debit_line_id`` and a ``credit_line_id``."""
        return self.table("reconciliations").withColumnsRenamed(
            {"debit_move_id": "debit_line_id", "credit_move_id": "credit_line_id"}
        )

    @cached_property
    def partners(self) -> DataFrame:
        """Customers, vendors and contacts, keyed by ``partner_id``."""
        return self.table("partners").withColumnRenamed("id", "partner_id")

    @cached_property
    def partner_tags(self) -> DataFrame:
        """Partner-to-tag (``category_id``) assignments; may contain duplicates."""
        return self.table("partner_tags")

    @cached_property
    def companies(self) -> DataFrame:
        """The companies that own the accounts, keyed by ``company_id``."""
        return self.table("companies").withColumnRenamed("id", "company_id")

    @cached_property
    def depots(self) -> DataFrame:
        """Warehouses, keyed by ``depot_id``."""
        return self.table("depots").withColumnRenamed("id", "depot_id")


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, path: str, version: int, file_format: str, **options: str
) -> StructType:
    """Infer the schema at ``path``. Cached by path and version, as inference runs a Spark job."""
    return spark.read.load(path, file_format, **options).schema
