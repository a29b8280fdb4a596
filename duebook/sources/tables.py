"""Versioned output tables with atomic commits, safe against failures and reruns.

Every write goes to a new version subfolder and is committed only once its ``_SUCCESS`` marker
exists. Readers therefore never see a partial write, and a failed write leaves the previous version
intact. Nothing is renamed or deleted, which keeps this safe on object stores. Concurrent writers
to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from duebook.operators.frames import empty, union_by_name
from duebook.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(full|delta)")


class _TableVersion(NamedTuple):
    version: int
    kind: str
    path: str


class VersionedFolder:
    """An output folder with one numbered subfolder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_writes())

    def current_folder(self) -> str:
        """Return the latest full snapshot's folder, for tools that read the files directly."""
        live_writes = self._live_writes()
        if not live_writes:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return live_writes[0].path

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return max((write.version for write in self._live_writes()), default=None)

    def new_folder(self, kind: str = "full") -> str:
        """Return the folder path for the next version."""
        next_version = max((write.version + 1 for write in self._writes()), default=0)
        return f"{self.path}/v{next_version:08d}-{kind}"

    def superseded_folders(self) -> list[str]:
        """Return folders that new readers no longer need, for cleanup by a retention policy."""
        live_writes = self._live_writes()
        return [
            write.path
            for write in self._writes()
            if live_writes and write < live_writes[0]
        ]

    def _writes(self) -> list[_TableVersion]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        return sorted(
            _TableVersion(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _live_writes(self, before: int | None = None) -> list[_TableVersion]:
        """Return the latest committed full snapshot and the committed deltas after it."""
        live_writes: list[_TableVersion] = []
        for write in reversed(self._writes()):
            is_before_cutoff = before is None or write.version < before
            if is_before_cutoff and files.exists(self.spark, f"{write.path}/_SUCCESS"):
                live_writes.insert(0, write)
                if write.kind == "full":
                    break
        return live_writes


class StoredTable(VersionedFolder):
    """A table with a declared schema, fully overwritten by each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
        read_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._format = file_format
        self._write_options = write_options or {}
        self._read_options = read_options or {}

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._load(self.current_folder())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``."""
        self._save(df, self.new_folder(), partition_by)

    def _load(self, folder: str) -> DataFrame:
        df = self.spark.read.load(
            folder, self._format, self.schema, **self._read_options
        )
        # Spark returns partition columns last; restore the declared column order.
        return df.select(*self.columns)

    def _save(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        (
            df.write.format(self._format)
            .options(**self._write_options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_by)
            .save(folder)
        )


class UpsertTable(StoredTable):
    """A merge-on-read Parquet table that returns each key's latest row if it matches ``shown_if``.

    Rows are ordered by the ``newest_by`` column, which defaults to the batch version. Replaying a
    batch is idempotent. Once there are ``max_batches`` batches, they are compacted into a snapshot
    before the next upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        shown_if: str = "true",
        newest_by: str = "_version",
        max_batches: int = 32,
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        self._shown_if = shown_if
        self._newest_by = newest_by
        self._max_batches = max_batches

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state prior to version ``before``.

        Returns an empty DataFrame if nothing has been written yet.
        """
        batches = [
            self._load(write.path).withColumn("_version", lit(write.version))
            for write in self._live_writes(before)
        ]
        df = union_by_name(batches) if batches else empty(self.spark, self.schema)
        if len(batches) > 1:
            value_struct = struct(
                *(name for name in self.columns if name not in self._keys)
            )
            latest_values = max_by(value_struct, self._newest_by).alias("newest")
            df = (
                df.groupBy(*self._keys)
                .agg(latest_values)
                .select(*self._keys, "newest.*")
            )
        return df.filter(self._shown_if).select(*self.columns)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, which must have unique keys."""
        num_batches = len(self._live_writes())
        if num_batches >= self._max_batches:
            self.replace(self.read())
        self._save(
            df.select(*self.columns),
            self.new_folder("delta" if num_batches else "full"),
        )


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, get_schema_ddl(df))
    table.replace(df, partition_by)
    return table.read()


def publish_tables_atomically(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> str:
    """Overwrite several tables at ``path`` in a single commit.

    Returns the new version folder, which contains one ``<name>.parquet`` per table.
    """
    folder = VersionedFolder(spark, path).new_folder()
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    files.touch(spark, f"{folder}/_SUCCESS")
    return folder
