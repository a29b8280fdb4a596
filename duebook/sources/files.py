"""File utilities built on the Hadoop FileSystem API, so they work on any cluster file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of a file or folder, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an empty folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not fs.listStatusIterator(hadoop_path).hasNext()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def compute_listing_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths``, without reading them."""
    listing_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    hash_expr = "CAST(xxhash64(path, length, modificationTime) AS DECIMAL(38, 0))"
    return str(listing_df.selectExpr(f"sum({hash_expr})").first()[0])


def create_temp_path(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a path in a new temp folder under ``parent``. Only that folder is deleted on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/rows"
