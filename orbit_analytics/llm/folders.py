"""Shared folders that tasks write files of their own formats to."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from orbit_analytics.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run in the shared checkpoint folder, as a URI."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(table: DataFrame, name: str = "table") -> DataFrame:
    """``table`` as Parquet in the shared folder, read back: a cut in lineage that takes far less room than a checkpoint."""
    folder = new_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of ``uri``; the folder is made if it is missing.

    Files on a local or mounted file system are memory-mapped when read.
    """
    fs, path = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    if isinstance(fs, pafs.LocalFileSystem):
        fs = pafs.LocalFileSystem(use_mmap=True)
    fs.create_dir(path, recursive=True)
    return fs, path
