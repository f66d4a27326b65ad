"""Reading landed downloads and writing the partitioned result store.

Landed element-set downloads are CSV files with a header and landed
catalogue query results are JSON pages; both are read with declared
schemas into the same tables the jobs use.  Results are written as
Parquet partitioned by launch, object and request window and sorted by
epoch inside each file, with dynamic partition overwrite: rewriting a
window of an object replaces exactly its own folder, leaves its other
windows and the other objects untouched, and a rerun after a failed write
replaces the partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .history import typed_columns
from .landed_csv import empty_files, read_by_header
from .tables import SCHEMAS

# Columns of a history download as landed by the element-set service (CSV header names).
HISTORY_CSV_COLUMNS = [f.name for f in SCHEMAS["element_sets"].fields if f.name not in ("file", "landed_at")]


def read_history_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Element-set history from landed CSV downloads, typed by the declared schema.

    Columns are found by their header names; every file may have its own order.
    Missing columns are null and unknown ones are left out.  Values that don't
    fit their type become null.  The source file of each row is kept in ``file``.
    """
    landed = read_by_header(spark, paths, HISTORY_CSV_COLUMNS)
    return landed.select(*[F.col(c).try_cast(SCHEMAS["element_sets"][c].dataType).alias(c) for c in HISTORY_CSV_COLUMNS], "file")


class Imported(NamedTuple):
    """Typed element sets, one row per record id, and the files that held none."""

    history: DataFrame
    empty_files: DataFrame


def import_downloads(spark: SparkSession, paths: str | Iterable[str]) -> Imported:
    """Load landed history downloads into one typed table, and report those that came back empty.

    Rows with the same ``gp_id`` are copies.  A row whose epoch or date doesn't
    parse stays, without it.
    """
    landed = read_history_csv(spark, paths)
    return Imported(typed_columns(landed).dropDuplicates(["gp_id"]), empty_files(spark, paths, landed))


PAGE_SCHEMA = T.StructType([
    T.StructField("data", SCHEMAS["catalogue_pages"]["data"].dataType),
    T.StructField("meta", T.StructType([
        T.StructField("pagination", T.StructType([
            T.StructField("currentPage", T.IntegerType()),
            T.StructField("totalPages", T.IntegerType()),
        ])),
    ])),
])


def read_catalogue_json(spark: SparkSession, paths: str | Iterable[str], launch_of_file: str = r"([0-9]{4}-[0-9]{3})"
                        ) -> DataFrame:
    """Catalogue pages from landed JSON results, one file per page.

    Each file holds ``{"data": [...], "meta": {"pagination": ...}}``; the
    launch is read from the file name with ``launch_of_file``, and the time of
    the fetch is when the file was last written.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    pages = spark.read.schema(PAGE_SCHEMA).option("multiLine", True).json(paths)
    f = F.input_file_name()
    return pages.select(
        F.xxhash64(f).alias("fetch_id"),
        F.regexp_extract(f, launch_of_file, 1).alias("launch_id"),
        F.col("meta.pagination.currentPage").alias("page_number"),
        F.col("meta.pagination.totalPages").alias("total_pages"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        "data",
    )


def write_partitioned(df: DataFrame, path: str, partitions: list[str], order: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` partitioned by ``partitions`` and sorted by ``order`` in each file.

    Only the partitions present in ``df`` are replaced.  Rows are dealt out by
    ranges, so a partition with many rows is written by several tasks.
    """
    (df.repartitionByRange(*partitions, *order).sortWithinPartitions(*partitions, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).format(fmt).save(path))


def window_name() -> Column:
    """The folder name of a request window: the digits of ``window_start`` and ``window_end``."""
    return F.concat_ws("-", *[F.regexp_replace(F.col(c).cast("string"), "[^0-9]", "") for c in ("window_start", "window_end")])


def write_catalogue(catalogue: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store the payload catalogue per launch, sorted by catalogue number."""
    write_partitioned(catalogue, path, ["launch_id"], ["norad_id"], fmt)


def read_materialized(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      launches: Iterable[str] | None = None) -> DataFrame:
    """Read a stored table back with its declared types; launches prune partitions.

    Residuals of windows that overlap are stored once for each window.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is None and "norad_id" in df.columns:
        df = df.withColumn("norad_id", F.col("norad_id").cast("long"))  # folder names are read as int
    if launches is not None:
        df = df.where(F.col("launch_id").isin(list(launches)))
    return df
