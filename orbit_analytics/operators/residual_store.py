"""Stored residuals: computed once for each window of an object and read from then on.

Every refresh writes its residuals to a folder of its own and then a new list
of all files that count.  A list is complete once Spark has marked it so, and
the newest complete list is the store.  A refresh that stops half-way therefore
changes nothing, and the next one leaves no partial or repeated files behind.
One refresh of a store runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small
from ..session import materialize
from ..sources.store_io import window_name, write_partitioned
from .observations import BUILD_RESIDUAL_COLUMNS, request_residuals, requested_objects
from .requests import distinct_requests, incremental_refresh

TARGET = ["launch_id", "norad_id", "window_start", "window_end"]
PARTITIONS = ["launch_id", "norad_id", "window"]
FILE_COLUMNS = ["file_id", "launch_id", "norad_cat_id", "path", "window_start", "window_end", "written_at", "size_bytes"]

_KINDS = {"request_id": "long", "norad_id": "long", "launch_id": "string", "epoch": "timestamp_ntz", "prev_epoch": "timestamp_ntz",
          "status": "int", "prev_status": "int", "version": "string", "window": "string"}
#: Stored residuals; the last four columns are folder names.
SCHEMA = ", ".join(f"{c} {_KINDS.get(c, 'double')}" for c in (
    *[c for c in BUILD_RESIDUAL_COLUMNS if c not in PARTITIONS], "version", *PARTITIONS))


class ResidualStore:
    """The residual files under ``path`` and the list of those that count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _lists(self) -> list[str]:
        """The complete file lists, oldest first."""
        jvm, jsc = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.path}/lists/*/_SUCCESS")
        found = marks.getFileSystem(jsc.hadoopConfiguration()).globStatus(marks) or []
        return sorted(status.getPath().getParent().toString() for status in found)

    def files(self) -> DataFrame | None:
        """The newest complete list: stored-file records with ``is_new`` and ``n_rows``; None for a new store."""
        lists = self._lists()
        return self.spark.read.parquet(lists[-1]) if lists else None

    def refresh(self, history: DataFrame, requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame,
                stored_files: DataFrame | None = None) -> DataFrame:
        """Compute what the store lacks or a request forces, and return the new list of files.

        ``stored_files`` are the records a new store starts from.  Repeated
        requests count as one, forced if any of them is.  An object without
        residuals in its window gets a record of 0 rows, so that it isn't
        computed anew each time; a new file takes the place of an old one of the
        same launch, object and window, also if it has no rows.
        """
        known = self.files()
        if known is None:
            known = stored_files
        merged = distinct_requests(requests)
        decisions = incremental_refresh(merged, catalogue, ignore_list, known)
        todo = decisions.where(F.col("action") == "compute").select("request_id", "norad_id")
        objects = materialize(requested_objects(merged, catalogue, ignore_list)
                              .join(todo, ["request_id", "norad_id"], "left_semi").withColumn("window", window_name()))

        version = f"{len(self._lists()):06d}-{uuid.uuid4().hex}"
        folder = f"{self.path}/data/version={version}"
        windows = broadcast_if_small(objects.select("request_id", "window").distinct())
        rows = request_residuals(history, objects, engine="arrow").select(BUILD_RESIDUAL_COLUMNS).join(windows, "request_id")
        write_partitioned(materialize(rows), folder, PARTITIONS, ["epoch"])

        place = F.format_string("launch_id=%s/norad_id=%s/window=%s", "launch_id", F.col("norad_id").cast("string"), "window")
        # Only names and lengths are read of the files.
        sizes = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
                 .groupBy(F.regexp_extract("path", "launch_id=[^/]*/norad_id=[^/]*/window=[^/]*", 0).alias("place")).agg(F.sum("length").alias("size")))
        counts = self._read().where(F.col("version") == version).groupBy(*PARTITIONS).agg(F.count("*").alias("rows"))
        last = known.agg(F.coalesce(F.max("file_id"), F.lit(0)).alias("last"))
        new = (objects.select(*TARGET, "window").withColumn("place", place).join(sizes, "place", "left").join(counts, PARTITIONS, "left")
               .join(F.broadcast(last)).select(
                   (F.col("last") + 1 + F.monotonically_increasing_id()).alias("file_id"), "launch_id", F.col("norad_id").alias("norad_cat_id"),
                   F.concat(F.lit(f"{folder}/"), "place").alias("path"), "window_start", "window_end",
                   F.current_timestamp().cast("timestamp_ntz").alias("written_at"), F.coalesce("size", F.lit(0)).cast("long").alias("size_bytes"),
                   F.lit(True).alias("is_new"), F.coalesce("rows", F.lit(0)).cast("long").alias("n_rows")))
        replaced = objects.select(*TARGET).withColumnRenamed("norad_id", "norad_cat_id")
        kept = known.select(FILE_COLUMNS).join(replaced, replaced.columns, "left_anti").select(
            *FILE_COLUMNS, F.lit(False).alias("is_new"), F.lit(None).cast("long").alias("n_rows"))
        kept.unionByName(new).write.parquet(f"{self.path}/lists/{version}")
        return self.files()

    def _read(self) -> DataFrame:
        """All rows ever written, with the ``version`` of the refresh that wrote them."""
        return self.spark.read.schema(SCHEMA).parquet(f"{self.path}/data")

    def residuals(self, requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame) -> DataFrame:
        """Residuals of every request and payload that a file of this store covers, read and not computed.

        The rows are those of computing the requests anew.
        """
        own = F.regexp_extract("path", r"version=([^/]*)/launch_id=([^/]*)/norad_id=[^/]*/window=([^/]*)$", 1)
        files = self.files().where(F.col("path").startswith(f"{self.path}/data/")).select(
            F.col("norad_cat_id").alias("norad_id"), F.col("window_start").alias("from"), F.col("window_end").alias("to"),
            F.struct("written_at", "file_id", own.alias("version"), F.col("launch_id").alias("stored_under"),
                     F.regexp_extract("path", "window=([^/]*)$", 1).alias("window")).alias("file"))
        objects = requested_objects(requests, catalogue, ignore_list)
        covered = (objects.join(files, "norad_id").where("from <= window_start and to >= window_end")
                   .groupBy("request_id", *TARGET).agg(F.max("file").alias("file"))
                   .select("request_id", *TARGET, "file.version", "file.stored_under", "file.window"))
        rows = self._read().drop("request_id").withColumnRenamed("launch_id", "stored_under")
        found = rows.join(broadcast_if_small(covered), ["version", "stored_under", "norad_id", "window"])
        return found.where("prev_epoch > window_start and epoch < window_end").select(BUILD_RESIDUAL_COLUMNS)
