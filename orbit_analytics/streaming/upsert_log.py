"""A keyed table kept as a log of micro-batch outputs.

Each micro-batch writes its changed rows into its own ``batch_id=N``
partition, replacing that partition if the batch is retried, so a
restart from the stream checkpoint neither loses nor duplicates rows.
The current table is the latest row per key across all batches.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small
from ..session import state_dir


def log_path(spark: SparkSession, job: str, base: str) -> str:
    """Folder of a streaming job's outputs and checkpoint for the store ``base``."""
    import hashlib

    digest = hashlib.sha256(base.encode()).hexdigest()[:16]
    return state_dir(spark, f"streams/{job}/{digest}")


def write_batch(df: DataFrame, path: str, batch_id: int, sub_partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing a retried write.

    ``sub_partitions`` split each batch further (by an object hash, say) so
    that readers can prune to the part they need.
    """
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *sub_partitions).parquet(path))


def read_latest(spark: SparkSession, path: str, key: list[str], schema: str | None = None,
                max_batch: int | None = None) -> DataFrame:
    """The latest row per ``key`` in the log at ``path`` (empty when nothing was written).

    A batch holds a key once.  Only keys are shuffled to find those that several
    batches hold; the rows themselves stay where they are unless such keys are many.
    """
    try:
        log = spark.read.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if max_batch is not None:
        log = log.where(F.col("batch_id") <= max_batch)
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    if len(log.select("batch_id").distinct().take(2)) < 2:
        return log.select(*key, *cols)
    batches = log.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.max("batch_id").alias("_latest"), F.count("*").alias("_n"))
    repeated = broadcast_if_small(batches.where("_n > 1").drop("_n"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    latest = log.join(repeated, same & (F.col("batch_id") < F.col("_latest")), "left_anti")
    return latest.select(*key, *cols)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now from the stream, then stop."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
