"""Attach each element set's predecessor without one task per object.

A plain ``lag`` over ``Window.partitionBy(object)`` sends an object's whole
history to one task, and a single frequently updated object can hold a
large share of all rows.  Here the window runs per object *and* time
bucket (a day by default), so a hot object is spread over many tasks.
The first row of each bucket takes its predecessor from the last row of
the object's previous non-empty bucket, found on a small table with one
row per object and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_DAY, ntz_micros, seconds_between

DEFAULT_BUCKET_US = MICROS_PER_DAY


def attach_previous(
    df: DataFrame,
    carry: list[str],
    *,
    key: str = "norad_id",
    order: str = "epoch",
    prefix: str = "prev_",
    bucket_us: int = DEFAULT_BUCKET_US,
    keep_first: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and every column in ``carry``.

    ``order`` must be unique per ``key``.  Rows without a predecessor are
    dropped unless ``keep_first``.  A ``_bucket`` column already present
    (from :func:`..sources.history.clean_history` with ``bucket_us``) is
    used as it is, keeping the partitioning it came with.
    """
    fields = [order, *[c for c in carry if c != order]]
    if "_bucket" in df.columns:
        bucketed = df
    else:
        bucketed = df.withColumn("_bucket", F.floor(ntz_micros(order) / F.lit(bucket_us)).cast("long"))
    row = F.struct(*[F.col(c) for c in fields])

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(order)
    with_lag = (bucketed.withColumn("_prev", F.lag(row).over(in_bucket))
                .withColumn("_is_last", F.lead(F.lit(1)).over(in_bucket).isNull()))

    # Last row of every bucket, taken from the same windowed rows so the
    # history is shuffled once; one row per (object, bucket).
    last_of_bucket = with_lag.where(F.col("_is_last")).select(key, "_bucket", row.alias("_last"))
    by_object = Window.partitionBy(key).orderBy("_bucket")
    handover = (
        last_of_bucket
        .withColumn("_next_bucket", F.lead("_bucket").over(by_object))
        .where(F.col("_next_bucket").isNotNull())
        .select(key, F.col("_next_bucket").alias("_bucket"), F.col("_last").alias("_carry"))
    )
    joined = with_lag.join(handover, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumns({f"{prefix}{c}": prev[c] for c in fields}).drop("_prev", "_carry", "_bucket", "_is_last")
    if not keep_first:
        out = out.where(F.col(f"{prefix}{order}").isNotNull())
    return out


def epoch_gaps(history: DataFrame, *, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Each element set with its predecessor's epoch and gp_id and the gap.

    An object with k rows gives k - 1 rows; ``gap_s`` is exact to the
    microsecond and always positive.
    """
    paired = attach_previous(history.select("norad_id", "epoch", "gp_id"), ["gp_id"], bucket_us=bucket_us)
    return paired.select(
        "norad_id", "epoch", "prev_epoch", "prev_gp_id",
        seconds_between("prev_epoch", "epoch").alias("gap_s"),
    )


def first_n_epochs(history: DataFrame, n: int = 100) -> DataFrame:
    """Each object's earliest ``n`` element sets with their 1-based rank.

    The rank filter sits directly on a ``row_number`` window, which Spark
    plans as a window group limit: each task keeps only its top ``n`` rows
    per object before the final window, so a hot object ships only ``n``
    rows per input partition.
    """
    w = Window.partitionBy("norad_id").orderBy("epoch")
    ranked = history.select("norad_id", "epoch", "gp_id").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("norad_id", "epoch", "rank", "gp_id")
