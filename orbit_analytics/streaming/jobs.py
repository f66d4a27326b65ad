"""Streaming jobs over landing element sets and download attempts.

Element sets are read with ``readStream`` and processed in micro-batches
up to what is available, then the maintained table is read back.  Two
patterns are used:

* keyed aggregates (newest set per object, attempts per hour) are Spark
  streaming aggregations in update mode, whose changed groups go to an
  upsert log;
* residuals and gap alerts depend on the neighbours of each set, so each
  micro-batch merges its sets into a stored history and recomputes only
  the rows it touches: the new sets themselves and their successors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import floor_to_step, ntz_micros, parse_iso_ntz, seconds_between
from ..operators.pairing import DEFAULT_BUCKET_US, attach_previous
from ..operators.residuals import PAIRING_INPUT_COLUMNS, RESIDUAL_COLUMNS, paired_sets, residuals_from_pairs
from ..plans.sizing import broadcast_if_small
from ..session import materialize
from ..sources.history import DOUBLE_ELEMENTS, clean_history
from ..sources.tables import SCHEMAS, table_path
from .gap_log import GapAlertLog
from .upsert_log import log_path, read_latest, run_available, write_batch

LATE_AFTER_S = 3 * 86_400

#: Landed columns that later batches read again.
STORED_COLUMNS = ["norad_cat_id", "epoch", "gp_id", "object_id", "object_name", *DOUBLE_ELEMENTS, "rcs_size", "launch_date",
                  "tle_line1", "tle_line2", "landed_at"]


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Landed table ``name`` as a stream of its files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    path = table_path(base, name)
    if not _is_dir(spark, path):
        # A table landed as one file is watched through a pattern of its name.
        path = path + "*"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_latest_elements(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Each object's newest element set, kept up to date as sets land.

    Among equal epochs the smallest gp_id wins, and its earliest landing
    time is kept; a late older set never replaces a newer one.
    """
    path = log_path(spark, "latest_elements", base)
    rows = read_stream(spark, base, "element_sets", max_files).select(
        F.col("norad_cat_id").alias("norad_id"), parse_iso_ntz("epoch").alias("epoch"), "gp_id",
        "tle_line1", "tle_line2", "landed_at",
    ).where(F.col("epoch").isNotNull() & F.col("norad_id").isNotNull())
    order = F.struct(F.col("epoch"), -F.col("gp_id"), -F.unix_micros(F.col("landed_at").cast("timestamp")))
    newest = rows.groupBy("norad_id").agg(
        F.max_by(F.struct("epoch", "gp_id", "tle_line1", "tle_line2", "landed_at"), order).alias("_r"))
    out = newest.select("norad_id", "_r.*")
    writer = out.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{path}/table", bid))
    run_available(writer, f"{path}/checkpoint")
    return read_latest(spark, f"{path}/table", ["norad_id"],
                       "norad_id bigint, epoch timestamp_ntz, gp_id bigint, tle_line1 string, tle_line2 string, "
                       "landed_at timestamp_ntz")


def fetch_health_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Download attempts per hour by outcome, from the attempt log read as a stream.

    The stream keeps counts per (hour, object), so the distinct-object
    count per hour is exact without a distinct aggregate in the stream.
    """
    path = log_path(spark, "fetch_health", base)
    a = read_stream(spark, base, "fetch_log")
    hour = floor_to_step("attempted_at", 3_600_000_000).alias("hour")
    st = F.col("http_status")
    per = a.groupBy(hour, F.col("norad_cat_id")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if((st == 200) & (F.col("body_bytes") > 2)).alias("n_ok"),
        F.count_if((st == 200) & F.coalesce(F.col("body_bytes") <= 2, F.lit(True))).alias("n_empty"),
        F.count_if(st == 429).alias("n_rate_limited"),
        F.count_if((st >= 500) & (st <= 599)).alias("n_server_error"),
        F.count_if(st.isNull()).alias("n_timeout"),
    )
    writer = per.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, f"{path}/table", bid))
    run_available(writer, f"{path}/checkpoint")
    cur = read_latest(spark, f"{path}/table", ["hour", "norad_cat_id"],
                      "hour timestamp_ntz, norad_cat_id bigint, n_attempts bigint, n_ok bigint, n_empty bigint, "
                      "n_rate_limited bigint, n_server_error bigint, n_timeout bigint")
    sums = [F.sum(c).cast("long").alias(c) for c in
            ("n_attempts", "n_ok", "n_empty", "n_rate_limited", "n_server_error", "n_timeout")]
    return cur.groupBy("hour").agg(*sums, F.count_distinct("norad_cat_id").alias("n_objects"))


class PairMaintainer:
    """Keeps a cleaned history and the rows that depend on each set's predecessor.

    ``history/`` is a log of the landed rows of every batch; ``pairs/`` an
    upsert log of one row per (norad_id, epoch) with a predecessor.  Each
    micro-batch recomputes the pairs of the sets it brings and of their
    successors.  It re-reads only the days it touches and the nearest
    non-empty day before and after each of them, so a frequently updated
    object costs a few days of history per batch, not its whole history.
    """

    def __init__(self, spark: SparkSession, path: str, propagate: bool, bucket_us: int = DEFAULT_BUCKET_US,
                 object_slices: int = 16):
        self.spark = spark
        self.path = path
        self.propagate = propagate
        self.bucket_us = bucket_us
        self.object_slices = object_slices

    def _slice(self, col: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.object_slices)).cast("int")

    def _bucket(self, ts: str) -> F.Column:
        return F.floor(ntz_micros(parse_iso_ntz(ts)) / F.lit(self.bucket_us)).cast("long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The history log is sliced by an object hash, so a batch reads only
        # the slices of the objects it touches.
        write_batch(batch.select(*STORED_COLUMNS, self._slice("norad_cat_id").alias("_slice")), f"{self.path}/history",
                    batch_id, ("_slice",))
        log = self.spark.read.parquet(f"{self.path}/history").where(F.col("batch_id") <= batch_id)
        # Of the first batch every set is new, and there is nothing to look up.
        first = not log.where(F.col("batch_id") < batch_id).take(1)
        landed = F.struct("gp_id", F.col("landed_at").isNull(), "landed_at")
        extra = {"landed_at": F.min_by("landed_at", landed)} | ({} if first else {"touched": F.max("batch_id") == batch_id})
        hist = clean_history(log if first else self._near(log, batch_id), PAIRING_INPUT_COLUMNS, self.bucket_us,
                             ["landed_at", "batch_id"], extra)
        if self.propagate:
            hit = paired_sets(hist, keep=list(extra))
        else:
            hit = attach_previous(hist.select("norad_id", "epoch", "gp_id", "_bucket", *extra), ["gp_id", *extra])
        if not first:
            hit = materialize(hit).where(F.col("touched") | F.col("prev_touched"))
        if self.propagate:
            out = residuals_from_pairs(hit, keep=["landed_at"]).select(*RESIDUAL_COLUMNS, "gp_id", "landed_at")
        else:
            out = hit.select("norad_id", "epoch", "prev_epoch", "gp_id",
                             seconds_between("prev_epoch", "epoch").alias("gap_s"), "landed_at")
        write_batch(out, f"{self.path}/pairs", batch_id)

    def _near(self, log: DataFrame, batch_id: int) -> DataFrame:
        """Landed rows of the days that the batch touches and of the nearest non-empty days around them."""
        log = log.withColumn("_day", self._bucket("epoch"))
        touched_days = (log.where(F.col("batch_id") == batch_id).select(F.col("norad_cat_id").alias("norad_id"), "_day")
                        .where(F.col("_day").isNotNull()).distinct())
        objects = touched_days.select(F.col("norad_id").alias("norad_cat_id")).distinct()
        slices = [r["s"] for r in objects.select(self._slice("norad_cat_id").alias("s")).distinct().collect()]
        mine = log.where(F.col("_slice").isin(slices)).join(broadcast_if_small(objects), "norad_cat_id", "left_semi")
        # Non-empty days of the touched objects: one row per (object, day).
        days = mine.select(F.col("norad_cat_id").alias("norad_id"), "_day").where(F.col("_day").isNotNull()).distinct()
        w = Window.partitionBy("norad_id").orderBy("_day")
        around = days.select("norad_id", "_day", F.lag("_day").over(w).alias("_before"),
                             F.lead("_day").over(w).alias("_after"))
        near = around.join(touched_days, ["norad_id", "_day"], "left_semi").select(
            F.col("norad_id").alias("norad_cat_id"), F.explode(F.array("_day", "_before", "_after")).alias("_day")
        ).where(F.col("_day").isNotNull()).distinct()
        return mine.join(broadcast_if_small(near), ["norad_cat_id", "_day"], "left_semi")


def _maintain_pairs(spark: SparkSession, base: str, job: str, propagate: bool, max_files: int | None = None) -> str:
    path = log_path(spark, job, base)
    stream = read_stream(spark, base, "element_sets", max_files)
    writer = stream.writeStream.foreachBatch(PairMaintainer(spark, path, propagate))
    run_available(writer, f"{path}/checkpoint")
    return path


RESIDUAL_SCHEMA = (
    "norad_id bigint, epoch timestamp_ntz, prev_epoch timestamp_ntz, gap_s double, err_x_km double, "
    "err_y_km double, err_z_km double, err_cross_km double, err_along_km double, err_radial_km double, "
    "pos_err_km double, vel_err_km_s double, pred_x_km double, pred_y_km double, pred_z_km double, "
    "x_km double, y_km double, z_km double, status int, prev_status int, gp_id bigint, landed_at timestamp_ntz"
)


def maintained_residuals(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Residuals kept current by the element-set stream, with the landing time of each current set."""
    path = _maintain_pairs(spark, base, "residuals", True, max_files)
    return read_latest(spark, f"{path}/pairs", ["norad_id", "epoch"], RESIDUAL_SCHEMA)


def stream_residuals(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Tracking residuals maintained as sets land; a late set corrects its successor."""
    return maintained_residuals(spark, base, max_files).select(*RESIDUAL_COLUMNS)


def stream_daily_error_stats(spark: SparkSession, base: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per object and epoch day: on-time and late residuals, error statistics of on-time ones.

    A residual is late when its current set first landed more than
    ``late_after_s`` seconds after its epoch; late rows are counted but
    left out of the statistics.
    """
    res = maintained_residuals(spark, base)
    late = seconds_between("epoch", "landed_at") > F.lit(float(late_after_s))
    on_time_err = F.when(~late, F.col("pos_err_km"))
    return res.groupBy("norad_id", F.col("epoch").cast("date").alias("day")).agg(
        F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late"),
        F.avg(on_time_err).alias("mean_pos_err_km"), F.max(on_time_err).alias("max_pos_err_km"),
    )


def stream_update_gap_alerts(spark: SparkSession, base: str, max_gap_h: float = 72,
                             max_files: int | None = None) -> DataFrame:
    """Open alerts: gaps longer than ``max_gap_h`` hours; a gap split by a late set is retracted."""
    path = _maintain_pairs(spark, base, "gaps", False, max_files)
    pairs = read_latest(spark, f"{path}/pairs", ["norad_id", "epoch"],
                        "norad_id bigint, epoch timestamp_ntz, prev_epoch timestamp_ntz, gp_id bigint, "
                        "gap_s double, landed_at timestamp_ntz")
    return pairs.where(F.col("gap_s") > F.lit(float(max_gap_h) * 3600)).select("norad_id", "prev_epoch", "epoch", "gap_s")


def gap_alert_events(spark: SparkSession, base: str, max_gap_h: float = 72, max_files: int | None = None) -> DataFrame:
    """Every alert as it was raised and, where a late set split its gap, retracted, with the landing date that did so."""
    path = log_path(spark, f"gap_events-{max_gap_h:g}h", base)
    log = GapAlertLog(spark, path, max_gap_h)
    run_available(read_stream(spark, base, "element_sets", max_files).writeStream.foreachBatch(log), f"{path}/checkpoint")
    return log.events()
