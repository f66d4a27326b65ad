"""Planning history downloads, and going on when some of them fail."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small
from ..session import materialize
from .observations import build_residuals
from .requests import REQUEST_KEY, incremental_refresh, load_report, request_objects, request_validation, valid_requests

_IN_TASK = (1 << 33) - 1


def numbered(rows: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ascending ``order``, without gaps.

    Rows are dealt out by ranges and counted inside each; a range starts where
    the sizes of those before it add up to, so no task orders the whole table.
    """
    own = F.monotonically_increasing_id()  # a task's number and the row's place in it
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", own))
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    position = F.col("_first") + F.col("_place").bitwiseAND(F.lit(_IN_TASK)) + 1
    return placed.join(F.broadcast(first), "_range").withColumn(name, position).drop("_range", "_place", "_first")


def fetch_schedule(requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame, stored_files: DataFrame, limit: int = 300) -> DataFrame:
    """Spread the downloads still needed over hours of at most ``limit`` each, oldest requests first.

    A download is an object and window of a launch that some request needs
    computed; repeated requests share it.
    """
    valid = valid_requests(requests)
    asked = valid.groupBy(*REQUEST_KEY).agg(F.min("requested_at").alias("requested_at"))
    needed = incremental_refresh(requests, catalogue, ignore_list, stored_files).where("action = 'compute'").select("request_id", "norad_id")
    downloads = needed.join(valid.select("request_id", *REQUEST_KEY), "request_id").select(*REQUEST_KEY, "norad_id").distinct()
    placed = numbered(downloads.join(asked, REQUEST_KEY), ["requested_at", *REQUEST_KEY, "norad_id"])
    return placed.select(*REQUEST_KEY, "norad_id", "requested_at", "position", F.floor((F.col("position") - 1) / F.lit(limit)).alias("hour"))


class Screened(NamedTuple):
    """Objects that failed some request, and the residuals of each request without the objects that failed it."""

    candidates: DataFrame
    residuals: DataFrame


def screen_failures(history: DataFrame, requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame, fetch_log: DataFrame) -> Screened:
    """Find the objects whose download or propagation failed, as candidates for the ignore list.

    Only requests that are valid and no repeats count.  An object fails one by
    its download if that failed or came back empty, else by propagation if any
    of its residuals there has a failed prediction.  Residuals are computed
    once for both results.
    """
    usable = request_validation(requests, catalogue).where("status = 'ok'").select("request_id")
    requests = requests.join(usable, "request_id", "left_semi")
    residuals = materialize(build_residuals(history, requests, catalogue, ignore_list))
    asked = request_objects(requests.select("request_id", "launch_id"), catalogue, ignore_list).select("request_id", "norad_id")
    loaded = load_report(requests, catalogue, ignore_list, fetch_log).select("request_id", "norad_id", "outcome")
    counts = residuals.groupBy("request_id", "norad_id").agg(F.count("*").alias("rows"), F.count_if(F.expr("status != 0 or prev_status != 0")).alias("failed"))
    download = F.coalesce(F.col("outcome").isin("failed", "empty"), F.lit(False))
    judged = materialize(asked.join(loaded, ["request_id", "norad_id"], "left").join(counts, ["request_id", "norad_id"], "left")
                         .withColumn("by_download", download)
                         .withColumn("by_propagation", ~download & (F.coalesce("failed", F.lit(0)) > 0)))
    candidates = judged.groupBy("norad_id").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("by_download")).alias("n_download"), F.count_if(F.col("by_propagation")).alias("n_propagation"),
        F.try_divide(F.sum("failed").cast("double"), F.sum("rows").cast("double")).alias("failed_share")).where("n_download + n_propagation > 0")
    failed = judged.where("by_download or by_propagation").select("request_id", "norad_id")
    return Screened(candidates, residuals.join(broadcast_if_small(failed), ["request_id", "norad_id"], "left_anti"))
