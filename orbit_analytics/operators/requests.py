"""Run requests: validation, the objects each one asks for, and bookkeeping.

Requests, catalogue payloads, the ignore list, download attempts and
stored-file records all grow with the number of objects and launches, not
with the element-set history, so these jobs are small shuffles.  The
request-to-object table they produce is what the history joins against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_KEY = ["launch_id", "window_start", "window_end"]


def request_validation(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Status of every request: 'ok', 'repeat' or 'rejected' with a reason.

    A request is rejected when its window is empty or reversed, or when no
    catalogued payload belongs to its launch.  Among valid requests with the
    same launch and window, the smallest request id is 'ok' and the others
    are repeats.
    """
    launches = catalogue.select("launch_id").distinct().withColumn("_known", F.lit(True))
    checked = requests.join(launches, "launch_id", "left")
    reason = (
        F.when(F.col("window_end") <= F.col("window_start"), F.lit("empty_window"))
        .when(F.col("_known").isNull(), F.lit("unknown_launch"))
    )
    checked = checked.withColumn("reason", reason)
    first = F.min(F.when(F.col("reason").isNull(), F.col("request_id"))).over(Window.partitionBy(*REQUEST_KEY))
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("request_id") > first, F.lit("repeat"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("request_id", status.alias("status"), "reason")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose window is not empty (start strictly before end)."""
    return requests.where(F.col("window_start") < F.col("window_end"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Valid requests, repeats of the same launch and window merged.

    Each merged group keeps the smallest request id and its other columns,
    and is forced when any of its requests is.
    """
    valid = valid_requests(requests)
    cols = [c for c in valid.columns if c not in REQUEST_KEY and c != "request_id"]
    best = valid.groupBy(*REQUEST_KEY).agg(
        F.min_by(F.struct("request_id", *cols), F.col("request_id")).alias("_r"),
        *[F.max(c).alias(c) for c in cols if c == "force_regen"]
    )
    return best.select(F.col("_r.request_id").alias("request_id"), *REQUEST_KEY,
                       *[F.col(c if c == "force_regen" else f"_r.{c}").alias(c) for c in cols])


def ignored_ids(ignore_list: DataFrame) -> DataFrame:
    """Distinct ignore-listed catalogue numbers as ``norad_id``."""
    return (ignore_list.select(F.col("norad_cat_id").alias("norad_id"))
            .where(F.col("norad_id").isNotNull()).distinct())


def request_objects(requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame | None = None) -> DataFrame:
    """One row per (request, payload of its launch), ignored objects left out.

    Columns: the request's columns plus ``norad_id``.  Requests naming an
    uncatalogued launch give no rows.
    """
    members = catalogue.select("launch_id", "norad_id")
    if ignore_list is not None:
        members = members.join(ignored_ids(ignore_list), "norad_id", "left_anti")
    return requests.join(members, "launch_id", "inner")


def object_budget(requests: DataFrame, catalogue: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct payloads asked for per run and launch, with run totals.

    Counted before the ignore list, with a launch asked for twice counted
    once.  ``over_limit`` flags every row of a run whose total exceeds
    ``limit`` (never when ``limit`` is None).
    """
    asked = valid_requests(requests).select("run_name", "launch_id").distinct()
    members = catalogue.select("launch_id", "norad_id")
    objs = asked.join(members, "launch_id", "left")
    counted = (
        objs.rollup("run_name", "launch_id")
        .agg(F.count_distinct("norad_id").alias("n_objects"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
    )
    totals = counted.where(F.col("_g") == 1).select("run_name", F.col("n_objects").alias("_total"))
    over = F.lit(False) if limit is None else (F.col("_total") > F.lit(int(limit)))
    return counted.join(totals, "run_name").select(
        "run_name", "launch_id", F.col("n_objects").cast("long").alias("n_objects"), over.alias("over_limit")
    )


def load_report(requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Outcome of every requested object's history download.

    'ignored', 'not_attempted', 'loaded' (some attempt returned a body),
    'empty' (a 200 without a body) or 'failed'.
    """
    objs = request_objects(requests.select("request_id", "launch_id"), catalogue)
    ok_body = (F.col("http_status") == 200) & (F.col("body_bytes") > 2)
    attempts = fetch_log.groupBy(F.col("request_id"), F.col("norad_cat_id").alias("norad_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("http_status", "error"), F.col("attempt_id")).alias("_last"),
        F.max(ok_body.cast("int")).alias("_loaded"),
        F.max((F.col("http_status") == 200).cast("int")).alias("_any200"),
        F.max_by(F.col("rows_returned"), F.when(ok_body, F.col("attempt_id"))).alias("rows_returned"),
    )
    ign = ignored_ids(ignore_list).withColumn("_ignored", F.lit(True))
    joined = objs.join(attempts, ["request_id", "norad_id"], "left").join(ign, "norad_id", "left")
    outcome = (
        F.when(F.col("_ignored").isNotNull(), F.lit("ignored"))
        .when(F.col("attempts").isNull(), F.lit("not_attempted"))
        .when(F.col("_loaded") == 1, F.lit("loaded"))
        .when(F.col("_any200") == 1, F.lit("empty"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        "request_id", "norad_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
        outcome.alias("outcome"),
        "rows_returned",
    )


def incremental_refresh(requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame,
                        stored_files: DataFrame) -> DataFrame:
    """Per valid request and object: is it covered by a stored file, and what to do.

    ``covered`` when some stored file of the object spans the whole request
    window; ``action`` is 'compute' for forced requests or uncovered
    objects, else 'skip'.
    """
    objs = request_objects(valid_requests(requests), catalogue, ignore_list)
    files = stored_files.select(
        F.col("norad_cat_id").alias("norad_id"), "file_id",
        F.col("window_start").alias("_fs"), F.col("window_end").alias("_fe"),
    )
    cover = (
        objs.select("request_id", "norad_id", "window_start", "window_end")
        .join(files, "norad_id")
        .where((F.col("_fs") <= F.col("window_start")) & (F.col("_fe") >= F.col("window_end")))
        .groupBy("request_id", "norad_id").agg(F.max("file_id").alias("stored_file_id"))
    )
    out = objs.join(cover, ["request_id", "norad_id"], "left")
    covered = F.col("stored_file_id").isNotNull()
    action = F.when(F.col("force_regen") | ~covered, F.lit("compute")).otherwise(F.lit("skip"))
    return out.select("request_id", "norad_id", covered.alias("covered"), "stored_file_id", action.alias("action"))
