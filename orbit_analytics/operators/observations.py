"""Per-request residuals and the wide observation table.

Residuals are computed once per object over the union of the windows its
requests ask for, then handed to each request whose window holds both
ends of the pair.  Filtering an object's history to a window keeps its
epochs contiguous, so a pair consecutive inside the window is consecutive
in the whole history: the per-request answer equals the shared one
restricted to the window, and an object asked for by many requests is
propagated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import parse_iso_ntz
from ..plans.sizing import broadcast_if_small
from .residuals import RESIDUAL_COLUMNS, residual_rows
from .requests import distinct_requests, request_objects

BUILD_RESIDUAL_COLUMNS = ["request_id", "launch_id", *RESIDUAL_COLUMNS]

CATALOGUE_ATTRIBUTES = [
    "name", "shape", "mass_kg", "width_m", "height_m", "depth_m", "area_avg_m2", "area_max_m2",
    "area_min_m2", "span_m", "antennas", "panels", "rods", "volume_m3",
]

OBSERVATION_COLUMNS = [
    "request_id", "run_name", "launch_id", *RESIDUAL_COLUMNS[:],
    "cospar_id", "rcs_size", "bstar", "eccentricity", *CATALOGUE_ATTRIBUTES, "radius_km",
]
OBSERVATION_COLUMNS.remove("norad_id")
OBSERVATION_COLUMNS.insert(3, "norad_id")


def requested_objects(requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame) -> DataFrame:
    """Merged valid requests and their payloads: request_id, run_name, launch_id, norad_id, window."""
    reqs = distinct_requests(requests).select("request_id", "run_name", "launch_id", "window_start", "window_end")
    return request_objects(reqs, catalogue, ignore_list)


def envelopes(objects: DataFrame) -> DataFrame:
    """Earliest start and latest end of each object's windows; broadcast where its size allows."""
    return broadcast_if_small(objects.groupBy("norad_id").agg(F.min("window_start").alias("_lo"), F.max("window_end").alias("_hi")))


def landed_in_windows(element_sets: DataFrame, objects: DataFrame) -> DataFrame:
    """The landed rows that some window of ``objects`` asks for, picked before the history is shuffled.

    Rows of the same object and epoch stay together, so cleaning the rest
    chooses among the same rows as cleaning everything.
    """
    epoch = parse_iso_ntz("epoch")
    env = envelopes(objects).withColumnRenamed("norad_id", "_asked")
    landed = element_sets.join(env, F.col("norad_cat_id") == F.col("_asked"))
    return landed.where((epoch > F.col("_lo")) & (epoch < F.col("_hi"))).select(element_sets.columns)


def windowed_history(history: DataFrame, objects: DataFrame) -> DataFrame:
    """History of requested objects inside the envelope of their windows."""
    return (history.join(envelopes(objects), "norad_id")
            .where((F.col("epoch") > F.col("_lo")) & (F.col("epoch") < F.col("_hi")))
            .drop("_lo", "_hi"))


def request_residuals(history: DataFrame, objects: DataFrame, *, engine: str = "arrow") -> DataFrame:
    """Residual rows of every requested object inside each request window.

    Columns: request_id, run_name, launch_id and all of :func:`residual_rows`.
    """
    shared = residual_rows(windowed_history(history, objects), engine=engine)
    objs = broadcast_if_small(objects.select("request_id", "run_name", "launch_id", "norad_id",
                                             "window_start", "window_end"))
    joined = shared.join(objs, "norad_id").where(
        (F.col("prev_epoch") > F.col("window_start")) & (F.col("epoch") < F.col("window_end"))
    )
    return joined.drop("window_start", "window_end")


def build_residuals(history: DataFrame, requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame,
                    *, engine: str = "arrow") -> DataFrame:
    """Tracking residuals per merged request and requested payload, inside its window."""
    objects = requested_objects(requests, catalogue, ignore_list)
    return request_residuals(history, objects, engine=engine).select(*BUILD_RESIDUAL_COLUMNS)


def join_catalogue(residuals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Residual rows with their object's catalogue attributes.

    Matched on catalogue number and designator; a null designator on either
    side matches nothing.  The catalogue has one row per object, so it is
    broadcast when its size allows and never duplicates residual rows.
    """
    cat = catalogue.select(F.col("norad_id").alias("_cat_norad"), F.col("cospar_id").alias("_cat_cospar"),
                           *CATALOGUE_ATTRIBUTES)
    joined = residuals.join(
        broadcast_if_small(cat),
        (F.col("norad_id") == F.col("_cat_norad")) & (F.col("cospar_id") == F.col("_cat_cospar")),
        "inner",
    ).drop("_cat_norad", "_cat_cospar")
    radius = F.when(F.col("status") == 0, F.sqrt(F.col("x_km") ** 2 + F.col("y_km") ** 2 + F.col("z_km") ** 2))
    return joined.withColumn("radius_km", radius)


def launch_observations(history: DataFrame, requests: DataFrame, catalogue: DataFrame, ignore_list: DataFrame,
                        *, engine: str = "arrow") -> DataFrame:
    """The wide observation table: per-request residuals with catalogue attributes."""
    objects = requested_objects(requests, catalogue, ignore_list)
    res = request_residuals(history, objects, engine=engine)
    return join_catalogue(res, catalogue).select(*OBSERVATION_COLUMNS)


def unmatched_objects(residuals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Residual objects and designators that find no catalogue match, with row counts."""
    cat = catalogue.select(F.col("norad_id").alias("_cat_norad"), F.col("cospar_id").alias("_cat_cospar"))
    matched = (F.col("norad_id") == F.col("_cat_norad")) & (F.col("cospar_id") == F.col("_cat_cospar"))
    return (residuals.join(cat, matched, "left_anti")
            .groupBy("norad_id", "cospar_id").agg(F.count(F.lit(1)).alias("n_rows")))


def designator_mismatches(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """History groups (object, designator) that the catalogue join would drop, with a reason."""
    groups = history.groupBy("norad_id", F.col("cospar_id").alias("hist_cospar_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch")
    )
    cat = catalogue.select("norad_id", F.col("cospar_id").alias("catalogue_cospar_id"), F.lit(True).alias("_known"))
    joined = groups.join(broadcast_if_small(cat), "norad_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("uncatalogued"))
        .when(F.col("hist_cospar_id").isNull(), F.lit("null_designator"))
        .when(~F.col("hist_cospar_id").eqNullSafe(F.col("catalogue_cospar_id")), F.lit("mismatch"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "norad_id", "hist_cospar_id", "catalogue_cospar_id", "reason", "n_rows", "first_epoch", "last_epoch"
    )
