"""Data dictionary of a table: column, position, type, unit, description, sample value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Units and descriptions of the observation columns.
COLUMN_NOTES: dict[str, tuple[str | None, str]] = {
    "request_id": (None, "run request the row was computed for"),
    "run_name": (None, "analysis run of the request"),
    "launch_id": (None, "launch of the object, YYYY-NNN"),
    "norad_id": (None, "catalogue number of the object"),
    "epoch": ("UTC", "epoch of the current element set"),
    "prev_epoch": ("UTC", "epoch of the previous element set"),
    "gap_s": ("s", "time since the previous element set"),
    "err_x_km": ("km", "position error along TEME x, current minus predicted"),
    "err_y_km": ("km", "position error along TEME y"),
    "err_z_km": ("km", "position error along TEME z"),
    "err_cross_km": ("km", "position error across the orbit plane"),
    "err_along_km": ("km", "position error along the track"),
    "err_radial_km": ("km", "position error along the radius"),
    "pos_err_km": ("km", "length of the position error"),
    "vel_err_km_s": ("km/s", "length of the velocity error"),
    "pred_x_km": ("km", "x predicted by the previous element set"),
    "pred_y_km": ("km", "y predicted by the previous element set"),
    "pred_z_km": ("km", "z predicted by the previous element set"),
    "x_km": ("km", "x of the current element set at its epoch"),
    "y_km": ("km", "y of the current element set at its epoch"),
    "z_km": ("km", "z of the current element set at its epoch"),
    "status": (None, "prediction status of the current set, 0 on success"),
    "prev_status": (None, "prediction status of the previous set, 0 on success"),
    "cospar_id": (None, "international designator"),
    "rcs_size": (None, "radar cross-section class"),
    "bstar": ("1/earth radii", "drag term"),
    "eccentricity": (None, "orbit eccentricity"),
    "name": (None, "catalogue name"),
    "shape": (None, "shape and appendages"),
    "mass_kg": ("kg", "mass"),
    "width_m": ("m", "width"),
    "height_m": ("m", "height"),
    "depth_m": ("m", "depth"),
    "area_avg_m2": ("m2", "average cross-section"),
    "area_max_m2": ("m2", "largest cross-section"),
    "area_min_m2": ("m2", "smallest cross-section"),
    "span_m": ("m", "largest extent"),
    "antennas": (None, "number of antennas"),
    "panels": (None, "number of solar panels"),
    "rods": (None, "number of rods"),
    "volume_m3": ("m3", "box volume"),
    "radius_km": ("km", "distance from the earth's centre"),
}

#: Place of the row that sample values come from, counted from 0.
SAMPLE_POSITION = 10

_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("description", T.StringType()),
])


def data_dictionary(df: DataFrame, order: list[str], sample_position: int = SAMPLE_POSITION) -> DataFrame:
    """One row per column of ``df`` with a sample value from the row at ``sample_position``.

    The sample row is found by a top-k sort (the first ``sample_position
    + 1`` rows in ``order``), never by a full sort into one task.
    """
    fields = df.schema.fields
    meta = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString(), *COLUMN_NOTES.get(f.name, (None, f.name))) for i, f in enumerate(fields)],
        _SCHEMA,
    )
    sample = df.orderBy(*order).offset(sample_position).limit(1)
    values = sample.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("sample_value"))
        for f in fields
    ])))
    return meta.join(values, "column_name", "left").select(
        "column_name", "position", "data_type", "unit", "description", "sample_value")
