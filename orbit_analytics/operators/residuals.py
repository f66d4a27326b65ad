"""Decoding, propagation and tracking residuals of element sets.

The residual of a consecutive pair of an object's element sets measures
how far the older set's prediction lands from the newer set, both
evaluated at the epoch written in the newer set's lines.  Each set is
decoded once; its predecessor's decoded elements travel with it through
the skew-safe pairing of :mod:`.pairing`, and both predictions are staged
column expressions (:mod:`..functions.sgp4`), so the whole job is one
scan, one dedup aggregate, the pairing exchange and code-generated math.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sgp4, sgp4_arrow, vectors as V
from ..functions.timecols import micros_to_ntz, seconds_between
from ..functions.tle import with_decoded
from .pairing import DEFAULT_BUCKET_US, attach_previous

ELEMENTS = [
    "mean_motion_rev_day", "eccentricity", "inclination_deg", "raan_deg",
    "argp_deg", "mean_anomaly_deg", "tle_bstar", "valid", "tle_epoch_us",
]

DECODED_COLUMNS = [
    "norad_id", "epoch", "tle_epoch", "ndot_half", "bstar", "inclination_deg", "raan_deg",
    "eccentricity", "argp_deg", "mean_anomaly_deg", "mean_motion_rev_day", "rev_number", "valid",
]

# History columns the residual jobs read.
PAIRING_INPUT_COLUMNS = ["norad_id", "epoch", "gp_id", "cospar_id", "rcs_size", "eccentricity", "bstar",
                         "tle_line1", "tle_line2"]

RESIDUAL_COLUMNS = [
    "norad_id", "epoch", "prev_epoch", "gap_s",
    "err_x_km", "err_y_km", "err_z_km", "err_cross_km", "err_along_km", "err_radial_km",
    "pos_err_km", "vel_err_km_s", "pred_x_km", "pred_y_km", "pred_z_km",
    "x_km", "y_km", "z_km", "status", "prev_status",
]

MICROS_PER_MINUTE = 60_000_000.0


def decoded_sets(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """History rows with decoded element-line fields, a validity flag and the columns in ``keep``.

    The element values come from the lines themselves (``tle_bstar``,
    ``eccentricity`` ...), since the lines are what the model is fitted to.
    """
    base = history.select(
        "norad_id", "epoch", "gp_id",
        F.col("eccentricity").alias("hist_eccentricity"),
        F.col("bstar").alias("hist_bstar"),
        "cospar_id", "rcs_size", "tle_line1", "tle_line2",
        *[c for c in ("_bucket",) if c in history.columns], *keep,
    )
    return with_decoded(base)


def decode_elements(history: DataFrame) -> DataFrame:
    """Typed fields of every element set: epoch, elements and validity."""
    return decoded_sets(history).withColumn("bstar", F.col("tle_bstar")).select(*DECODED_COLUMNS)


ENGINES = ("arrow", "columns")


def _propagate(df: DataFrame, prefix: str, tsince, out_prefix: str, valid: str | None = None,
               engine: str = "arrow") -> DataFrame:
    """Add the state of the ``prefix`` element set ``tsince`` minutes after its epoch.

    ``engine="arrow"`` (default) evaluates the model on Arrow batches with
    NumPy; ``engine="columns"`` builds it from built-in column expressions,
    which stays in the JVM but makes query planning slow.
    """
    if engine == "arrow":
        st = sgp4_arrow.state_struct(
            F.col(f"{prefix}mean_motion_rev_day"), F.col(f"{prefix}eccentricity"),
            F.col(f"{prefix}inclination_deg"), F.col(f"{prefix}raan_deg"), F.col(f"{prefix}argp_deg"),
            F.col(f"{prefix}mean_anomaly_deg"), F.col(f"{prefix}tle_bstar"),
            tsince, F.col(valid or f"{prefix}valid"),
        )
        tmp = f"_{out_prefix}state"
        out = df.withColumn(tmp, st)
        return out.withColumns({f"{out_prefix}{c}": F.col(f"{tmp}.{c}")
                                for c in sgp4.STATE_COLUMNS + ["status"]}).drop(tmp)
    if engine != "columns":
        raise ValueError(f"unknown engine {engine!r}; use one of {ENGINES}")
    return sgp4.propagate(
        df,
        mean_motion_rev_day=f"{prefix}mean_motion_rev_day",
        eccentricity=f"{prefix}eccentricity",
        inclination_deg=f"{prefix}inclination_deg",
        raan_deg=f"{prefix}raan_deg",
        argp_deg=f"{prefix}argp_deg",
        mean_anomaly_deg=f"{prefix}mean_anomaly_deg",
        bstar=f"{prefix}tle_bstar",
        valid=valid or f"{prefix}valid",
        tsince_min=tsince,
        out_prefix=out_prefix,
    )


def propagate_states(history: DataFrame, offsets_min: Sequence[int] = (0, 720, 1440),
                     *, engine: str = "arrow") -> DataFrame:
    """Each set's state at its own epoch plus each offset, with a status."""
    sets = decoded_sets(history).withColumn(
        "offset_min", F.explode(F.array(*[F.lit(int(o)) for o in offsets_min]))
    )
    out = _propagate(sets, "", F.col("offset_min").cast("double"), "", engine=engine)
    return out.select("norad_id", "epoch", "offset_min", *sgp4.STATE_COLUMNS, "status")


def paired_sets(history: DataFrame, *, bucket_us: int = DEFAULT_BUCKET_US, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded element sets with their predecessor's decoded elements, and columns in ``keep``, attached."""
    sets = decoded_sets(history, keep)
    return attach_previous(sets, [*ELEMENTS, "gp_id", *keep], bucket_us=bucket_us)


def residual_rows(history: DataFrame, *, bucket_us: int = DEFAULT_BUCKET_US, engine: str = "arrow") -> DataFrame:
    """Tracking residuals with the current row's descriptive columns.

    Every row with a predecessor gives one row; a failed prediction of
    either set nulls the measures but keeps the row and its statuses.
    """
    return residuals_from_pairs(paired_sets(history, bucket_us=bucket_us), engine=engine)


def own_states(sets: DataFrame, *, engine: str = "arrow") -> DataFrame:
    """Decoded element sets with their state at their own epoch, in columns named ``cur_``."""
    return _propagate(sets, "", F.lit(0.0), "cur_", engine=engine)


def residuals_from_pairs(paired: DataFrame, *, engine: str = "arrow", keep: Sequence[str] = ()) -> DataFrame:
    """Residual measures of already paired sets (see :func:`paired_sets`), and their columns in ``keep``."""
    tsince = (F.col("tle_epoch_us") - F.col("prev_tle_epoch_us")) / F.lit(MICROS_PER_MINUTE)
    paired = paired.withColumn("_prev_ok", F.col("prev_valid") & F.col("tle_epoch_us").isNotNull())
    cur = own_states(paired, engine=engine)
    both = _propagate(cur, "prev_", tsince, "sim_", valid="_prev_ok", engine=engine)

    r = V.vec("cur_")
    v = V.vec("cur_", ("vx_km_s", "vy_km_s", "vz_km_s"))
    rp = V.vec("sim_")
    vp = V.vec("sim_", ("vx_km_s", "vy_km_s", "vz_km_s"))
    err = V.sub(r, rp)
    n = V.cross(r, v)
    n_hat = V.scale(n, V.norm(n))
    staged = both.withColumns({
        "err_x_km": err[0], "err_y_km": err[1], "err_z_km": err[2],
        "_nx": n_hat[0], "_ny": n_hat[1], "_nz": n_hat[2],
        "_rn": V.norm(r),
        "vel_err_km_s": V.norm(V.sub(v, vp)),
    })
    e = V.vec("err_", ("x_km", "y_km", "z_km"))
    nh = (F.col("_nx"), F.col("_ny"), F.col("_nz"))
    t = V.cross(nh, r)
    staged = staged.withColumns({"_tx": t[0], "_ty": t[1], "_tz": t[2]})
    th = (F.col("_tx"), F.col("_ty"), F.col("_tz"))
    both_ok = (F.col("cur_status") == 0) & (F.col("sim_status") == 0)
    measures = {
        "err_x_km": F.col("err_x_km"), "err_y_km": F.col("err_y_km"), "err_z_km": F.col("err_z_km"),
        "err_cross_km": V.dot(e, nh),
        "err_along_km": F.try_divide(V.dot(e, th), V.norm(th)),
        "err_radial_km": F.try_divide(V.dot(e, r), F.col("_rn")),
        "pos_err_km": V.norm(e),
        "vel_err_km_s": F.col("vel_err_km_s"),
        "pred_x_km": F.col("sim_x_km"), "pred_y_km": F.col("sim_y_km"), "pred_z_km": F.col("sim_z_km"),
        "x_km": F.col("cur_x_km"), "y_km": F.col("cur_y_km"), "z_km": F.col("cur_z_km"),
    }
    return staged.select(
        "norad_id", "epoch", "prev_epoch",
        seconds_between("prev_epoch", "epoch").alias("gap_s"),
        *[F.when(both_ok, c).alias(name) for name, c in measures.items()],
        F.col("cur_status").alias("status"), F.col("sim_status").alias("prev_status"),
        "gp_id", "prev_gp_id", "cospar_id", "rcs_size",
        F.col("hist_bstar").alias("bstar"), F.col("hist_eccentricity").alias("eccentricity"),
        micros_to_ntz(F.col("tle_epoch_us")).alias("tle_epoch"), *keep,
    )


def tracking_residuals(history: DataFrame, *, bucket_us: int = DEFAULT_BUCKET_US,
                       engine: str = "arrow") -> DataFrame:
    """The residual of every consecutive pair of an object's element sets."""
    return residual_rows(history, bucket_us=bucket_us, engine=engine).select(*RESIDUAL_COLUMNS)


def propagation_failures(residuals: DataFrame) -> DataFrame:
    """Residual rows and objects per (status, prev_status) pair."""
    return residuals.groupBy("status", "prev_status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("norad_id").alias("n_objects")
    )
