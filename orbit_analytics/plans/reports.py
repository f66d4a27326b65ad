"""Report tables: the population profile, the broad-preset analysis and the data tables.

Each report is one long table whose ``section`` column names the part of
the report a row belongs to, so a report is a single DataFrame that can
be stored or rendered as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distributions as D
from ..operators import population as P
from ..operators import quality as Q
from ..sources.catalogue import CATALOGUE_COLUMNS
from ..sources.dictionary import SAMPLE_POSITION, data_dictionary
from ..operators.residuals import RESIDUAL_COLUMNS, paired_sets, residuals_from_pairs
from ..session import materialize
from .sizing import scalar_row
from .store import Store

PROFILE_SCHEMA = ("section string, band_set string, band string, parent string, n_objects bigint, n_rows bigint, "
                  "mean_pos_err_km double, max_pos_err_km double, mean_radius_km double")

# Object classes: band set -> value of the per-object profile it classifies.
OBJECT_CLASSES = {
    "mass_objects": "max_mass_kg", "volume_objects": "max_volume_m3",
    "area_objects": "max_area_avg_m2", "id_ranges": "norad_id",
}
# Observation bands: band set -> observation column it classifies.
OBSERVATION_BANDS = {"mass": "mass_kg", "volume": "volume_m3", "area": "area_avg_m2"}


def _profile_row(df: DataFrame, **cols) -> DataFrame:
    names = ["section", "band_set", "band", "parent", "n_objects", "n_rows",
             "mean_pos_err_km", "max_pos_err_km", "mean_radius_km"]
    types = dict(x.split(" ") for x in PROFILE_SCHEMA.split(", "))
    return df.select(*[(cols[n] if n in cols else F.lit(None)).cast(types[n]).alias(n) for n in names])


def population_profile(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    """Strict-preset population: object classes, roll-up and per-band error and radius.

    Sections: ``object_class`` (objects per class of their largest value),
    ``volume_rollup`` (coarse volume classes and total) and
    ``observation_band`` (rows, mean and worst error, mean radius per band).
    """
    # Written once to the checkpoint folder: every section below reads it.
    obs = materialize(Q.apply_preset(Store(spark, base).run_observations(run), "strict"))
    prof = P.object_profile(obs)
    parts = []
    for band_set, value in OBJECT_CLASSES.items():
        counts = P.band_counts(prof, value, band_set, "n_objects")
        parts.append(_profile_row(counts, section=F.lit("object_class"), band_set=F.lit(band_set),
                                  band=F.col("band"), n_objects=F.col("n_objects")))
    vol = P.band_counts(prof, "max_volume_m3", "volume_objects", "n_objects").select("band", "n_objects")
    roll = P.band_rollup(vol)
    parts.append(_profile_row(roll, section=F.lit("volume_rollup"), band_set=F.col("level"), band=F.col("band"),
                              parent=F.col("parent"), n_objects=F.col("n_objects")))
    cols = obs.select("norad_id", "pos_err_km", "radius_km", *OBSERVATION_BANDS.values())
    for band_set, value in OBSERVATION_BANDS.items():
        tagged = P.assign_to_bands(cols, value, band_set)
        stats = tagged.groupBy("band").agg(
            F.count_distinct("norad_id").alias("n_objects"), F.count(F.lit(1)).alias("n_rows"),
            F.avg("pos_err_km").alias("mean_pos_err_km"), F.max("pos_err_km").alias("max_pos_err_km"),
            F.avg("radius_km").alias("mean_radius_km"))
        parts.append(_profile_row(stats, section=F.lit("observation_band"), band_set=F.lit(band_set),
                                  band=F.col("band"), n_objects=F.col("n_objects"), n_rows=F.col("n_rows"),
                                  mean_pos_err_km=F.col("mean_pos_err_km"), max_pos_err_km=F.col("max_pos_err_km"),
                                  mean_radius_km=F.col("mean_radius_km")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Measures the analysis sets against each other: (x, y).
ANALYSIS_PAIRS = [
    ("epoch_day", "pos_err_km"), ("gap_s", "pos_err_km"), ("eccentricity", "pos_err_km"),
    ("area_max_m2", "radius_km"), ("err_radial_km", "err_cross_km"), ("bstar", "pos_err_km"),
]


def binned_means(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of ``x`` with row count, mean and largest ``y`` per occupied bin."""
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    s = scalar_row(pts.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")))
    if s["lo"] is None:
        return df.sparkSession.createDataFrame([], "bin int, x_lo double, x_hi double, n_rows bigint, "
                                                   "mean_y double, max_y double")
    lo, hi = float(s["lo"]), float(s["hi"])
    width = (hi - lo) / bins if hi > lo else 0.0
    b = D.equal_width_bin("_x", "_lo", "_hi", bins)
    binned = pts.withColumns({"_lo": F.lit(lo), "_hi": F.lit(hi)}).withColumn("bin", b)
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("_y").alias("mean_y"),
                                     F.max("_y").alias("max_y")).select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("x_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("x_hi"), "n_rows", "mean_y", "max_y")


def analysis_report(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    """Broad-preset analysis: shape census, binned measure pairs and per-object error densities.

    Sections ``shape_census`` (key = shape), ``pair:<x>:<y>`` (key = bin)
    and ``error_density`` (key = object, x = error, value = density).
    """
    obs = materialize(Q.apply_preset(Store(spark, base).run_observations(run), "broad"))
    obs = obs.withColumn("epoch_day", F.unix_date(F.col("epoch").cast("date")).cast("double"))
    census = P.shape_census(obs).select(
        F.lit("shape_census").alias("section"), F.col("shape").alias("key"), F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("x_lo"), F.lit(None).cast("double").alias("x_hi"),
        F.col("n_objects").alias("n_rows"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("max_value"))
    parts = [census]
    for x, y in ANALYSIS_PAIRS:
        m = binned_means(obs, x, y).select(
            F.lit(f"pair:{x}:{y}").alias("section"), F.lit(None).cast("string").alias("key"), "bin", "x_lo", "x_hi",
            "n_rows", F.col("mean_y").alias("value"), F.col("max_y").alias("max_value"))
        parts.append(m)
    dens = D.kde_by_object(obs).select(
        F.lit("error_density").alias("section"), F.col("norad_id").cast("string").alias("key"),
        F.col("i").alias("bin"), F.col("x").alias("x_lo"), F.col("x").alias("x_hi"),
        F.lit(None).cast("long").alias("n_rows"), F.col("density").alias("value"),
        F.lit(None).cast("double").alias("max_value"))
    parts.append(dens)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_residuals(history: DataFrame, n: int) -> DataFrame:
    """The ``n`` residuals that come first by object and epoch.

    Each pair gives one residual, so the pairs are picked before any is propagated.
    They are written first: Spark would else move the propagation ahead of the limit.
    """
    pairs = materialize(paired_sets(history).orderBy("norad_id", "epoch").limit(n))
    return residuals_from_pairs(pairs).select(*RESIDUAL_COLUMNS)


def data_tables_report(spark: SparkSession, base: str) -> DataFrame:
    """Data dictionaries of the catalogue and residual columns, and the shape prevalence table."""
    s = Store(spark, base)
    cat_dict = data_dictionary(s.catalogue.select(*CATALOGUE_COLUMNS), ["norad_id"]).withColumn(
        "section", F.lit("catalogue_columns"))
    res_dict = data_dictionary(first_residuals(s.pairing_history, SAMPLE_POSITION + 1), ["norad_id", "epoch"]).withColumn(
        "section", F.lit("residual_columns"))
    learning = Q.apply_preset(s.run_observations("learning"), "learning")
    prev = P.shape_prevalence(P.object_first(learning)).select(
        F.lit("shape_prevalence").alias("section"), F.col("shape").alias("column_name"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("data_type"),
        F.lit("%").alias("unit"), F.concat(F.col("n_objects").cast("string"), F.lit(" objects")).alias("description"),
        F.format_number("percent", 2).alias("sample_value"))
    cols = ["section", "column_name", "position", "data_type", "unit", "description", "sample_value"]
    return cat_dict.select(*cols).unionByName(res_dict.select(*cols)).unionByName(prev.select(*cols))
