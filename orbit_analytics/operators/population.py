"""Profiles of the observed population: per-object summaries and class counts.

Class bands are data (``BAND_SETS``), and assigning values to bands is a
range join against a band table of a handful of rows, so overlapping
bands count a value in each band and gaps count it nowhere, exactly as
the literal bounds say.  Object summaries are single ``groupBy``
aggregates whose partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.sizing import scalar_row

NEG_INF = float("-inf")

# Band sets: name -> list of (band, lower, upper), open intervals; -inf means "below upper".
BAND_SETS: dict[str, list[tuple[str, float, float]]] = {
    "mass_objects": [("pico", NEG_INF, 1.1), ("nano", 1, 11), ("micro", 10, 101), ("mini", 100, 500)],
    "mass_observations": [("pico", NEG_INF, 1.01), ("nano", 1, 11), ("micro", 10, 101), ("mini", 100, 500)],
    "volume_objects": [
        ("pocket", NEG_INF, 0.0001250000001), ("1U", 0.0001251, 0.001000001), ("2U", 0.0011, 0.00200001),
        ("3U", 0.0021, 0.003000001), ("6U", 0.0031, 0.006000001), ("12U", 0.0061, 0.012000001),
        ("16U", 0.0121, 0.016000001), ("27U", 0.0161, 0.02700001), ("v0200", 0.0271, 0.200001),
        ("v0400", 0.21, 0.40001), ("v1000", 0.41, 1.000001),
    ],
    "area_objects": [
        ("a_small", NEG_INF, 0.1), ("a_medium", 0.1000001, 0.5), ("a_large", 0.5000001, 2.0),
        ("s1", NEG_INF, 0.015), ("s2", 0.014, 0.075), ("s3", 0.074, 0.1),
    ],
    "id_ranges": [("old", NEG_INF, 40000), ("mid", 40000, 46000), ("new", 46000, 52000)],
    "mass": [("pico", NEG_INF, 1.01), ("nano", 1, 11), ("micro", 10, 101), ("mini", 100, 500)],
    "volume": [("v1", NEG_INF, 0.00200001), ("v2", 0.0021, 0.00300001), ("v3", 0.0031, 1)],
    "area": [("a1", NEG_INF, 0.099999), ("a2", 0.1000001, 0.5), ("a3", 0.5000001, 2.8)],
    "subarea": [("s1", NEG_INF, 0.015), ("s2", 0.014, 0.075), ("s3", 0.074, 0.1)],
    "id": [("id1", NEG_INF, 40000), ("id2", 40000, 46000), ("id3", 46000, 52000)],
}

# What an observation is banded by; subareas divide the smallest area band.
OBSERVATION_BANDS = {"mass": "mass_kg", "volume": "volume_m3", "area": "area_avg_m2", "subarea": "area_avg_m2"}

# Coarse volume classes and the fine classes they sum.
VOLUME_ROLLUP = {
    "small": ["pocket", "1U", "2U"],
    "mid": ["3U"],
    "large": ["6U", "12U", "16U", "27U", "v0200", "v0400", "v1000"],
}

# The shapes the census lists, zeros included.
CENSUS_SHAPES = [
    "Box", "Box + 1 Ant", "Box + 1 Pan", "Box + 1 Pan + 1 Dish + 1 Rod", "Box + 1 Rod",
    "Box + 2 Ant", "Box + 2 Pan", "Box + 2 Pan + 1 Dish", "Box + 4 Pan", "Hex Cyl + 3 Pan",
]

_BAND_SCHEMA = T.StructType([
    T.StructField("band_order", T.IntegerType()),
    T.StructField("band", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])


def band_table(spark: SparkSession, band_set: str) -> DataFrame:
    """The bands of ``band_set`` as a small table (band_order, band, lo, hi)."""
    rows = [(i, b, float(lo), float(hi)) for i, (b, lo, hi) in enumerate(BAND_SETS[band_set])]
    return spark.createDataFrame(rows, _BAND_SCHEMA)


def assign_to_bands(df: DataFrame, value: str, band_set: str) -> DataFrame:
    """Rows of ``df`` joined to every band of ``band_set`` holding ``value``.

    A range join with the few-row band table broadcast: a value in two
    overlapping bands gives two rows, one in no band or null gives none.
    """
    bands = F.broadcast(band_table(df.sparkSession, band_set))
    v = F.col(value).cast("double")
    return df.join(bands, (v > F.col("lo")) & (v < F.col("hi")), "inner").drop("lo", "hi")


def bands_of(values: dict[str, str] = OBSERVATION_BANDS) -> Column:
    """All bands that a row falls into, as an array of (band_set, band).

    ``values`` names the column that each band set divides.
    """
    def inside(column: str, lo: float, hi: float) -> Column:
        value = F.col(column).cast("double")
        return (value > F.lit(float(lo))) & (value < F.lit(float(hi)))

    smallest = inside(values["area"], *BAND_SETS["area"][0][1:]) if "subarea" in values else None
    found = []
    for band_set, column in values.items():
        for band, lo, hi in BAND_SETS[band_set]:
            holds = inside(column, lo, hi) & smallest if band_set == "subarea" else inside(column, lo, hi)
            found.append(F.when(holds, F.struct(F.lit(band_set).alias("band_set"), F.lit(band).alias("band"))))
    return F.array_compact(F.array(*found))


def band_counts(df: DataFrame, value: str, band_set: str, count_name: str) -> DataFrame:
    """Rows per band of ``band_set``, every band listed, zeros included."""
    counted = assign_to_bands(df.select(value), value, band_set).groupBy("band").agg(
        F.count(F.lit(1)).alias(count_name)
    )
    bands = F.broadcast(band_table(df.sparkSession, band_set).select("band", "band_order"))
    return (bands.join(counted, "band", "left")
            .select("band", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), "band_order"))


def object_profile(observations: DataFrame, key: str = "norad_id") -> DataFrame:
    """Per object: rows, largest mass, volume and areas, and the largest shape text."""
    return observations.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("mass_kg").alias("max_mass_kg"),
        F.max("volume_m3").alias("max_volume_m3"),
        F.max("area_avg_m2").alias("max_area_avg_m2"),
        F.max("area_max_m2").alias("max_area_max_m2"),
        F.max("shape").alias("shape"),
    )


FIRST_COLUMNS = ["name", "shape", "rcs_size", "mass_kg", "volume_m3", "area_avg_m2", "pred_x_km"]


def object_first(observations: DataFrame, columns=FIRST_COLUMNS) -> DataFrame:
    """Per object, each column's value at the earliest epoch where it is not null."""
    return observations.groupBy("norad_id").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("epoch", "request_id"))).alias(c)
          for c in columns]
    )


def shape_prevalence(first: DataFrame) -> DataFrame:
    """Objects per first shape (with a first predicted position) and percent of all objects."""
    n_all = scalar_row(first.agg(F.count(F.lit(1)).alias("n_all")))["n_all"]
    counts = (first.where(F.col("shape").isNotNull())
              .groupBy("shape").agg(F.count_if(F.col("pred_x_km").isNotNull()).alias("n_objects")))
    return counts.select(
        "shape", F.col("n_objects").cast("long"),
        (F.lit(100.0) * F.col("n_objects") / F.lit(n_all)).alias("percent"),
    )


def shape_census(observations: DataFrame, shapes=CENSUS_SHAPES) -> DataFrame:
    """Objects whose largest shape text is each listed shape, zeros kept."""
    spark = observations.sparkSession
    per_object = observations.groupBy("norad_id").agg(F.max("shape").alias("shape"))
    counts = per_object.groupBy("shape").agg(F.count(F.lit(1)).alias("n_objects"))
    listed = F.broadcast(spark.createDataFrame([(s,) for s in shapes], "shape string"))
    return listed.join(counts, "shape", "left").select(
        "shape", F.coalesce(F.col("n_objects"), F.lit(0)).cast("long").alias("n_objects")
    )


def band_rollup(volume_counts: DataFrame) -> DataFrame:
    """Fine volume counts, their coarse classes and the total, as a roll-up."""
    spark = volume_counts.sparkSession
    parents = spark.createDataFrame([(b, p) for p, bands in VOLUME_ROLLUP.items() for b in bands],
                                    "band string, parent string")
    fine = volume_counts.join(F.broadcast(parents), "band")
    rolled = fine.rollup("parent", "band").agg(
        F.sum("n_objects").cast("long").alias("n_objects"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "band").when(F.col("_g") == 1, "parent").otherwise("total")
    return rolled.select(level.alias("level"), "parent", "band", "n_objects")


def mean_cross_section(observations: DataFrame) -> DataFrame:
    """Mean average cross-section over observations (objects weighted by rows)."""
    return observations.agg(F.count("area_avg_m2").alias("n_rows"), F.avg("area_avg_m2").alias("mean_area_avg_m2"))


def cadence_vs_error(observations: DataFrame, max_area: float = 0.099999) -> DataFrame:
    """Per small-area object, mean update gap and worst position error."""
    small = observations.where(F.col("area_avg_m2") < max_area)
    return small.groupBy("norad_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("gap_s").alias("mean_gap_s"),
        F.max("pos_err_km").alias("max_pos_err_km"),
    )


def observations_by_category(observations: DataFrame, columns=("shape", "rcs_size")) -> DataFrame:
    """Observations per non-null value of each category column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    exploded = observations.select(F.inline(pairs))
    return exploded.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def distinct_values(observations: DataFrame, listed=("shape", "rcs_size"), counted=("norad_id", "name")) -> DataFrame:
    """Distinct non-null values per column, a row for each; the sorted values for category columns.

    Distinct values are found by a grouped aggregate on (column, value), so
    no single task collects a column's rows; only the distinct category
    values, a short list, are gathered per column.
    """
    cols = [*listed, *counted]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    # A null value per column keeps the row of a column that has no values.
    named = observations.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, cols))).alias("column_name"), F.lit(None).cast("string").alias("value"))
    values = observations.select(F.inline(pairs)).unionByName(named).distinct()
    listed_cond = F.col("column_name").isin(list(listed))
    out = values.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.sort_array(F.collect_list(F.when(listed_cond, F.col("value")))).alias("values"),
    )
    return out.select("column_name", "n_distinct",
                      F.when(F.col("column_name").isin(list(listed)), F.col("values")).alias("values"))


def radius_series(observations: DataFrame, bucket_h: int = 24, groups: Sequence[str] = ()) -> DataFrame:
    """Mean orbital radius per object and time bucket of ``bucket_h`` hours, within ``groups`` if given."""
    from ..functions.timecols import floor_to_step

    step = int(bucket_h) * 3600 * 1_000_000
    return observations.groupBy(*groups, "norad_id", floor_to_step("epoch", step).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("radius_km").alias("mean_radius_km")
    )


def band_radius_series(observations: DataFrame, bucket_h: int = 24) -> DataFrame:
    """The radius series of each object within every band of its observations and its catalogue-number range."""
    banded = observations.select("norad_id", "epoch", "radius_km", F.inline(bands_of({**OBSERVATION_BANDS, "id": "norad_id"})))
    return radius_series(banded, bucket_h, ["band_set", "band"])
