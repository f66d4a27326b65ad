"""Presets, bands and per-object summaries on small hand-made observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orbit_analytics.operators import population as P
from orbit_analytics.operators import quality as Q
from orbit_analytics.sources import catalogue as C

OBS_SCHEMA = ("request_id bigint, norad_id bigint, epoch timestamp_ntz, gap_s double, pos_err_km double, "
              "bstar double, mass_kg double, area_avg_m2 double, width_m double, name string, shape string")


def obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def t(h):
    return dt.datetime(2022, 1, 1) + dt.timedelta(hours=h)


def test_presets_are_strict_and_null_fails(spark):
    rows = [
        (1, 10, t(0), 5000.0, 4.9, 0.001, 2.0, 0.01, 0.1, "A", "Box"),   # passes all four
        (1, 10, t(1), 10000.0, 4.9, 0.001, 2.0, 0.01, 0.1, "A", "Box"),  # gap on the short_gap bound
        (1, 11, t(2), 5000.0, None, 0.001, 2.0, 0.01, 0.1, None, "Box"),  # failed propagation
        (1, 12, t(3), 5000.0, 4.0, 0.001, 2.0, 0.01, None, "C", "Box"),  # no width: not strict
    ]
    got = {(r.preset, r.norad_id, r.epoch) for r in Q.quality_filter(obs(spark, rows)).collect()}
    assert ("short_gap", 10, t(1)) not in got
    assert not any(n == 11 for _, n, _ in got)
    assert ("strict", 12, t(3)) not in got and ("learning", 12, t(3)) in got
    funnel = {r.preset: r for r in Q.filter_funnel(obs(spark, rows)).collect()}
    assert funnel["learning"].n_before == 4
    assert funnel["learning"].n_after == 3 and funnel["learning"].n_named == 3


def test_overlapping_bands_count_twice_and_gaps_nowhere(spark):
    prof = spark.createDataFrame([(1, 1.05), (2, 0.5), (3, 10.5), (4, 600.0), (5, None)],
                                 "norad_id bigint, max_mass_kg double")
    counts = {r.band: r.n_objects for r in P.band_counts(prof, "max_mass_kg", "mass_objects", "n_objects").collect()}
    assert counts == {"pico": 2, "nano": 2, "micro": 1, "mini": 0}
    ids = spark.createDataFrame([(40000,), (39999,), (46001,), (52000,)], "norad_id bigint")
    got = {r.band: r.n for r in P.band_counts(ids, "norad_id", "id_ranges", "n").collect()}
    assert got == {"old": 1, "mid": 0, "new": 1}


def test_rollup_sums_fine_counts(spark):
    fine = spark.createDataFrame([(b, i) for i, b in enumerate(P.BAND_SETS["volume_objects"] and
                                                             [x[0] for x in P.BAND_SETS["volume_objects"]])],
                                 "band string, n_objects bigint")
    rows = P.band_rollup(fine).collect()
    total = [r.n_objects for r in rows if r.level == "total"]
    assert total == [sum(range(11))]
    small = [r.n_objects for r in rows if r.level == "parent" and r.parent == "small"]
    assert small == [0 + 1 + 2]


def test_shape_census_keeps_zeros_and_exact_text(spark):
    rows = [(1, 1, t(0), 1.0, 1.0, 0.1, 1.0, 0.1, 0.1, "a", "Box"),
            (1, 2, t(0), 1.0, 1.0, 0.1, 1.0, 0.1, 0.1, "b", " Box"),
            (1, 2, t(1), 1.0, 1.0, 0.1, 1.0, 0.1, 0.1, "b", None)]
    got = {r.shape: r.n_objects for r in P.shape_census(obs(spark, rows)).collect()}
    assert len(got) == 10 and got["Box"] == 1 and got["Box + 4 Pan"] == 0


def test_appendages_read_whole_numbers_case_sensitively(spark):
    shapes = spark.createDataFrame([("Box + 12 Pan",), ("box + 2 pan",), ("Box + 2 Pan + 1 Dish",), (None,)],
                                   "shape string")
    got = {r.shape: (r.antennas, r.panels, r.rods, r.dishes) for r in C.shape_appendages(shapes).collect()}
    assert got == {"Box + 12 Pan": (0, 12, 0, 0), "box + 2 pan": (0, 0, 0, 0), "Box + 2 Pan + 1 Dish": (0, 2, 0, 1)}


def test_object_first_takes_earliest_non_null(spark):
    rows = [(1, 7, t(2), 1.0, 1.0, 0.1, 3.0, 0.1, 0.1, "late", "Box"),
            (1, 7, t(0), 1.0, 1.0, 0.1, None, 0.1, 0.1, None, "Cyl"),
            (1, 7, t(1), 1.0, 1.0, 0.1, 2.0, 0.1, 0.1, None, None)]
    df = obs(spark, rows)
    r = P.object_first(df, ["name", "shape", "mass_kg"]).collect()[0]
    assert (r.name, r.shape, r.mass_kg) == ("late", "Cyl", 2.0)


def test_bands_of_a_row_are_those_of_the_range_joins(spark):
    edges = sorted({v for name in P.OBSERVATION_BANDS for _, lo, hi in P.BAND_SETS[name] for v in (lo, hi) if v > P.NEG_INF})
    rows = [(i, float(v), float(v), float(v)) for i, v in enumerate([*edges, *[(a + b) / 2 for a, b in zip(edges, edges[1:])], -1])] + [(-1, None, None, None)]
    df = spark.createDataFrame(rows, "i int, mass_kg double, volume_m3 double, area_avg_m2 double")
    got = {tuple(r) for r in df.select("i", F.inline(P.bands_of())).collect()}
    joined = {(r.i, name, r.band) for name, column in P.OBSERVATION_BANDS.items() for r in P.assign_to_bands(df, column, name).collect()}
    small = {i for i, name, band in joined if (name, band) == ("area", "a1")}
    assert got == {r for r in joined if r[1] != "subarea" or r[0] in small} and len(got) > 20


def test_radius_series_within_bands(spark):
    day = dt.datetime(2022, 1, 1)
    rows = [(39000, day, 7000.0, 0.5), (39000, day + dt.timedelta(hours=5), 7010.0, 5.0), (45000, day, 6900.0, None), (60000, day, 1.0, None)]
    df = spark.createDataFrame(rows, "norad_id bigint, epoch timestamp_ntz, radius_km double, mass_kg double")
    df = df.withColumns({"volume_m3": F.lit(None).cast("double"), "area_avg_m2": F.lit(None).cast("double")})
    got = {(r.band_set, r.band, r.norad_id): (r.n_rows, r.mean_radius_km) for r in P.band_radius_series(df).collect()}
    assert got == {("mass", "pico", 39000): (1, 7000.0), ("mass", "nano", 39000): (1, 7010.0), ("id", "id1", 39000): (2, 7005.0), ("id", "id2", 45000): (1, 6900.0)}
