"""Decoding, propagation and residuals on hand-made element sets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbit_analytics.operators.residuals import decode_elements, propagate_states, tracking_residuals
from orbit_analytics.plans.reports import first_residuals

# The published example pair of one object, in the two padding styles of line 2.
PREVIOUS = (
    "1 39416U 13066A   16001.81675900  .00000428  00000-0  57846-4 0  9991",
    "2 39416  97.7111  66.6585 0041130 198.4629 161.5095 14.83424384114290",
)
CURRENT = (
    "1 39416U 13066A   16002.76110523 +.00000398 +00000-0 +54149-4 0  9990",
    "2 39416 097.7110 067.5703 0041210 195.3492 164.6476 14.83425137114401",
)

SCHEMA = ("norad_id bigint, epoch timestamp_ntz, gp_id bigint, cospar_id string, rcs_size string, "
          "eccentricity double, bstar double, tle_line1 string, tle_line2 string")


def history(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def pair_rows():
    return [
        (39416, dt.datetime(2016, 1, 1, 19, 36, 7, 977600), 1, "2013-066A", "SMALL", 0.004113, 5.7846e-5, *PREVIOUS),
        (39416, dt.datetime(2016, 1, 2, 18, 15, 59, 491872), 2, "2013-066A", "SMALL", 0.004121, 5.4149e-5, *CURRENT),
    ]


def test_golden_pair(spark):
    out = tracking_residuals(history(spark, pair_rows())).collect()
    assert len(out) == 1
    r = out[0]
    assert r.status == 0 and r.prev_status == 0
    assert r.gap_s == pytest.approx(81591.514272, abs=1e-6)
    assert r.err_x_km == pytest.approx(0.016149681323440745, abs=1e-6)
    assert r.err_y_km == pytest.approx(0.055385587249475066, abs=1e-6)
    assert r.err_z_km == pytest.approx(0.02879765662344574, abs=1e-6)
    assert r.pos_err_km == pytest.approx(0.06448007838720261, abs=1e-6)
    # the frame rotation keeps the length of the error
    rot = (r.err_cross_km ** 2 + r.err_along_km ** 2 + r.err_radial_km ** 2) ** 0.5
    assert rot == pytest.approx(r.pos_err_km, rel=1e-9)
    # actual minus predicted is the error
    assert r.x_km - r.pred_x_km == pytest.approx(r.err_x_km, abs=1e-9)


def test_identical_sets_give_zero_error(spark):
    rows = pair_rows()
    same = [rows[1], (39416, dt.datetime(2016, 1, 2, 18, 16), 3, "2013-066A", "SMALL", 0.0, 0.0, *CURRENT)]
    r = tracking_residuals(history(spark, same)).collect()[0]
    assert r.pos_err_km == pytest.approx(0.0, abs=1e-9)
    assert r.vel_err_km_s == pytest.approx(0.0, abs=1e-12)


def test_decode_fields(spark):
    d = decode_elements(history(spark, pair_rows())).orderBy("epoch").collect()
    cur = d[1]
    assert cur.valid
    assert cur.tle_epoch == dt.datetime(2016, 1, 2, 18, 15, 59, 491872)
    assert cur.bstar == pytest.approx(0.54149e-4)
    assert cur.inclination_deg == pytest.approx(97.7110)
    assert cur.eccentricity == pytest.approx(0.0041210)
    assert cur.rev_number == 11440
    assert d[0].valid


def test_bad_text_is_invalid_and_keeps_row(spark):
    rows = pair_rows()
    # A checksum deliberately corrupted for the test.
    broken = CURRENT[0][:-1] + "7", CURRENT[1]
    rows[1] = rows[1][:7] + broken
    out = tracking_residuals(history(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].status == 10 and out[0].pos_err_km is None and out[0].x_km is None


def test_propagate_offsets(spark):
    out = propagate_states(history(spark, pair_rows()[:1]), (0, 720)).orderBy("offset_min").collect()
    assert [r.offset_min for r in out] == [0, 720]
    for r in out:
        radius = (r.x_km ** 2 + r.y_km ** 2 + r.z_km ** 2) ** 0.5
        assert 6378 < radius < 8000
        assert r.status == 0


def test_rows_per_object_are_epochs_minus_one(spark):
    base = pair_rows()
    extra = [(39416, dt.datetime(2016, 1, 3, 0, 0), 9, "2013-066A", None, None, None, *CURRENT),
             (11111, dt.datetime(2016, 1, 3, 0, 0), 7, None, None, None, None, *CURRENT)]
    out = tracking_residuals(history(spark, base + extra))
    counts = {r.norad_id: r["count"] for r in out.groupBy("norad_id").count().collect()}
    assert counts == {39416: 2}
    assert out.where(F.col("gap_s") <= 0).count() == 0


def test_only_the_first_pairs_are_propagated_for_the_first_residuals(spark):
    rows = [(norad, dt.datetime(2016, 1, 1 + i), norad * 10 + i, *r[3:]) for norad in (7, 5) for i, r in enumerate(pair_rows() * 3)]
    first = first_residuals(history(spark, rows), 4)
    want = tracking_residuals(history(spark, rows)).orderBy("norad_id", "epoch").limit(4)
    assert first.orderBy("norad_id", "epoch").collect() == want.collect()
    plan = first._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" in plan and "Window" not in plan
