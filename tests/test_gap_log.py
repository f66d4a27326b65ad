"""The log of gap alerts against alerts computed anew for every landing date."""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys

from pyspark.sql import functions as F

from orbit_analytics.sources.tables import SCHEMAS, table_path
from orbit_analytics.streaming import jobs as S

START = dt.datetime(2022, 1, 1)


def made_up_sets(n=900, seed=5):
    """Element sets of four objects as (object, epoch, landing time): many late, some repeated."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        epoch = START + dt.timedelta(hours=rng.randrange(24 * 120), seconds=rng.choice([0, 0, 1]))
        rows.append((rng.choice([1, 1, 1, 2, 3]), epoch, epoch + dt.timedelta(days=rng.choice([0, 0, 1, 9, 30, 60]), hours=2)))
    return rows + [(7, START, START)] + rng.sample(rows, 50)


def events_by_date(rows, max_gap_h):
    """Alerts of all sets landed up to each date, compared with those of the date before."""
    events, alerts, epochs = set(), set(), {}
    for date in sorted({landed.date() for _, _, landed in rows}):
        for norad_id, epoch, landed in rows:
            if landed.date() == date:
                epochs.setdefault(norad_id, set()).add(epoch)
        now = {(i, a, b) for i, known in epochs.items() for a, b in zip(sorted(known), sorted(known)[1:]) if b - a > dt.timedelta(hours=max_gap_h)}
        events |= {(*alert, "raised", date) for alert in now - alerts} | {(*alert, "retracted", date) for alert in alerts - now}
        alerts = now
    return events


def land(spark, folder, rows):
    sets = spark.createDataFrame([(i, e.isoformat(), at) for i, e, at in rows], "norad_cat_id long, epoch string, landed_at timestamp_ntz")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["element_sets"] if f.name not in sets.columns]
    sets.select("*", *missing).coalesce(1).write.mode("append").parquet(table_path(folder, "element_sets"))


def logged(events):
    rows = events.collect()
    assert all(r.gap_s == (r.epoch - r.prev_epoch).total_seconds() for r in rows)
    found = [(r.norad_id, r.prev_epoch, r.epoch, r.event, r.batch_date) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


def test_events_follow_landing_dates(spark, tmp_path):
    rows = sorted(made_up_sets(), key=lambda r: r[2])
    for hours in (72, 10):
        expected = events_by_date(rows, hours)
        assert {e[3] for e in expected} == {"raised", "retracted"}
        folder = str(tmp_path / str(hours))
        # Parts end with a date; the log goes on where it stopped.
        days = sorted({r[2].date() for r in rows})
        cuts = [days[0], days[40], days[41], days[90], days[-1] + dt.timedelta(days=1)]
        for a, b in zip(cuts, cuts[1:]):
            land(spark, folder, [r for r in rows if a <= r[2].date() < b])
            found = logged(S.gap_alert_events(spark, folder, hours))
            assert found == {e for e in expected if e[4] < b}
        assert logged(S.gap_alert_events(spark, folder, hours)) == expected
        final = {(r.norad_id, r.prev_epoch, r.epoch) for r in S.stream_update_gap_alerts(spark, folder, hours).collect()} if hours == 72 else None
        assert final in (None, {e[:3] for e in expected if e[3] == "raised"} - {e[:3] for e in expected if e[3] == "retracted"})


def test_nothing_landed(spark, tmp_path):
    land(spark, str(tmp_path), [])
    assert S.gap_alert_events(spark, str(tmp_path)).count() == 0


CONTINUE = """
import sys
from pyspark.sql import SparkSession
from orbit_analytics.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.orbit.state.dir", sys.argv[2]).getOrCreate())
for r in jobs.gap_alert_events(spark, sys.argv[1]).collect():
    print("event", r.norad_id, r.event, r.batch_date)
"""


def test_another_process_goes_on_with_the_log(spark, tmp_path):
    folder, state = str(tmp_path / "store"), str(tmp_path / "state")
    day = dt.timedelta(days=1)
    land(spark, folder, [(1, START, START), (1, START + 9 * day, START + 9 * day)])
    spark.conf.set("spark.orbit.state.dir", state)
    try:
        assert S.gap_alert_events(spark, folder).count() == 1
    finally:
        spark.conf.unset("spark.orbit.state.dir")
    land(spark, folder, [(1, START + 7 * day, START + 20 * day)])
    root = os.path.dirname(os.path.dirname(os.path.abspath(S.__file__)))
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([os.path.dirname(root), os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", CONTINUE, folder, state], env=env, capture_output=True, text=True, check=True, timeout=300)
    events = sorted(line for line in done.stdout.splitlines() if line.startswith("event"))
    assert events == ["event 1 raised 2022-01-10", "event 1 raised 2022-01-21", "event 1 retracted 2022-01-21"]
