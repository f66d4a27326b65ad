"""The download schedule and failed objects against walks over the collected tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orbit_analytics.operators.downloads import fetch_schedule, numbered, screen_failures
from orbit_analytics.operators.observations import build_residuals
from orbit_analytics.operators.requests import incremental_refresh, load_report, request_validation
from orbit_analytics.plans.store import Store


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return Store(spark, small_dir)


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = spark.range(5000).select(F.pmod(F.col("id") * 7919, F.lit(977)).alias("a"), "id").repartition(7)
    found = [(r.a, r.id, r.position) for r in numbered(rows, ["a", "id"]).collect()]
    assert [p for _, _, p in sorted(found)] == list(range(1, 5001))
    assert numbered(rows.limit(0), ["a"]).count() == 0


def test_schedule_keeps_to_the_limit(store):
    t = store.tables
    rows = fetch_schedule(t.run_requests, store.catalogue, t.ignore_list, t.stored_files, limit=7).collect()
    asked = {r.request_id: r for r in t.run_requests.collect()}
    needed, earliest = set(), {}
    for r in asked.values():
        key = r.launch_id, r.window_start, r.window_end
        earliest[key] = min(earliest.get(key, r.requested_at), r.requested_at)
    for r in incremental_refresh(t.run_requests, store.catalogue, t.ignore_list, t.stored_files).where("action = 'compute'").collect():
        q = asked[r.request_id]
        key = q.launch_id, q.window_start, q.window_end
        needed.add((earliest[key], *key, r.norad_id))
    expected = [(*key, n, n_hour) for n, (key, n_hour) in enumerate(((key, i // 7) for i, key in enumerate(sorted(needed))), 1)]
    assert sorted((r.requested_at, r.launch_id, r.window_start, r.window_end, r.norad_id, r.position, r.hour) for r in rows) == expected and expected


def test_failed_objects_are_listed_and_left_out(store):
    t, catalogue = store.tables, store.catalogue
    found = screen_failures(store.pairing_history, t.run_requests, catalogue, t.ignore_list, t.fetch_log)
    usable = {r.request_id for r in request_validation(t.run_requests, catalogue).collect() if r.status == "ok"}
    residuals = [r for r in build_residuals(store.pairing_history, t.run_requests, catalogue, t.ignore_list).collect() if r.request_id in usable]
    bad = defaultdict(list)
    for r in residuals:
        bad[r.request_id, r.norad_id].append(r.status != 0 or r.prev_status != 0)
    objects, failed = defaultdict(lambda: [0, 0, 0, []]), set()
    for r in load_report(t.run_requests, catalogue, t.ignore_list, t.fetch_log).collect():
        if r.request_id in usable and r.outcome != "ignored":
            key, own = (r.request_id, r.norad_id), objects[r.norad_id]
            download = r.outcome in ("failed", "empty")
            own[0] += 1
            own[1] += download
            own[2] += not download and any(bad[key])
            own[3] += bad[key]
            failed |= {key} if download or any(bad[key]) else set()
    expected = {i: (n, d, p, sum(rows) / len(rows) if rows else None) for i, (n, d, p, rows) in objects.items() if d + p}
    assert {r.norad_id: tuple(r)[1:] for r in found.candidates.collect()} == expected and expected
    left = {(r.request_id, r.norad_id, r.epoch) for r in found.residuals.collect()}
    assert left == {(r.request_id, r.norad_id, r.epoch) for r in residuals if (r.request_id, r.norad_id) not in failed}
