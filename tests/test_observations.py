"""Observations and residuals of requests: values against plain computations, and what the plan drops early."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orbit_analytics.operators.observations import build_residuals
from orbit_analytics.operators.requests import distinct_requests
from orbit_analytics.plans import jobs
from orbit_analytics.plans.store import Store


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return Store(spark, small_dir)


def test_residuals_pair_the_sets_inside_each_window(spark, small_dir, store):
    t = store.tables
    ignored = {r.norad_cat_id for r in t.ignore_list.collect()}
    members = defaultdict(set)
    for r in store.catalogue.collect():
        members[r.launch_id] |= {r.norad_id} - ignored
    epochs = defaultdict(list)
    for r in store.history.select("norad_id", "epoch").orderBy("epoch").collect():
        epochs[r.norad_id].append(r.epoch)
    expected = set()
    for q in distinct_requests(t.run_requests).collect():
        for norad_id in members[q.launch_id]:
            inside = [e for e in epochs[norad_id] if q.window_start < e < q.window_end]
            expected |= {(q.request_id, norad_id, new, old) for old, new in zip(inside, inside[1:])}
    rows = jobs.build_residuals(spark, small_dir).collect()
    assert {(r.request_id, r.norad_id, r.epoch, r.prev_epoch) for r in rows} == expected and len(rows) == len(expected) > 0


def test_early_filters_change_no_row(store):
    t = store.tables
    rows = lambda history: sorted(build_residuals(history, t.run_requests, store.catalogue, t.ignore_list).collect())
    key = lambda found: [(r.request_id, r.norad_id, r.epoch, r.pos_err_km, r.status) for r in found]
    assert key(rows(store.requested_history(t.run_requests))) == key(rows(store.pairing_history))
    every = store.observations.where(F.col("run_name") == "analysis")
    one = store.run_observations("analysis")
    columns = ["request_id", "norad_id", "epoch", "pos_err_km", "mass_kg"]
    assert sorted(every.select(columns).collect(), key=str) == sorted(one.select(columns).collect(), key=str)


def test_requests_are_joined_below_the_shuffle_of_the_history(store):
    plan = store.requested_history(store.tables.run_requests)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index("_asked") and plan.index("Join Inner") > plan.index("RepartitionByExpression")
