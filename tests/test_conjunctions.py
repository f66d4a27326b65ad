"""Close approaches and covariances by age against computations over all pairs."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from orbit_analytics.functions.sgp4_arrow import sgp4_arrays
from orbit_analytics.operators.conjunctions import MODEL, close_approaches, latest_elements, near_pairs
from orbit_analytics.plans.store import Store

START = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return Store(spark, os.path.join(data_dir, "sf0.01")).history


def states(element, seconds):
    us = (START - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return sgp4_arrays(*[np.full(len(seconds), element[c]) for c in MODEL], (us - element["tle_epoch_us"]) / 6e7 + seconds / 60, np.ones(len(seconds), bool))


def test_close_approaches_equal_those_of_all_pairs(history):
    found = {(r.norad_a, r.norad_b): r for r in close_approaches(history, START, days=2, max_km=80).collect()}
    elements = latest_elements(history, START).toPandas().to_dict("records")
    seconds = np.arange(0, 2 * 86400 + 1, 10.0)
    predicted = {e["norad_id"]: states(e, seconds) for e in elements}
    close = set()
    for a, b in combinations(sorted(predicted), 2):
        apart, parting = (predicted[b][i] - predicted[a][i] for i in (0, 1))
        when = np.clip(-(apart * parting).sum(axis=1) / np.maximum((parting**2).sum(axis=1), 1e-12), -5, 5)
        least = np.nanmin(np.linalg.norm(apart + parting * when[:, None], axis=1), initial=np.inf)
        if least < 80:
            close.add((a, b))
            assert found[a, b].min_km == pytest.approx(least, rel=0.01, abs=0.02)
    assert set(found) == close and len(close) > 3
    by_id = {e["norad_id"]: e for e in elements}
    for (a, b), row in found.items():
        at = np.array([(row.tca - START).total_seconds()])
        assert 0 <= at[0] <= 2 * 86400
        (p, v, _), (q, w, _) = states(by_id[a], at), states(by_id[b], at)
        assert np.linalg.norm(p - q) == pytest.approx(row.min_km, rel=0.01, abs=0.001)
        assert np.linalg.norm(v - w) == pytest.approx(row.rel_speed_km_s, rel=0.01)


def test_near_pairs_meet_once():
    pick = np.random.default_rng(3)
    state = np.hstack([pick.uniform(-3000, 3000, (400, 3)), np.zeros((400, 3))])
    group = np.sort(pick.integers(0, 3, 400))
    a, b = near_pairs(group, state, 700.0)
    found = [tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) and (group[a] == group[b]).all()
    near = {(i, j) for i, j in combinations(range(400), 2) if group[i] == group[j] and np.linalg.norm(state[i] - state[j]) < 700}
    assert near and near <= set(found)
