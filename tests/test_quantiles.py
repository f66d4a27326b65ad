"""Exact quantiles by ranges equal Spark's buffering percentile."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbit_analytics.operators.quantiles import exact_quantiles

QS = [0.5, 0.25, 0.75, 0.01, 0.99, 0.0, 1.0, 0.9]


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(0)
    rows = ([(1, float(x)) for x in rng.gamma(2, 2, 3000)] + [(2, 3.0)] * 50 + [(2, 1.0)]
            + [(3, float(x)) for x in np.round(rng.normal(size=300), 1)] + [(4, 7.0), (4, None), (5, None)])
    return spark.createDataFrame(rows, "g bigint, v double")


def test_grouped_quantiles_equal_percentile(spark, values):
    got = {r.g: (r.n, r._q) for r in exact_quantiles(values, ["g"], "v", QS).collect()}
    want = {r.g: (r.n, r.p) for r in values.where("v is not null").groupBy("g").agg(
        F.count("*").alias("n"), F.percentile("v", F.array(*[F.lit(q) for q in QS])).alias("p")).collect()}
    assert set(got) == set(want) == {1, 2, 3, 4}
    for g in want:
        assert got[g][0] == want[g][0]
        assert np.allclose(got[g][1], want[g][1], rtol=0, atol=1e-12)


def test_global_quantiles(spark, values):
    got = exact_quantiles(values, [], "v", QS).collect()[0]._q
    want = values.agg(F.percentile("v", F.array(*[F.lit(q) for q in QS]))).collect()[0][0]
    assert np.allclose(got, want, rtol=0, atol=1e-12)
