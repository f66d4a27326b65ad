"""Streaming jobs over element sets landing in several files give the batch answers."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from orbit_analytics.operators.pairing import epoch_gaps
from orbit_analytics.operators.residuals import tracking_residuals
from orbit_analytics.sources.history import clean_history
from orbit_analytics.sources.tables import read_table, table_path
from orbit_analytics.streaming import jobs as S
from orbit_analytics.streaming.upsert_log import read_latest, write_batch

from .compare import diff, rows_of_spark


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """A store whose element sets land as four files in landing order, with every other table copied."""
    folder = tempfile.mkdtemp(prefix="landing-")
    raw = read_table(spark, small_dir, "element_sets")
    raw.repartitionByRange(4, "landed_at").write.parquet(table_path(folder, "element_sets"))
    for name in ("fetch_log",):
        shutil.copy(table_path(small_dir, name), table_path(folder, name))
    yield folder, raw
    shutil.rmtree(folder)


def test_stream_residuals_equal_batch(spark, landed):
    folder, raw = landed
    got = S.stream_residuals(spark, folder, max_files=1)
    want = tracking_residuals(clean_history(raw))
    cols, a = rows_of_spark(got)
    _, b = rows_of_spark(want.select(*cols))
    assert a == b, diff(a, b)


def test_gap_alerts_equal_batch(spark, landed):
    folder, raw = landed
    got = S.stream_update_gap_alerts(spark, folder, max_gap_h=24, max_files=1)
    want = epoch_gaps(clean_history(raw)).where(F.col("gap_s") > 24 * 3600)
    cols, a = rows_of_spark(got)
    _, b = rows_of_spark(want.select(*cols))
    assert a == b, diff(a, b)


def test_latest_elements_are_newest(spark, landed):
    folder, raw = landed
    got = S.stream_latest_elements(spark, folder, max_files=1)
    hist = clean_history(raw)
    newest = hist.groupBy("norad_id").agg(F.max("epoch").alias("epoch"))
    want = hist.join(newest, ["norad_id", "epoch"]).select("norad_id", "epoch", "gp_id")
    cols, a = rows_of_spark(got.select("norad_id", "epoch", "gp_id"))
    _, b = rows_of_spark(want)
    assert a == b, diff(a, b)
    first_landing = raw.groupBy("gp_id").agg(F.min("landed_at").alias("landed_at"))
    assert got.join(first_landing, ["gp_id", "landed_at"], "left_anti").count() == 0


def test_rerun_changes_nothing(spark, landed):
    folder, _ = landed
    first = S.stream_residuals(spark, folder, max_files=1)
    cols, a = rows_of_spark(first)
    _, b = rows_of_spark(S.stream_residuals(spark, folder, max_files=1))
    assert a == b


def test_only_keys_are_shuffled_to_find_the_latest_rows(spark, tmp_path):
    path = str(tmp_path / "log")
    write_batch(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, note string"), path, 0)
    first = read_latest(spark, path, ["id"])
    assert "Exchange" not in first._jdf.queryExecution().toString() and first.count() == 3
    write_batch(spark.createDataFrame([(2, "d"), (None, None)], "id long, note string"), path, 1)
    assert sorted(read_latest(spark, path, ["id"]).collect(), key=str) == [(1, "a"), (2, "d"), (None, None)]
