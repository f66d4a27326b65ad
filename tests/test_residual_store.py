"""The residual store: what a refresh computes, keeps, replaces and reads back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orbit_analytics.operators import residual_store
from orbit_analytics.operators.observations import build_residuals
from orbit_analytics.operators.residual_store import TARGET, ResidualStore
from orbit_analytics.plans.store import Store


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    s = Store(spark, small_dir)
    return s.pairing_history.cache(), s.tables.run_requests, s.catalogue.cache(), s.tables.ignore_list, s.tables.stored_files


def keys(files):
    return sorted((r.launch_id, r.norad_cat_id, r.window_start, r.window_end) for r in files.collect())


def test_refresh_computes_what_is_missing_and_reads_it_back(spark, landed, tmp_path):
    history, requests, catalogue, ignore_list, stored = landed
    unforced = requests.withColumn("force_regen", F.lit(False))
    store = ResidualStore(spark, str(tmp_path / "store"))
    files = store.refresh(history, unforced, catalogue, ignore_list, stored)
    assert files.count() == files.select("file_id").distinct().count()
    assert {r.file_id for r in files.where("not is_new").collect()} <= {r.file_id for r in stored.collect()}
    new = files.where("is_new")
    assert new.where("n_rows > 0").count() and new.where("(n_rows > 0) != (size_bytes > 0)").count() == 0
    again = store.refresh(history, unforced, catalogue, ignore_list)
    assert again.where("is_new").count() == 0 and keys(again) == keys(files)

    # A store that starts empty holds everything, also windows inside larger ones and repeated requests.
    store = ResidualStore(spark, str(tmp_path / "own"))
    files = store.refresh(history, unforced, catalogue, ignore_list, stored.limit(0))
    computed = build_residuals(history, requests, catalogue, ignore_list).orderBy("request_id", "norad_id", "epoch").collect()
    read = store.residuals(requests, catalogue, ignore_list).orderBy("request_id", "norad_id", "epoch").collect()
    assert read == computed and files.agg(F.sum("n_rows")).first()[0] == len(computed) > 0


def test_a_forced_request_without_rows_removes_the_old_ones(spark, landed, tmp_path):
    history, requests, catalogue, ignore_list, stored = landed
    store = ResidualStore(spark, str(tmp_path))
    first = store.refresh(history, requests, catalogue, ignore_list, stored.limit(0))
    forced = requests.withColumn("force_regen", F.lit(True))
    second = store.refresh(history.limit(0), forced, catalogue, ignore_list)
    assert keys(second) == keys(first) and second.agg(F.sum("n_rows")).first()[0] == 0
    assert store.residuals(requests, catalogue, ignore_list).count() == 0


def test_a_new_window_leaves_stored_ones(spark, landed, tmp_path):
    history, requests, catalogue, ignore_list, stored = landed
    later = requests.withColumns({"window_end": F.col("window_end") + F.expr("interval 1 day"), "force_regen": F.lit(False)})
    store = ResidualStore(spark, str(tmp_path))
    first = keys(store.refresh(history, requests, catalogue, ignore_list, stored.limit(0)))
    assert set(first) < set(keys(store.refresh(history, later, catalogue, ignore_list)))


def test_a_stopped_refresh_changes_nothing(spark, landed, tmp_path, monkeypatch):
    history, requests, catalogue, ignore_list, stored = landed
    store = ResidualStore(spark, str(tmp_path))
    one = requests.where("window_start < window_end").orderBy("request_id").limit(1)
    first = keys(store.refresh(history, one, catalogue, ignore_list, stored.limit(0)))
    write = residual_store.write_partitioned

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped after the residuals were written")

    monkeypatch.setattr(residual_store, "write_partitioned", stop)
    with pytest.raises(RuntimeError):
        store.refresh(history, requests, catalogue, ignore_list)
    assert keys(store.files()) == first
    monkeypatch.undo()
    store.refresh(history, requests, catalogue, ignore_list)
    assert store.files().groupBy([c if c != "norad_id" else "norad_cat_id" for c in TARGET]).count().where("count > 1").count() == 0
    rows = store.residuals(requests, catalogue, ignore_list)
    assert rows.count() == build_residuals(history, requests, catalogue, ignore_list).count()
