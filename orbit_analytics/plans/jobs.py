"""Jobs over a store of landed tables, one per published table.

Each job takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected.  Parameters keep the
defaults the analyses use.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conjunctions as A
from ..operators import covariance as V
from ..operators import distributions as D
from ..operators import downloads as L
from ..operators import observations as O
from ..operators import pairing as W
from ..operators import population as P
from ..operators import quality as Q
from ..operators import requests as R
from ..operators import residual_stats as S
from ..operators import residuals as K
from ..operators.residual_store import ResidualStore
from ..session import work_dir
from ..sources import catalogue as C
from ..sources import history as H
from .store import Store


def _preset(store: Store, preset: str, run: str | None = "analysis") -> DataFrame:
    return Q.apply_preset(store.run_observations(run), preset)


# Catalogue

def flatten_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).flat_catalogue


def filter_payloads(spark: SparkSession, base: str, launches=None) -> DataFrame:
    out = C.filter_payloads(Store(spark, base).flat_catalogue, launches)
    return out.select("fetch_id", "item_pos", "launch_id", "norad_id", "cospar_id", "object_class", "name")


def build_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).catalogue


def shape_appendages(spark: SparkSession, base: str) -> DataFrame:
    return C.shape_appendages(Store(spark, base).flat_catalogue)


def box_volume(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).catalogue.select("norad_id", "volume_m3")


def launch_members(spark: SparkSession, base: str) -> DataFrame:
    return C.launch_members(Store(spark, base).catalogue)


# History

def clean_history(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).history


def filter_epoch_range(spark: SparkSession, base: str, start=H.DEFAULT_WINDOW[0], end=H.DEFAULT_WINDOW[1]) -> DataFrame:
    return H.filter_epoch_range(Store(spark, base).history, start, end).select("norad_id", "epoch", "gp_id")


def history_for_launches(spark: SparkSession, base: str, launches=None) -> DataFrame:
    s = Store(spark, base)
    return H.history_for_launches(s.history, s.catalogue, launches).select("norad_id", "epoch", "gp_id")


def exclude_objects(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return H.exclude_objects(s.history, s.tables.ignore_list).select("norad_id", "epoch", "gp_id")


def merge_latest_batch(spark: SparkSession, base: str, cutoff=dt.datetime(2022, 7, 1)) -> DataFrame:
    raw = Store(spark, base).tables.element_sets
    stored, batch = H.split_by_landing(raw, cutoff)
    merged = H.merge_latest_batch(H.clean_history(stored), H.clean_history(batch))
    return merged.select("norad_id", "epoch", "gp_id", "source")


def tle_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    raw = Store(spark, base).tables.element_sets
    return H.validation_failures(raw)


def designator_mismatches(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return O.designator_mismatches(s.history, s.catalogue)


def stale_objects(spark: SparkSession, base: str, as_of=dt.datetime(2023, 1, 1), max_age_days: float = 3) -> DataFrame:
    s = Store(spark, base)
    return S.stale_objects(s.catalogue, s.history, as_of, max_age_days)


def approx_objects_per_day(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_objects_per_day(Store(spark, base).history)


# Requests and bookkeeping

def request_validation(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return R.request_validation(s.tables.run_requests, s.catalogue)


def object_budget(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    s = Store(spark, base)
    return R.object_budget(s.tables.run_requests, s.catalogue, limit)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    t = s.tables
    return R.load_report(t.run_requests, s.catalogue, t.ignore_list, t.fetch_log)


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    t = s.tables
    return R.incremental_refresh(t.run_requests, s.catalogue, t.ignore_list, t.stored_files)


def fetch_schedule(spark: SparkSession, base: str, limit: int = 300) -> DataFrame:
    s = Store(spark, base)
    t = s.tables
    return L.fetch_schedule(t.run_requests, s.catalogue, t.ignore_list, t.stored_files, limit)


def ignore_candidates(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    t = s.tables
    return L.screen_failures(s.requested_history(t.run_requests), t.run_requests, s.catalogue, t.ignore_list, t.fetch_log).candidates


def residual_store_refresh(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Bring the residual store at ``store`` up to date; without one, a new store starts from the landed file records."""
    s = Store(spark, base)
    t = s.tables
    residuals = ResidualStore(spark, store or work_dir(spark, f"residual_store-{uuid.uuid4().hex}"))
    files = residuals.refresh(s.requested_history(t.run_requests), t.run_requests, s.catalogue, t.ignore_list, t.stored_files)
    return files.withColumnRenamed("norad_cat_id", "norad_id")


# Elements, propagation and residuals

def decode_elements(spark: SparkSession, base: str) -> DataFrame:
    return K.decode_elements(Store(spark, base).history)


def propagate_states(spark: SparkSession, base: str, offsets_min=(0, 720, 1440)) -> DataFrame:
    return K.propagate_states(Store(spark, base).history, offsets_min)


def tracking_residuals(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).residuals


def covariance_by_age(spark: SparkSession, base: str, bin_h: int = 6) -> DataFrame:
    return V.covariance_by_age(Store(spark, base).history, bin_h)


def close_approaches(spark: SparkSession, base: str, as_of=dt.datetime(2023, 1, 1), days: float = 7, max_km: float = 50) -> DataFrame:
    return A.close_approaches(Store(spark, base).history, as_of, days, max_km)


def propagation_failures(spark: SparkSession, base: str) -> DataFrame:
    return K.propagation_failures(Store(spark, base).residuals)


def epoch_gaps(spark: SparkSession, base: str) -> DataFrame:
    return W.epoch_gaps(Store(spark, base).history)


def first_n_epochs(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return W.first_n_epochs(Store(spark, base).history, n)


def error_growth_by_gap(spark: SparkSession, base: str, bin_h: int = 6) -> DataFrame:
    return S.error_growth_by_gap(Store(spark, base).residuals, bin_h)


def monthly_error_trend(spark: SparkSession, base: str) -> DataFrame:
    return S.monthly_error_trend(Store(spark, base).residuals)


def object_extremes(spark: SparkSession, base: str) -> DataFrame:
    return S.object_extremes(Store(spark, base).residual_rows)


def ephemeris_grid(spark: SparkSession, base: str, step_min: int = 60) -> DataFrame:
    return S.ephemeris_grid(Store(spark, base).pairing_history, step_min)


def build_residuals(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    t = s.tables
    return O.build_residuals(s.requested_history(t.run_requests), t.run_requests, s.catalogue, t.ignore_list)


def launch_observations(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).observations


# Quality presets and population profiles

def quality_filter(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return Q.quality_filter(Store(spark, base).run_observations(run))


def filter_funnel(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return Q.filter_funnel(Store(spark, base).run_observations(run))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_values(_preset(Store(spark, base), "learning", "learning"))


def observations_by_category(spark: SparkSession, base: str) -> DataFrame:
    return P.observations_by_category(_preset(Store(spark, base), "learning", "learning"))


def object_profile(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return P.object_profile(_preset(Store(spark, base), "strict", run))


def object_first(spark: SparkSession, base: str) -> DataFrame:
    return P.object_first(_preset(Store(spark, base), "learning", "learning"))


def shape_prevalence(spark: SparkSession, base: str) -> DataFrame:
    return P.shape_prevalence(object_first(spark, base))


def shape_census(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return P.shape_census(_preset(Store(spark, base), "broad", run))


def _object_bands(spark, base, value, band_set, run="analysis"):
    prof = object_profile(spark, base, run)
    return P.band_counts(prof, value, band_set, "n_objects").select("band", "n_objects")


def mass_class_objects(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return _object_bands(spark, base, "max_mass_kg", "mass_objects", run)


def volume_class_objects(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return _object_bands(spark, base, "max_volume_m3", "volume_objects", run)


def area_class_objects(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return _object_bands(spark, base, "max_area_avg_m2", "area_objects", run)


def id_range_objects(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return _object_bands(spark, base, "norad_id", "id_ranges", run)


def mass_class_observations(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    obs = _preset(Store(spark, base), "strict", run)
    return P.band_counts(obs, "mass_kg", "mass_observations", "n_rows").select("band", "n_rows")


def assign_bands(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    obs = _preset(Store(spark, base), "strict", run)
    return obs.select(F.inline(P.bands_of()), "request_id", "norad_id", "epoch")


def band_rollup(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return P.band_rollup(volume_class_objects(spark, base, run))


def mean_cross_section(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return P.mean_cross_section(_preset(Store(spark, base), "strict", run))


def cadence_vs_error(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return P.cadence_vs_error(_preset(Store(spark, base), "strict", run))


def launch_tracking_quality(spark: SparkSession, base: str, run: str = "analysis") -> DataFrame:
    return S.launch_tracking_quality(Store(spark, base).run_observations(run))


def approx_launch_error_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_launch_error_quantiles(Store(spark, base).observations)


def object_lookup(spark: SparkSession, base: str, norad_id: int = 19950) -> DataFrame:
    obs = Store(spark, base).observations
    return obs.where(F.col("norad_id") == F.lit(int(norad_id))).select("request_id", "epoch", "radius_km", "gap_s")


def radius_series(spark: SparkSession, base: str, bucket_h: int = 24) -> DataFrame:
    return P.radius_series(_preset(Store(spark, base), "strict", "analysis"), bucket_h)


def band_radius_series(spark: SparkSession, base: str, bucket_h: int = 24) -> DataFrame:
    return P.band_radius_series(_preset(Store(spark, base), "strict"), bucket_h)


# Distributions

def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return D.correlation_matrix(_preset(Store(spark, base), "short_gap"))


def letter_values(spark: SparkSession, base: str) -> DataFrame:
    return D.letter_values(_preset(Store(spark, base), "short_gap"))


def approx_letter_values(spark: SparkSession, base: str) -> DataFrame:
    return D.letter_values(_preset(Store(spark, base), "short_gap"), approximate=True)


def kde_by_object(spark: SparkSession, base: str) -> DataFrame:
    return D.kde_by_object(_preset(Store(spark, base), "short_gap"))


def kde_2d(spark: SparkSession, base: str) -> DataFrame:
    return D.kde_2d(_preset(Store(spark, base), "short_gap"))


def pair_histogram(spark: SparkSession, base: str, x: str = "gap_s", y: str = "pos_err_km", bins: int = 20) -> DataFrame:
    return D.pair_histogram(_preset(Store(spark, base), "short_gap"), x, y, bins)


def measure_distributions(spark: SparkSession, base: str) -> DataFrame:
    return D.measure_distributions(_preset(Store(spark, base), "short_gap"))


def along_track_density(spark: SparkSession, base: str) -> DataFrame:
    """Joint density of the along-track error and the whole position error."""
    return D.kde_2d(_preset(Store(spark, base), "short_gap"), "pos_err_km", "err_along_km")


def band_histograms(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Histograms of each observation band and, as band set ``object``, of each object."""
    own = F.struct(F.lit("object").alias("band_set"), F.col("norad_id").cast("string").alias("band"))
    return D.group_histograms(_preset(Store(spark, base), "strict"), F.array_append(P.bands_of(), own), bins=bins)


def data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    from ..sources.dictionary import data_dictionary as dictionary

    return dictionary(Store(spark, base).observations, ["request_id", "norad_id", "epoch"])
