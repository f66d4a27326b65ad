"""Element-set history: cleaning, windows, membership and upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import ntz_micros, parse_iso_ntz
from ..functions.tle import first_failed_check

DOUBLE_ELEMENTS = [
    "mean_motion", "eccentricity", "inclination", "ra_of_asc_node",
    "arg_of_pericenter", "mean_anomaly", "bstar",
]

CLEAN_COLUMNS = [
    "norad_id", "epoch", "gp_id", "cospar_id", "object_name", *DOUBLE_ELEMENTS,
    "rcs_size", "launch_date", "tle_line1", "tle_line2",
]

DEFAULT_WINDOW = (dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1))


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def typed_columns(element_sets: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Typed element-set rows: parsed epoch and dates (null where the text does not parse), NaN as null.

    Source bookkeeping (file, comment, creation and landing times, ...)
    is dropped, except for the columns in ``also``.
    """
    return element_sets.select(
        F.col("norad_cat_id").alias("norad_id"),
        parse_iso_ntz("epoch").alias("epoch"),
        "gp_id",
        F.col("object_id").alias("cospar_id"),
        "object_name",
        *[_nan_to_null(c) for c in DOUBLE_ELEMENTS],
        "rcs_size",
        F.col("launch_date").try_cast("date").alias("launch_date"),
        "tle_line1",
        "tle_line2",
        *also,
    )


def typed_history(element_sets: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Typed element-set rows, without those whose epoch text does not parse."""
    typed = typed_columns(element_sets, also)
    return typed.where(F.col("epoch").isNotNull() & F.col("norad_id").isNotNull())


def clean_history(element_sets: DataFrame, columns: list[str] | None = None,
                  bucket_us: int | None = None, also: Iterable[str] = (),
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One typed row per (norad_id, epoch): the earliest-published record.

    Exact repeats share a gp_id, and among rows of the same object and
    epoch the smallest gp_id wins.  ``columns`` limits the payload carried
    (so the scan reads only those columns).

    Without ``bucket_us`` the choice is a plain aggregate whose map-side
    partial collapses copies before the shuffle.  With ``bucket_us`` the
    rows are hash-partitioned once by (norad_id, time bucket) and the
    output keeps that partitioning and a ``_bucket`` column, so the
    per-object pairing that follows (:mod:`..operators.pairing`) needs no
    second shuffle of the history and a hot object is spread over its
    buckets.

    ``extra`` adds columns that sum up all landed rows of an object and epoch,
    from the landed columns in ``also``.
    """
    typed = typed_history(element_sets, also)
    wanted = CLEAN_COLUMNS if columns is None else [c for c in CLEAN_COLUMNS if c in columns or c == "gp_id"]
    payload = [c for c in wanted if c not in ("norad_id", "epoch")]
    keys = ["norad_id", "epoch"]
    if bucket_us is not None:
        typed = typed.withColumn("_bucket", F.floor(ntz_micros("epoch") / F.lit(int(bucket_us))).cast("long"))
        typed = typed.repartition("norad_id", "_bucket")
        keys = ["norad_id", "_bucket", "epoch"]
    best = typed.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.col("gp_id")).alias("_row"),
                                    *[column.alias(name) for name, column in (extra or {}).items()])
    kept = [*(extra or {}), *(["_bucket"] if bucket_us is not None else [])]
    return best.select("norad_id", "epoch", *[F.col(f"_row.{c}").alias(c) for c in payload], *kept)


def filter_epoch_range(history: DataFrame, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]) -> DataFrame:
    """Element sets strictly inside ``(start, end)``; bounds are excluded."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return history.where((F.col("epoch") > lo) & (F.col("epoch") < hi))


def history_for_launches(history: DataFrame, catalogue: DataFrame, launches: Iterable[str] | None = None) -> DataFrame:
    """History of the catalogued payloads of ``launches`` (all when None).

    A semi-join: each history row appears at most once whatever the number
    of matching catalogue rows, and the designator is not compared.
    """
    members = catalogue.select("norad_id", "launch_id")
    if launches is not None:
        members = members.where(F.col("launch_id").isin(list(launches)))
    return history.join(members.select("norad_id"), "norad_id", "left_semi")


def exclude_objects(history: DataFrame, ignore_list: DataFrame) -> DataFrame:
    """History without ignore-listed objects (an anti-join on the id)."""
    ignored = ignore_list.select(F.col("norad_cat_id").alias("norad_id")).where(F.col("norad_id").isNotNull())
    return history.join(ignored, "norad_id", "left_anti")


def merge_latest_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert cleaned ``batch`` history into cleaned ``stored`` history.

    An object present in the batch loses its whole stored history, even
    epochs the batch lacks; other objects keep theirs.  Applying the same
    batch again gives the same table.
    """
    batch_ids = batch.select("norad_id").distinct()
    kept = stored.join(batch_ids, "norad_id", "left_anti").withColumn("source", F.lit("stored"))
    return kept.unionByName(batch.withColumn("source", F.lit("batch")))


def split_by_landing(element_sets: DataFrame, cutoff=dt.datetime(2022, 7, 1)) -> tuple[DataFrame, DataFrame]:
    """Split raw history into rows landed before ``cutoff`` and the rest."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    return element_sets.where(F.col("landed_at") < c), element_sets.where(F.col("landed_at") >= c)


def _text_check(element_sets: DataFrame) -> Column:
    return first_failed_check(F.col("tle_line1"), F.col("tle_line2"), F.col("norad_cat_id"),
                              parse_iso_ntz("epoch"))


def validation_failures(element_sets: DataFrame) -> DataFrame:
    """Records whose element-line text fails a check, once per gp_id, with the first failed check.

    The check runs on every landed row before any shuffle; only failing
    rows are grouped, and copies of a record (same gp_id) collapse there.
    """
    checked = element_sets.select("gp_id", "norad_cat_id", _text_check(element_sets).alias("reason"))
    failing = checked.where(F.col("reason").isNotNull())
    return failing.groupBy("gp_id").agg(
        F.any_value("norad_cat_id").alias("norad_id"), F.any_value("reason").alias("reason")
    )


def split_valid(element_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows that pass the text checks, unchanged, and the quarantined ones with a reason."""
    checked = element_sets.withColumn("_reason", _text_check(element_sets))
    passed = checked.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return passed, quarantined
