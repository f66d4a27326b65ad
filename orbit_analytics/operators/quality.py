"""The four outlier presets applied before analyses and training.

A preset is one conjunction of strict comparisons; a null fails every
comparison, so rows whose propagation failed (null error) fail them all.
Presets are data: ``PRESETS`` maps each name to its predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRESET_NAMES = ["short_gap", "broad", "strict", "learning"]


def _between_open(c: str, lo: float, hi: float) -> Column:
    return (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))


def preset_predicate(name: str) -> Column:
    """The predicate of preset ``name``; null compares as false."""
    if name == "short_gap":
        p = (F.col("pos_err_km") < 5) & (F.col("gap_s") < 10000)
    elif name == "broad":
        p = (_between_open("gap_s", 1, 150000) & (F.col("pos_err_km") < 10)
             & (F.col("bstar") > 0) & (F.col("mass_kg") > 0.1))
    elif name == "strict":
        p = (_between_open("gap_s", 1, 150000) & (F.col("pos_err_km") < 5)
             & (F.col("area_avg_m2") > 0.00009999) & _between_open("bstar", 0, 0.007)
             & F.col("width_m").isNotNull())
    elif name == "learning":
        p = F.col("pos_err_km") < 5
    else:
        raise ValueError(f"unknown preset {name!r}; use one of {PRESET_NAMES}")
    return F.coalesce(p, F.lit(False))


def apply_preset(observations: DataFrame, name: str) -> DataFrame:
    """Observations passing preset ``name``."""
    return observations.where(preset_predicate(name))


def quality_filter(observations: DataFrame) -> DataFrame:
    """One row per (preset, observation key) for every preset an observation passes.

    The presets are evaluated as flags in one pass and the passing pairs
    are exploded, so the observations are read once for all four.
    """
    flags = F.array(*[F.when(preset_predicate(p), F.lit(p)) for p in PRESET_NAMES])
    tagged = observations.select("request_id", "norad_id", "epoch", F.explode(flags).alias("preset"))
    return tagged.where(F.col("preset").isNotNull()).select("preset", "request_id", "norad_id", "epoch")


def filter_funnel(observations: DataFrame) -> DataFrame:
    """Rows before and after each preset, and kept rows with a name, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n_before")]
    for p in PRESET_NAMES:
        kept = preset_predicate(p)
        aggs += [F.count_if(kept).alias(f"{p}__after"),
                 F.count_if(kept & F.col("name").isNotNull()).alias(f"{p}__named")]
    counts = observations.agg(*aggs)
    rows = ", ".join(f"'{p}', `{p}__after`, `{p}__named`" for p in PRESET_NAMES)
    return counts.selectExpr("n_before", f"stack({len(PRESET_NAMES)}, {rows}) as (preset, n_after, n_named)").select(
        "preset", "n_before", F.col("n_after").cast("long"), F.col("n_named").cast("long")
    )
