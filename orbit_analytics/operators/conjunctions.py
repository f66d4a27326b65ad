"""Close approaches between tracked objects, without comparing all of them.

Every object is predicted once a minute.  Objects are dealt out by minute and
region of space, with a margin wide enough that two that come close before the
next minute meet in one region; there a grid of cells finds near pairs, and
straight relative motion leaves the few that can come within the limit.  The
exact closest moment is then searched with the full orbit model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sgp4_arrow import sgp4_arrays
from ..plans.sizing import broadcast_if_small
from ..session import materialize
from .residuals import ELEMENTS, decoded_sets

#: Seconds between two predictions of an object.
STEP_S = 60
#: No two objects in closed near-earth orbits part faster than this, in km/s.
FASTEST_KM_S = 21.0
#: What straight relative motion can be wrong by within half a step, in km.
BENT_KM = 3.0
#: Side of a region, in km; about half of the near-earth orbits' radius.
REGION_KM = 4000.0
#: Rows predicted at a time.
ROWS = 1000
MODEL = [c for c in ELEMENTS if c not in ("valid", "tle_epoch_us")]
STATE = ["x", "y", "z", "vx", "vy", "vz"]


def latest_elements(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each object's newest valid element set with an epoch before ``as_of``."""
    before = decoded_sets(history.where(F.col("epoch") < F.lit(as_of).cast("timestamp_ntz"))).where("valid")
    newest = before.groupBy("norad_id").agg(F.max_by(F.struct(*MODEL, "tle_epoch_us"), "epoch").alias("set"))
    return newest.select("norad_id", "set.*")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[0]`` numbers from ``starts[0]`` on, then ``sizes[1]`` from ``starts[1]`` on, and so forth."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def near_pairs(group: np.ndarray, state: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the same ``group`` whose cells, ``reach`` km wide, touch: each pair once."""
    cell = np.floor(state[:, :3] / reach).astype(np.int64) + (1 << 9)
    key = (group << 10 | cell[:, 0]) << 20 | cell[:, 1] << 10 | cell[:, 2]
    order = np.argsort(key, kind="stable")
    key = key[order]
    ours, theirs = [], []
    for x, y, z in product((-1, 0, 1), repeat=3):
        if (x, y, z) < (0, 0, 0):
            continue  # the other side of the pair looks this way
        wanted = key + (x << 20) + (y << 10) + z
        first = np.searchsorted(key, wanted) if x or y or z else np.arange(1, len(key) + 1)
        sizes = np.searchsorted(key, wanted, "right") - first
        ours.append(np.repeat(np.arange(len(key)), sizes))
        theirs.append(ranges(first, sizes))
    return order[np.concatenate(ours)], order[np.concatenate(theirs)]


def predict_minutes(elements: DataFrame, as_of_us: int, days: float, reach: float) -> DataFrame:
    """Positions and velocities at every step, once for each region in reach."""
    steps = int(days * 86400 // STEP_S) + 1
    side = max(REGION_KM, reach)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
                step = (column["hour"][:, None] * 60 + np.arange(60)).ravel()
                inside = step < steps
                column = {name: np.repeat(values, 60)[inside] for name, values in column.items()}
                step = step[inside]
                minutes = (as_of_us - column["tle_epoch_us"]) / 6e7 + step * (STEP_S / 60)
                position, velocity, status = sgp4_arrays(*[column[name] for name in MODEL], minutes, np.ones(len(step), bool))
                good = status == 0
                state = np.hstack([position, velocity])[good]
                low, high = (np.floor((state[:, :3] + d) / side).astype(np.int64) for d in (-reach / 2, reach / 2))
                for corner in product((0, 1), repeat=3):
                    here = ((np.array(corner) == 0) | (high > low)).all(axis=1)
                    region = np.where(corner, high, low)[here] + 64
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(step[good][here]), pa.array(region @ np.array([1 << 14, 1 << 7, 1])), pa.array(column["norad_id"][good][here]),
                         *[pa.array(values) for values in state[here].T]], ["step", "region", "norad_id", *STATE])

    hours = F.explode(F.sequence(F.lit(0), F.lit((steps - 1) // 60))).alias("hour")
    dealt = elements.select("*", hours).repartition("norad_id", "hour")
    return dealt.mapInArrow(predict, "step long, region long, norad_id long, " + ", ".join(f"{c} double" for c in STATE))


def candidate_steps(states: DataFrame, max_km: float, reach: float) -> DataFrame:
    """Pairs that straight relative motion brings within ``max_km`` within half a step: norad_a, norad_b, step."""

    def screen(table: pa.Table) -> pa.RecordBatch:
        step, region, ids = (table.column(c).to_numpy() for c in ("step", "region", "norad_id"))
        state = np.stack([table.column(c).to_numpy() for c in STATE], axis=1)
        group = np.cumsum(np.append(False, (np.diff(step) != 0) | (np.diff(region) != 0)))
        a, b = near_pairs(group, state, reach)
        apart, parting = np.hsplit(state[b] - state[a], 2)
        square = np.maximum((parting**2).sum(axis=1), 1e-12)
        when = np.clip(-(apart * parting).sum(axis=1) / square, -STEP_S / 2, STEP_S / 2)
        near = np.linalg.norm(apart + parting * when[:, None], axis=1) < max_km + BENT_KM
        a, b = a[near], b[near]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b])), pa.array(step[a])], ["norad_a", "norad_b", "step"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest else table
            step, region = table.column("step").to_numpy(), table.column("region").to_numpy()
            last = int(np.flatnonzero((step != step[-1]) | (region != region[-1]))[-1] + 1) if (step[0], region[0]) != (step[-1], region[-1]) else 0
            if last:  # the last group may go on in the next batch
                yield screen(table.slice(0, last))
            rest = table.slice(last)
        if rest:
            yield screen(rest)

    dealt = states.repartition("step", "region").sortWithinPartitions("step", "region")
    return dealt.mapInArrow(find, "norad_a long, norad_b long, step long").distinct()


def closest_moments(candidates: DataFrame, as_of_us: int, days: float) -> DataFrame:
    """The closest moment within half a step of each candidate: its distance, time and relative speed."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}

            def relative(seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                """Distance, how fast half its square grows, and relative speed, ``seconds`` after the start."""
                (p, v, _), (q, w, _) = (sgp4_arrays(
                    *[column[f"{side}_{name}"] for name in MODEL], (as_of_us - column[f"{side}_tle_epoch_us"]) / 6e7 + seconds / 60,
                    np.ones(len(seconds), bool)) for side in "ab")
                apart, parting = q - p, w - v
                return np.linalg.norm(apart, axis=1), (apart * parting).sum(axis=1), np.linalg.norm(parting, axis=1)

            low = np.maximum(column["step"] * STEP_S - STEP_S / 2, 0.0)
            high = np.minimum(column["step"] * STEP_S + STEP_S / 2, days * 86400.0)
            best, best_at, speed = np.full(len(low), np.inf), low, np.zeros(len(low))

            def keep(seconds: np.ndarray) -> np.ndarray:
                nonlocal best, best_at, speed
                distance, growth, now = relative(seconds)
                closer = distance < best
                best, best_at, speed = np.where(closer, distance, best), np.where(closer, seconds, best_at), np.where(closer, now, speed)
                return growth

            # Where the distance shrinks at first and grows in the end, its least lies where neither is so.
            falling, rising = keep(low), keep(high)
            for _ in range(10):
                share = np.clip(falling / np.where(falling < rising, falling - rising, -1.0), 0.0, 1.0)
                middle = low + np.where((falling < 0) & (rising > 0), share, 0.0) * (high - low)
                growth = keep(middle)
                left = growth < 0
                # The end that stays counts half, so that it is replaced before long.
                low, falling, high, rising = (np.where(left, middle, low), np.where(left, growth, falling / 2),
                                              np.where(left, high, middle), np.where(left, rising / 2, growth))
            yield pa.RecordBatch.from_arrays(
                [batch.column("norad_a"), batch.column("norad_b"), pa.array(best), pa.array(np.round(best_at * 1e6).astype(np.int64)), pa.array(speed)],
                ["norad_a", "norad_b", "min_km", "after_us", "rel_speed_km_s"])

    return candidates.mapInArrow(search, "norad_a long, norad_b long, min_km double, after_us long, rel_speed_km_s double")


def close_approaches(history: DataFrame, as_of: dt.datetime = dt.datetime(2023, 1, 1), days: float = 7, max_km: float = 50) -> DataFrame:
    """Pairs of objects that pass within ``max_km`` of each other in the ``days`` from ``as_of`` on.

    Each object follows its newest valid element set before ``as_of``; moments
    at which a prediction fails don't count.  One row per pair with its
    closest approach: ``min_km``, the moment ``tca`` and ``rel_speed_km_s``.
    """
    as_of_us = int((as_of - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    reach = max_km + BENT_KM + FASTEST_KM_S * STEP_S / 2
    elements = materialize(latest_elements(history, as_of))
    found = candidate_steps(predict_minutes(elements, as_of_us, days, reach), max_km, reach)
    for side in "ab":
        own = elements.select(F.col("norad_id").alias(f"norad_{side}"), *[F.col(c).alias(f"{side}_{c}") for c in (*MODEL, "tle_epoch_us")])
        found = found.join(broadcast_if_small(own), f"norad_{side}")
    moments = closest_moments(found, as_of_us, days).where(F.col("min_km") < max_km)
    best = moments.groupBy("norad_a", "norad_b").agg(F.min(F.struct("min_km", "after_us", "rel_speed_km_s")).alias("best"))
    tca = F.timestamp_add("MICROSECOND", F.col("best.after_us"), F.lit(as_of).cast("timestamp_ntz")).alias("tca")
    return best.select("norad_a", "norad_b", "best.min_km", tca, "best.rel_speed_km_s")
