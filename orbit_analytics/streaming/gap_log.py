"""A log of update-gap alerts: when each was raised, and when a late element set took it back.

A gap longer than the limit lies between an object's last epoch of one day and
its first epoch of a later one, so those two epochs are all that is kept of
each object and day.  A micro-batch may bring many landing dates at once, as
after a pause; every date in it gets its own events.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_DAY, micros_to_ntz, ntz_micros, parse_iso_ntz
from ..session import materialize
from .upsert_log import read_latest, write_batch

EVENT_SCHEMA = "norad_id bigint, prev_epoch timestamp_ntz, epoch timestamp_ntz, event string, batch_date date, gap_s double"
DAY_SCHEMA = "norad_id bigint, day bigint, first bigint, last bigint"

#: The arrival of epochs known before the micro-batch; those of the batch count days since 1970.
KNOWN = -(1 << 31)


def neighbours_over_time(epochs: pd.DataFrame) -> pd.DataFrame:
    """All pairs of epochs of one object that were neighbours at the end of some date.

    ``since`` is the date from which they were, ``until`` the one on which an
    epoch between them arrived.  Each epoch ends at most one pair more than it
    takes off the stack, so there are at most two pairs an epoch.
    """
    pairs, open_epochs = [], []  # open epochs arrived before all that follow them
    for epoch, arrival in epochs.sort_values("epoch")[["epoch", "arrival"]].itertuples(index=False):
        between = None
        while open_epochs and open_epochs[-1][1] > arrival:
            before, came = open_epochs.pop()
            pairs.append((before, epoch, came, between))
            between = came
        if open_epochs:
            before, came = open_epochs[-1]
            pairs.append((before, epoch, arrival, between))
            if came == arrival:
                open_epochs.pop()
        open_epochs.append((epoch, arrival))
    out = pd.DataFrame(pairs, columns=["previous", "epoch", "since", "until"]).astype({"until": "Int64"})
    out.insert(0, "norad_id", epochs["norad_id"].iloc[0])
    return out


class GapAlertLog:
    """Appends the alert events of each micro-batch of landed element sets to the log under ``path``.

    Events and days are written under the number of their micro-batch.  One
    that is repeated after a failure reads only what earlier ones left and
    replaces its own output, so no event is lost or logged twice.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_h: float = 72):
        if max_gap_h <= 0:
            raise ValueError("max_gap_h must be positive")
        self.spark = spark
        self.path = path
        self.max_gap_us = int(max_gap_h * 3_600_000_000)
        # Epochs of the same day must be too close together for an alert.
        self.day_us = min(MICROS_PER_DAY, self.max_gap_us)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = batch.select(F.col("norad_cat_id").alias("norad_id"), ntz_micros(parse_iso_ntz("epoch")).alias("epoch"),
                              F.unix_date(F.col("landed_at").cast("date")).alias("arrival")).dropna()
        landed = landed.withColumn("day", F.floor(F.col("epoch") / F.lit(self.day_us)))
        days = read_latest(batch.sparkSession, f"{self.path}/days", ["norad_id", "day"], DAY_SCHEMA, batch_id - 1)
        known = days.join(landed.select("norad_id").distinct(), "norad_id", "left_semi").select(
            "norad_id", "day", F.explode(F.array("first", "last")).alias("epoch"), F.lit(KNOWN).alias("arrival"))
        epochs = materialize(known.unionByName(landed).groupBy("norad_id", "day", "epoch").agg(F.min("arrival").alias("arrival")))
        write_batch(self._events(epochs), f"{self.path}/events", batch_id)
        changed = epochs.groupBy("norad_id", "day").agg(
            F.min("epoch").alias("first"), F.max("epoch").alias("last"), F.max("arrival").alias("arrival"))
        write_batch(changed.where(F.col("arrival") > KNOWN).drop("arrival"), f"{self.path}/days", batch_id)

    def _events(self, epochs: DataFrame) -> DataFrame:
        # Only epochs that were the first or last of their day on some date can
        # have been next to one of another day.  That leaves a few epochs a day
        # of the most often updated object too.
        day = Window.partitionBy("norad_id", "day")
        so_far = (Window.unboundedPreceding, -1)
        edges = epochs.select(
            "norad_id", "epoch", "arrival",
            F.min("arrival").over(day.orderBy("epoch").rowsBetween(*so_far)).alias("before"),
            F.min("arrival").over(day.orderBy(F.desc("epoch")).rowsBetween(*so_far)).alias("after"),
        ).where("before is null or arrival < before or after is null or arrival < after")
        pairs = edges.select("norad_id", "epoch", "arrival").groupBy("norad_id").applyInPandas(
            neighbours_over_time, "norad_id bigint, previous bigint, epoch bigint, since int, until int")
        gap = F.col("epoch") - F.col("previous")
        event = lambda name, date: F.struct(F.lit(name).alias("event"), F.col(date).alias("arrival"))
        found = pairs.where(gap > self.max_gap_us).select(
            "norad_id", "previous", "epoch", F.inline(F.array(event("raised", "since"), event("retracted", "until"))))
        return found.where(F.col("arrival") > KNOWN).select(
            "norad_id", micros_to_ntz(F.col("previous")).alias("prev_epoch"), micros_to_ntz(F.col("epoch")).alias("epoch"),
            "event", F.date_from_unix_date("arrival").alias("batch_date"), (gap / F.lit(1e6)).alias("gap_s"))

    def events(self) -> DataFrame:
        """All events logged so far."""
        path, schema = f"{self.path}/events", f"{EVENT_SCHEMA}, batch_id bigint"
        # Makes the folder where nothing has landed yet.
        self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(path)
        return self.spark.read.schema(schema).parquet(path).drop("batch_id")
