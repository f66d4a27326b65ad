"""Joins that send a small side to every task once its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.folders import written

#: Rows of a few numbers or hashes that a task can well hold (about 50 MB).
BROADCAST_ROWS = 500_000


def counted_broadcast(keys: DataFrame) -> DataFrame:
    """``keys``, written once and counted: broadcast up to ``BROADCAST_ROWS`` rows, shuffled beyond."""
    keys = written(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
