"""Size checks that decide whether a join side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have to be broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large side.  Beyond the bound the join falls back to a shuffle join,
    which adaptive execution may still turn into a broadcast or split when
    skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar_row(aggregated: DataFrame) -> dict:
    """The single row of a global aggregate as a dict of plain values.

    Used to turn a handful of global statistics (count, minimum, maximum)
    into literals for the next stage instead of joining every row to them.
    """
    rows = aggregated.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("expected a one-row aggregate")
    return rows[0].asDict()
