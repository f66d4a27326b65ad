"""Timestamp helpers for naive-UTC (``TIMESTAMP_NTZ``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _unix_zero() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _unix_zero(), c)


def micros_to_ntz(us: Column) -> Column:
    """Naive timestamp ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, _unix_zero())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end``, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1e6)


def parse_iso_ntz(text: Column | str) -> Column:
    """ISO text with or without fractional seconds to a naive timestamp.

    Text that does not parse gives null instead of failing the job.
    """
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("timestamp_ntz")


def floor_to_step(ts: Column | str, step_us: int) -> Column:
    """Floor a naive timestamp to a whole multiple of ``step_us`` since 1970."""
    us = ntz_micros(ts)
    return micros_to_ntz(F.floor(us / F.lit(step_us)).cast("long") * F.lit(step_us))
