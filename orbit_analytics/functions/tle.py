"""Decode the public two-line element format with built-in column functions.

Columns are 1-based and inclusive, as in the published layout:

line 1: 3-7 catalogue number, 19-20 epoch year (57-99 is 19xx), 21-32 day
of year with fraction, 34-43 half the first derivative of mean motion,
54-61 drag term with implied point and signed exponent, 69 checksum.

line 2: 3-7 catalogue number, 9-16 inclination, 18-25 right ascension of
the ascending node, 27-33 eccentricity with implied leading point, 35-42
argument of perigee, 44-51 mean anomaly (all degrees), 53-63 mean motion
(rev/day), 64-68 revolution number, 69 checksum.

Everything stays inside the JVM: substrings, ``try_cast`` and arithmetic.
A field that does not parse becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import MICROS_PER_DAY, micros_to_ntz

LINE_LENGTH = 69


def _field(line: Column, start: int, length: int) -> Column:
    return F.substring(line, start, length)


def _num(text: Column, to: str = "double") -> Column:
    return F.trim(text).try_cast(to)


def _digit_sum(text: Column) -> Column:
    """Sum of the digits in ``text`` with each '-' counting 1.

    Counted per symbol as ``length - length(text without the symbol)`` so
    the whole check compiles to plain string functions.
    """
    n = F.length(text)
    total = n - F.length(F.replace(text, F.lit("-"), F.lit("")))
    for d in range(1, 10):
        total = total + F.lit(d) * (n - F.length(F.replace(text, F.lit(str(d)), F.lit(""))))
    return total


def checksum_ok(line: Column) -> Column:
    """True when column 69 equals the digit sum of columns 1-68 modulo 10."""
    expected = _field(line, 69, 1).try_cast("int")
    return F.coalesce((_digit_sum(_field(line, 1, 68)) % 10) == expected, F.lit(False))


def tle_epoch_micros(line1: Column) -> Column:
    """Epoch written in line 1 as microseconds since 1970, exact.

    A day fraction has 8 decimals, and 1e-8 day is exactly 864 microseconds,
    so decimal arithmetic gives the epoch without rounding error.
    """
    yy = _num(_field(line1, 19, 2), "int")
    year = F.when(yy < 57, yy + 2000).otherwise(yy + 1900)
    day = _num(_field(line1, 21, 12), "decimal(20,10)")
    jan1 = F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long")
    in_year = F.round((day - F.lit(1)) * F.lit(MICROS_PER_DAY), 0).cast("long")
    return jan1 * F.lit(MICROS_PER_DAY) + in_year


def drag_term(line1: Column) -> Column:
    """Columns 54-61: sign, five digits after an implied point, signed exponent."""
    sign = F.trim(_field(line1, 54, 1))
    mantissa = F.concat(sign, F.lit("."), _field(line1, 55, 5)).try_cast("double")
    exponent = _num(_field(line1, 60, 2), "int")
    return mantissa * F.pow(F.lit(10.0), exponent)


def eccentricity(line2: Column) -> Column:
    """Columns 27-33 with an implied leading '0.'; blanks read as zeros."""
    digits = F.replace(_field(line2, 27, 7), F.lit(" "), F.lit("0"))
    return F.when(F.length(F.trim(_field(line2, 27, 7))) > 0,
                  F.concat(F.lit("0."), digits).try_cast("double"))


def decoded_fields(line1: Column, line2: Column) -> dict[str, Column]:
    """Typed fields of one element set, keyed by output column name."""
    epoch_us = tle_epoch_micros(line1)
    return {
        "tle_epoch_us": epoch_us,
        "tle_epoch": micros_to_ntz(epoch_us),
        "ndot_half": _num(_field(line1, 34, 10)),
        "bstar": drag_term(line1),
        "inclination_deg": _num(_field(line2, 9, 8)),
        "raan_deg": _num(_field(line2, 18, 8)),
        "eccentricity": eccentricity(line2),
        "argp_deg": _num(_field(line2, 35, 8)),
        "mean_anomaly_deg": _num(_field(line2, 44, 8)),
        "mean_motion_rev_day": _num(_field(line2, 53, 11)),
        "rev_number": _num(_field(line2, 64, 5), "int"),
    }


FIELD_NAMES = [
    "tle_epoch", "ndot_half", "bstar", "inclination_deg", "raan_deg", "eccentricity",
    "argp_deg", "mean_anomaly_deg", "mean_motion_rev_day", "rev_number",
]


def structure_ok(line1: Column, line2: Column) -> Column:
    """Length, line numbers, matching catalogue numbers and both checksums."""
    return F.coalesce(
        (F.length(line1) == LINE_LENGTH)
        & (F.length(line2) == LINE_LENGTH)
        & (_field(line1, 1, 2) == "1 ")
        & (_field(line2, 1, 2) == "2 ")
        & (_field(line1, 3, 5) == _field(line2, 3, 5))
        & checksum_ok(line1)
        & checksum_ok(line2),
        F.lit(False),
    )


def with_decoded(df, line1: str = "tle_line1", line2: str = "tle_line2"):
    """Add decoded element columns and a ``valid`` flag to ``df``."""
    l1, l2 = F.col(line1), F.col(line2)
    out = df.withColumns({f"tle_{k}" if k == "bstar" else k: v
                          for k, v in decoded_fields(l1, l2).items()})
    parsed = F.lit(True)
    for name in FIELD_NAMES + ["tle_epoch_us"]:
        col = "tle_bstar" if name == "bstar" else name
        parsed = parsed & F.col(col).isNotNull()
    return out.withColumn("valid", structure_ok(l1, l2) & parsed)


def first_failed_check(line1: Column, line2: Column, norad_id: Column, epoch: Column) -> Column:
    """Name of the first failing text check of an element set, or null.

    Checks in order: missing, length, line_number, checksum,
    catalogue_number, epoch (line-1 epoch more than 1 ms from ``epoch``).
    """
    from .timecols import ntz_micros

    five = F.lpad(norad_id.cast("string"), 5, "0")
    epoch_gap = F.abs(tle_epoch_micros(line1) - ntz_micros(epoch))
    return (
        F.when(line1.isNull() | line2.isNull(), F.lit("missing"))
        .when((F.length(line1) != LINE_LENGTH) | (F.length(line2) != LINE_LENGTH), F.lit("length"))
        .when((_field(line1, 1, 2) != "1 ") | (_field(line2, 1, 2) != "2 "), F.lit("line_number"))
        .when(~checksum_ok(line1) | ~checksum_ok(line2), F.lit("checksum"))
        .when((_field(line1, 3, 5) != _field(line2, 3, 5)) | (_field(line1, 3, 5) != five),
              F.lit("catalogue_number"))
        .when(epoch_gap.isNull() | (epoch_gap > 1000), F.lit("epoch"))
    )
