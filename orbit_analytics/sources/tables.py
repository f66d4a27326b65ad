"""Declared schemas and readers of the landed tables.

Every reader applies an explicit schema, so a file whose columns drift
fails loudly instead of silently changing types, and the scan reads only
the columns a job selects (Parquet column pruning and filter pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("satno", T.LongType()),
    T.StructField("cosparId", T.StringType()),
    T.StructField("vimpelId", T.LongType()),
    T.StructField("objectClass", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.StringType()),
    T.StructField("mass", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("diameter", T.DoubleType()),
    T.StructField("xSectAvg", T.DoubleType()),
    T.StructField("xSectMax", T.DoubleType()),
    T.StructField("xSectMin", T.DoubleType()),
    T.StructField("span", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "element_sets": T.StructType([
        T.StructField("gp_id", T.LongType()),
        T.StructField("norad_cat_id", T.LongType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("epoch", T.StringType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("mean_motion", T.DoubleType()),
        T.StructField("eccentricity", T.DoubleType()),
        T.StructField("inclination", T.DoubleType()),
        T.StructField("ra_of_asc_node", T.DoubleType()),
        T.StructField("arg_of_pericenter", T.DoubleType()),
        T.StructField("mean_anomaly", T.DoubleType()),
        T.StructField("bstar", T.DoubleType()),
        T.StructField("mean_motion_dot", T.DoubleType()),
        T.StructField("mean_motion_ddot", T.DoubleType()),
        T.StructField("semimajor_axis", T.DoubleType()),
        T.StructField("period", T.DoubleType()),
        T.StructField("apoapsis", T.DoubleType()),
        T.StructField("periapsis", T.DoubleType()),
        T.StructField("rev_at_epoch", T.LongType()),
        T.StructField("element_set_no", T.LongType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("rcs_size", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("launch_date", T.StringType()),
        T.StructField("decay_date", T.StringType()),
        T.StructField("tle_line0", T.StringType()),
        T.StructField("tle_line1", T.StringType()),
        T.StructField("tle_line2", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]),
    "catalogue_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("launch_id", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("data", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("attributes", ATTRIBUTES),
        ]))),
    ]),
    "run_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("launch_id", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("force_regen", T.BooleanType()),
    ]),
    "ignore_list": T.StructType([
        T.StructField("norad_cat_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]),
    "fetch_log": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("norad_cat_id", T.LongType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body_bytes", T.LongType()),
        T.StructField("rows_returned", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]),
    "stored_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("launch_id", T.StringType()),
        T.StructField("norad_cat_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The landed inputs of one store, read lazily by name.

    ``Tables(spark, base).element_sets`` is the element-set history of the
    store under ``base``; each attribute is a fresh lazy scan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
