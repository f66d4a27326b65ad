"""Catalogue pages: flatten, select payloads and build the object catalogue.

A catalogue page holds up to a few dozen objects in a nested list.  The
pages are exploded into one row per item (no shuffle), and the one
deduplicating step, the latest item per catalogue number, is an
aggregate whose map-side partial collapses repeated fetches early.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attribute name in the pages -> column name in the catalogue.
ATTRIBUTE_COLUMNS = {
    "satno": "norad_id",
    "cosparId": "cospar_id",
    "vimpelId": "vimpel_id",
    "objectClass": "object_class",
    "name": "name",
    "shape": "shape",
    "mass": "mass_kg",
    "width": "width_m",
    "height": "height_m",
    "depth": "depth_m",
    "diameter": "diameter_m",
    "xSectAvg": "area_avg_m2",
    "xSectMax": "area_max_m2",
    "xSectMin": "area_min_m2",
    "span": "span_m",
}

FLAT_COLUMNS = [
    "fetch_id", "item_pos", "launch_id", "page_number", "fetched_at", "item_id",
    *ATTRIBUTE_COLUMNS.values(),
]

CATALOGUE_COLUMNS = [
    "norad_id", "launch_id", "cospar_id", "vimpel_id", "name", "shape", "mass_kg",
    "width_m", "height_m", "depth_m", "diameter_m", "area_avg_m2", "area_max_m2",
    "area_min_m2", "span_m", "antennas", "panels", "rods", "volume_m3",
]

PAYLOAD_CLASS = "Payload"

# Appendage kinds written in shape text as "+ <count> <word>".
APPENDAGE_WORDS = {"antennas": "Ant", "panels": "Pan", "rods": "Rod", "dishes": "Dish"}


def flatten_catalogue(pages: DataFrame) -> DataFrame:
    """One row per item of every page, repeated fetches included."""
    items = pages.select(
        "fetch_id", "launch_id", "page_number", "fetched_at",
        F.posexplode("data").alias("item_pos", "item"),
    )
    return items.select(
        "fetch_id", F.col("item_pos").cast("int").alias("item_pos"), "launch_id", "page_number",
        "fetched_at", F.col("item.id").alias("item_id"),
        *[F.col(f"item.attributes.{src}").alias(dst) for src, dst in ATTRIBUTE_COLUMNS.items()],
    )


def is_payload() -> Column:
    return (F.col("object_class") == F.lit(PAYLOAD_CLASS)) & (F.col("norad_id") >= 1)


def filter_payloads(flat: DataFrame, launches: Iterable[str] | None = None) -> DataFrame:
    """Payload items with a valid catalogue number, of ``launches`` (all when None)."""
    out = flat.where(is_payload())
    if launches is not None:
        out = out.where(F.col("launch_id").isin(list(launches)))
    return out


def appendage_count(shape: Column, word: str) -> Column:
    """The whole number between '+ ' and ' <word>' in ``shape``; 0 if absent.

    Case-sensitive; a count of several digits is read whole.
    """
    pattern = r"\+ (\d+) " + word
    found = F.regexp_extract(shape, pattern, 1)
    return F.coalesce(F.nullif(found, F.lit("")).try_cast("int"), F.lit(0))


def box_volume(height: Column, width: Column, depth: Column) -> Column:
    """Box volume in m³; null when any dimension is null."""
    return height * width * depth


def shape_appendages(flat: DataFrame) -> DataFrame:
    """Appendage counts of every distinct non-null shape text."""
    shapes = flat.select("shape").where(F.col("shape").isNotNull()).distinct()
    return shapes.select("shape", *[appendage_count(F.col("shape"), w).alias(k)
                                    for k, w in APPENDAGE_WORDS.items()])


def build_catalogue(flat: DataFrame) -> DataFrame:
    """One typed row per catalogued payload.

    When a catalogue number appears in several fetched items, the item of
    the latest fetch wins (ties to the larger fetch id, then the later
    page and position), so a refetch that
    corrects a mass replaces the older value.
    """
    payloads = filter_payloads(flat)
    attrs = [c for c in CATALOGUE_COLUMNS[1:15]]
    latest = payloads.groupBy("norad_id").agg(
        F.max_by(F.struct(*attrs), F.struct("fetched_at", "fetch_id", "page_number", "item_pos")).alias("_item")
    )
    out = latest.select("norad_id", *[F.col(f"_item.{c}").alias(c) for c in attrs])
    return out.select(
        *CATALOGUE_COLUMNS[:15],
        *[appendage_count(F.col("shape"), APPENDAGE_WORDS[k]).alias(k) for k in ("antennas", "panels", "rods")],
        box_volume(F.col("height_m"), F.col("width_m"), F.col("depth_m")).alias("volume_m3"),
    )


def launch_members(catalogue: DataFrame) -> DataFrame:
    """Per launch, the ascending list of its payloads' catalogue numbers."""
    return catalogue.groupBy("launch_id").agg(
        F.sort_array(F.collect_set("norad_id")).alias("norad_ids")
    ).select("launch_id", "norad_ids", F.size("norad_ids").cast("long").alias("n_objects"))
