"""Drop lines that a site repeats on many of its pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.batches import text_slices, tidy
from orbit_analytics.llm.folders import written
from orbit_analytics.llm.html_text import blocks
from orbit_analytics.llm.joins import BROADCAST_ROWS


def page_lines(pages: DataFrame) -> DataFrame:
    """Each page with its ``host`` (lower case, null if the URL has none) and the ``lines`` of its visible text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            lines = [[block.text for block in blocks(page or "")] for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lines, pa.list_(pa.string()))],
                                             ["page_id", "host", "lines"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), F.nullif(host, F.lit("")).alias("host"), F.col("html").cast("string"))
    return rows.mapInArrow(tidy(split), "page_id long, host string, lines array<string>")


def drop_site_lines(pages: DataFrame, ratio: float = 0.2, least_pages: int = 3) -> DataFrame:
    """Drop the lines that stand on more than ``ratio`` of their host's pages, and on ``least_pages`` at least.

    A page counts once for a line however often it has it.  Returns ``page_id``,
    ``host``, the remaining ``text`` (lines joined by line feeds), ``n_lines``
    before and ``n_dropped``.  Pages without a host form one site; null pages
    have no lines; repeated rows count as pages of their own; an empty table
    gives no rows.

    Pages are taken apart once and their lines written to the shared folder.
    Counts are summed per task before they are shuffled, and a host has at most
    1 / ``ratio`` times as many repeated lines as a page has lines on average.
    The repeated lines go to the pages unless there are very many of them.
    """
    lined = written(page_lines(pages))
    seen = lined.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
    totals = lined.groupBy(F.col("host").alias("site")).agg(F.count("*").alias("site_pages"))
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    repeated = written(counts.join(totals, F.col("host").eqNullSafe(F.col("site"))).where(F.col("n") > ratio * F.col("site_pages")).select("site", "line"))
    few = repeated.count() <= BROADCAST_ROWS
    repeated = repeated.groupBy("site").agg(F.collect_list("line").alias("repeated"))
    repeated = F.broadcast(repeated) if few else repeated
    kept = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("repeated", F.array().cast("array<bigint>")), F.xxhash64(line)))
    return (lined.join(repeated, F.col("host").eqNullSafe(F.col("site")), "left").withColumn("kept", kept)
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))
