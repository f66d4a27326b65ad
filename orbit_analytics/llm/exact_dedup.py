"""Exact duplicates, found in steps that stay even when one text fills a third of the rows.

Copies are first combined inside each task, then per digest and salt, then
across the salts of a digest.  Rows only ever combine when their whole texts
are equal; digests just bring them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as it is compared; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def exact_groups(docs: DataFrame, rows_per_salt: int = 10_000) -> DataFrame:
    """Return a row per document with the row that stays of all with an equal text.

    Texts are compared after :func:`lower_ascii`; null counts as empty.  The
    largest ``doc_id`` stays; of repeated rows with that id, one does.  Null ids
    are smaller than any other.  Other columns are ignored, and an empty table
    gives no rows.

    Digests with more than ``rows_per_salt`` rows are spread over salts by the
    task that reads the row, so no step gathers more than about that many
    document ids in one place.  There is at most one such digest per
    ``rows_per_salt`` documents, which bounds the table of salts.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("digest", F.sha2("text", 256))
    salts = (keyed.groupBy("digest").count().where(F.col("count") > rows_per_salt)
             .select("digest", F.ceil(F.col("count") / rows_per_salt).alias("salts")))

    def combine(rows: DataFrame) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct("doc_id")), asc=False)
        return (rows.groupBy("digest", "salt", "text").agg(members.alias("members"))
                .withColumn("top", F.struct(F.col("members")[0]["doc_id"].alias("doc_id"), (-F.col("salt")).alias("salt"))))

    alone = combine(keyed.join(F.broadcast(salts), "digest", "left_anti").withColumn("salt", F.lit(0).cast("long"))).select(
        "digest", "salt", "members", F.col("top").alias("best"), F.size("members").cast("long").alias("group_size"))
    spread = combine(keyed.withColumn("task", F.spark_partition_id()).join(F.broadcast(salts), "digest")
                     .withColumn("salt", F.pmod(F.xxhash64("task"), "salts")))
    best = spread.groupBy("digest", "text").agg(F.max("top").alias("best"), F.sum(F.size("members")).alias("group_size"))
    spread = spread.join(best, ["digest", "text"]).select("digest", "salt", "members", "best", "group_size")

    rows = alone.unionByName(spread).select("*", F.posexplode("members").alias("position", "member"))
    return rows.select(
        F.col("member.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("position") == 0) & (F.col("best.salt") == -F.col("salt"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
