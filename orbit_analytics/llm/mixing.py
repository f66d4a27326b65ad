"""Mix sources to target weights by Pareto order sampling.

A source whose target is ``r`` times its size takes every document
``floor(r)`` times for certain.  The rest of the target is a sample in which
longer documents are more likely than short ones: documents are ranked by
random odds divided by their inclusion odds, and those of lowest rank are taken
until the source's words are used up.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbit_analytics.llm.words import word_count
from orbit_analytics.session import checkpoint_dir

#: Words of a document that is preferred half as much as the longest.
HALF_SIZE = 200


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float, within: tuple[str, ...] = ()) -> DataFrame:
    """Words to take of each source, worked out apart for all values of the columns ``within``.

    ``sizes`` has ``source`` and ``source_size``; other columns stay.  Sources in code-point order,
    null last, get ``weights`` in turn and share ``share`` of all words; none
    gets more than ``most`` times its size, and what it can't take goes to the
    others by weight.  That is one common level: a target is the smaller of the
    cap and level times weight.
    """
    order = Window.partitionBy(*within).orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
                .withColumn("cap", most * F.col("source_size"))
                .withColumn("full_at", F.col("cap") / F.col("weight")))
    rising = Window.partitionBy(*within).orderBy("full_at", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(*within)
    levels = weighted.withColumn(
        "level", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward))
    # With the fullest sources capped one by one the level rises, and falls once a source is capped too early.
    return (levels.withColumn("common", F.max("level").over(everything))
            .select(*sizes.columns, F.least("cap", F.col("common") * F.col("weight")).alias("target")))


def inclusion_chance(part: Column, size: Column, source_size: Column, weighed: Column) -> Column:
    """The chance of a document of ``size`` words when a ``part`` of its source's words is to be sampled.

    ``weighed`` sums standing times size over the source.  Chances lie around
    ``part`` so that the words expected are ``part`` of all.
    """
    away = (standing(size) - F.when(source_size > 0, weighed / source_size).otherwise(0.0)) / 1000
    return part + away * F.least(part, 1 - part)


def standing(size: Column) -> Column:
    """How much a document of ``size`` words is preferred, from 0 to 1000; 500 at ``HALF_SIZE`` words."""
    return F.floor(1000 * size / (size + HALF_SIZE))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17, steps: int = 1 << 16, within: tuple[str, ...] = ()) -> DataFrame:
    """Return each document with the number of ``copies`` the mix takes of it.

    Columns: ``doc_id``, ``source``, ``size`` (words of the text, 0 for null),
    ``source_size``, ``target`` (words to take of the source), ``copies`` and
    ``row_hash`` (a hash of ``doc_id`` and text that finds the row again).
    Words taken miss a source's target by half a document at most.  The random
    odds come from ``seed`` and the row's hash, so a rerun takes the same
    documents; equal rows are interchangeable.  Null is a source of its own;
    other columns are ignored; an empty table gives no rows.

    Rows that differ in the columns ``within`` are mixed apart: ``source_size``
    and ``target`` then are those of the source's part there.

    No source is ordered as a whole.  Its ranks fall into ``steps`` steps with
    their sums of words, and only the step in which the target is reached is
    put in order.
    """
    checkpoint_dir(docs.sparkSession)
    row_hash = F.xxhash64("doc_id", "text")
    part_of = [*within, "source"]
    same_source = reduce(and_, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in part_of))
    of_source = [F.col(c).alias(f"of_{c}") for c in part_of]
    sized = docs.select("doc_id", *part_of, word_count(F.col("text")).alias("size"), row_hash.alias("row_hash")).checkpoint()
    sources = sized.groupBy(*part_of).agg(F.sum("size").alias("source_size"), F.sum(standing(F.col("size")) * F.col("size")).alias("weighed"))
    targets = source_targets(sources, weights, share, most, within)
    targets = targets.select(
        *of_source, "source_size", "target", "weighed",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))

    random = (F.pmod(F.xxhash64(F.lit(seed), "row_hash"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    part = F.col("rate") - F.floor("rate")
    ranked = (sized.join(targets, same_source).drop(*[f"of_{c}" for c in part_of])
              .withColumn("whole", F.floor("rate")).withColumn("random", random)
              .withColumn("chance", inclusion_chance(part, F.col("size"), F.col("source_size"), F.col("weighed")))
              .withColumn("rank", F.when(part > 0, F.col("random") / (1 - F.col("random")) / (F.col("chance") / (1 - F.col("chance")))))
              # Ranks run from 0 to infinity; their share of the way there makes even steps.
              .withColumn("step", F.floor(steps * F.col("rank") / (F.col("rank") + (1 - part) / part)).cast("int")))

    steps_so_far = Window.partitionBy(*part_of).orderBy("step")
    sums = (ranked.where("step is not null").groupBy(*part_of, "step")
            .agg(F.sum("size").alias("words"), F.first("target").alias("target"),
                 F.first("whole").alias("whole"), F.first("source_size").alias("source_size"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("through", F.sum("words").over(steps_so_far)))
    reached = (sums.where("through > rest").groupBy(*part_of)
               .agg(F.min(F.struct("step", (F.col("through") - F.col("words")).alias("earlier"), "rest")).alias("last"))
               .select(*of_source, "last"))

    placed = ranked.join(reached, same_source, "left").drop(*[f"of_{c}" for c in part_of])
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", "row_hash"]
    inside = F.col("step") == F.col("last.step")
    taken = F.when(F.col("step") < F.coalesce("last.step", F.lit(steps + 1)), 1).otherwise(0)
    clear = placed.where(~F.coalesce(inside, F.lit(False))).withColumn("copies", (F.col("whole") + taken).cast("long"))
    before = Window.partitionBy(*part_of).orderBy("rank", "row_hash", "size").rowsBetween(Window.unboundedPreceding, -1)
    used = F.col("last.earlier") + F.coalesce(F.sum("size").over(before), F.lit(0))
    edge = placed.where(inside).withColumn("used", used).withColumn(
        "copies", (F.col("whole") + F.when(F.col("used") + F.col("size") / 2 <= F.col("last.rest"), 1).otherwise(0)).cast("long"))
    return clear.select(columns).unionByName(edge.select(columns))
