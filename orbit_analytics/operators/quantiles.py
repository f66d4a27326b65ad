"""Exact quantiles of groups of any size.

Spark's ``percentile`` aggregate buffers every distinct value of a group in
one task.  Here equal values are counted first, then dealt out in ranges of
group and value, so that a large group spans several tasks.  The count of a
group's values in earlier ranges gives each value its ranks, and only the
values at the wanted ranks go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], out: str = "_q") -> DataFrame:
    """Per group: count ``n`` and the array of exact quantiles ``qs`` of ``value`` (nulls ignored).

    A quantile is interpolated between the closest ranks at position
    q * (n - 1), as ``percentile`` does.  Rows with a null group are left out.
    """
    keys = list(groups) or ["_all"]
    rows = df if groups else df.withColumn("_all", F.lit(0))
    counts = (rows.select(*keys, F.col(value).cast("double").alias("_v")).dropna()
              .groupBy(*keys, "_v").agg(F.count("*").alias("_copies")))
    # Written before ranges are drawn, as that reads the rows twice, and after, as they are used twice.
    ranged = materialize(materialize(counts).repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()))

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(*keys, "_range").agg(F.sum("_copies").alias("_held"))
              .select(*keys, "_range", F.sum("_held").over(group).alias("n"),
                      F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.join(ranges, [*keys, "_range"])
              .withColumn("_end", F.col("_before") + F.sum("_copies").over(inside))
              .withColumn("_start", F.col("_end") - F.col("_copies")))

    holds = lambda rank: (F.col("_start") <= rank) & (rank < F.col("_end"))
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), (F.lit(float(q)) * (F.col("n") - 1)).alias("_at")) for i, q in enumerate(qs)])
    found = ranked.select(*keys, "n", "_v", "_start", "_end", F.inline(
        F.filter(wanted, lambda w: holds(F.floor(w["_at"])) | holds(F.ceil(w["_at"])))))
    low, high = F.floor("_at"), F.ceil("_at")
    ends = found.groupBy(*keys, "n", "_i", "_at").agg(
        F.max(F.when(holds(low), F.col("_v"))).alias("_low"), F.max(F.when(holds(high), F.col("_v"))).alias("_high"))
    between = F.when(low == high, F.col("_low")).otherwise((high - F.col("_at")) * F.col("_low") + (F.col("_at") - low) * F.col("_high"))
    listed = F.array_sort(F.collect_list(F.struct("_i", between.alias("_value"))))
    return ends.groupBy(*keys, "n").agg(F.transform(listed, lambda s: s["_value"]).alias(out)).select(*groups, "n", out)
