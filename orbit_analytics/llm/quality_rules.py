"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a mask of the rules that count, so a
new policy, or the question what a single rule removes, reads the ledger and
not the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.words import WORD

#: Words in a window that counts as repeated when it is found again.
WINDOW = 8

#: Rule names, bit by bit, with the condition under which a document fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Policies by version: the rules that a document must not fail.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The failure bits that ``policy`` looks at."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure every text and return ``doc_id``, the measurements and ``failures``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word; equal to
    an earlier one), ``n_repeat_words`` (words in 8-word windows found twice or
    more in the text).  A null text measures 0 throughout and so has too few
    words.  Repeated rows and ids are measured row by row; other columns are
    ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
        .select("doc_id", "n_symbols", F.size("words").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")))
    # A window is known by a hash of its words' hashes; equal windows are neighbours once sorted.
    positions = F.sequence(F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(1)))
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(positions, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    windowed = measured.withColumn("windows", windows)
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at")))))
    found = windowed.withColumn("placed", placed).drop("windows", "hashes")
    again = F.filter("placed", lambda own, i: (own["hash"] == F.get("placed", i - 1)["hash"]).eqNullSafe(True)
                     | (own["hash"] == F.get("placed", i + 1)["hash"]).eqNullSafe(True))
    starts = found.withColumn("starts", F.sort_array(F.transform(again, lambda own: own["at"]))).drop("placed")
    # Each repeated window covers its words up to the start of the next one.
    covered = F.aggregate(F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))),
                          F.lit(0), lambda total, words: total + words)
    ledger = starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    return ledger.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, policy: str, column: str = "kept") -> DataFrame:
    """Add ``column``: whether the document passes every rule of ``policy``."""
    return ledger.withColumn(column, F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` removes: documents that fail it, and that fail nothing else."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                                for bit, rule in enumerate(RULES) if rule in POLICIES[policy]]))
    return (counts.select("failed", "count", rules.alias("of")).groupBy(F.col("of.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("of.bit")) != 0, F.col("count")).otherwise(0)).alias("removed"),
                 F.sum(F.when(F.col("failed") == F.col("of.bit"), F.col("count")).otherwise(0)).alias("removed_alone")))
