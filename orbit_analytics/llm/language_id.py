"""Language identification by rank-order profiles.

A profile is a language's most frequent character n-grams in order of
frequency.  A document is compared by the out-of-place distance: how far each
of its own most frequent n-grams is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbit_analytics.llm.batches import release_memory

#: n-grams of a profile, and of a document.
RANKS = 300
UNKNOWN = "und"


class Profiles(NamedTuple):
    """Languages; all their n-grams in ascending order; each one's rank by language (``RANKS`` if it has none)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else 1, for the gap between words."""
    return np.array([c if chr(c).isalpha() else 1 for c in range(0x110000)], np.int64)


def top_grams(text: str) -> np.ndarray:
    """The text's most frequent 1- to 3-grams of letters and word gaps, most frequent first; ties by code point.

    Upper and lower case count as equal; anything but letters is a gap between words.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[points]
    codes = codes[np.append(True, np.maximum(codes[1:], codes[:-1]) > 1)]  # one gap is enough
    if len(codes) < 2:
        return np.array([], np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    grams = np.concatenate([codes[codes > 1], pairs, pairs[:-1] << 21 | codes[2:]])
    grams.sort()
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(np.append(starts, len(grams)))
    if len(starts) > RANKS:  # only counts that can be among the first are put in order
        least = np.partition(counts, len(counts) - RANKS)[len(counts) - RANKS]
        starts, counts = starts[counts >= least], counts[counts >= least]
    return grams[starts[np.argsort(-counts, kind="stable")[:RANKS]]]


def learn_profiles(docs: DataFrame, per_language: int = 1000) -> Profiles:
    """Learn a profile from at most ``per_language`` documents of each ``lang``.

    The documents are those of smallest hash of text, so a rerun takes the same.
    Equal texts of a language count once.  Each adds its own ranking, so long
    documents count no more than short ones.  Rows without text or language are
    left out.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).select(
        "lang", F.least(F.lit(1.0), 2.0 * per_language / F.col("texts")).alias("share"))
    # A hash below twice the share wanted leaves few rows to put in order.
    near = (known.join(F.broadcast(counts), "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("share") * (1 << 30))
            .dropDuplicates(["lang", "hash"]))
    order = Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 30)), "hash")
    sample = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tops = [top_grams(text) for text in batch["text"]]
            yield pd.DataFrame({
                "lang": np.repeat(batch["lang"].to_numpy(object), [len(t) for t in tops]),
                "gram": np.concatenate([*tops, np.array([], np.int64)]),
                "weight": np.concatenate([*(RANKS - np.arange(len(t)) for t in tops), np.array([], np.int64)])})

    weights = sample.select("lang", "text").mapInPandas(rank, "lang string, gram long, weight long").groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
    best = Window.partitionBy("lang").orderBy(F.desc("weight"), "gram")
    rows = weights.withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < RANKS).toPandas()
    languages = sorted(rows["lang"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), RANKS, np.int64)
    ranks[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["lang"])] = rows["rank"]
    return Profiles(languages, grams, ranks)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest profile's language and how near it is: 1 for equal ranks, 0 for no n-gram in common."""
    own = top_grams(text or "")
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    places = np.arange(len(own))
    away = np.abs(profiles.ranks[at] - places[:, None])
    # An n-gram that a profile lacks is as far away as can be.
    distance = np.where(known[:, None] & (profiles.ranks[at] < RANKS), away, RANKS).sum(axis=0)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (RANKS * len(own)))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, replacing columns of these names.

    Whole texts are read.  Null texts and texts without letters are ``und``
    with score 0; of equally near languages the first by name is taken.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest_language(t, profiles) for t in texts], columns=["lang_pred", "score"])
            del texts
        release_memory()

    # Marked so that a filter on the language does not make Spark predict twice.
    found = docs.withColumn("_language", predict.asNondeterministic()(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from learning: one in ``folds`` by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
