"""Phrase collocations by Toivonen's mining: a sample proposes, full passes decide.

The phrases that a sample of documents finds often enough, and their negative
border (phrases it left out though all their parts are among them), are counted
over all documents.  A border phrase that turns out frequent is a failure of
the sample: longer phrases around it were never counted.  A further pass counts
all that such phrases can grow into, so that no frequent phrase is missed
whatever the sample held.

Phrases are told apart by 64-bit hashes of their words and language while they
are counted; a set of them is a bitmap of fixed size.  Phrases that share a bit
with a member only add to what is counted.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbit_analytics.llm.batches import text_slices, tidy
from orbit_analytics.llm.folders import written
from orbit_analytics.llm.shingles import BLOCK_BYTES, STEP, byte_class, hash_words, mix

LONGEST = 4
UNKNOWN = "und"
#: Bytes that end a piece of text, which no phrase crosses.
ENDS = b".,;:!?\n\v\f\r"
_END, _GAP = byte_class(ENDS), byte_class(ENDS + b" \t")
_CUT = re.compile(b"[" + re.escape(ENDS) + b"]")
#: Bits of a bitmap of phrases, as a power of two: 16 MB.
MAP_BITS = 27
#: Hashes counted at a time by a task, and phrases whose texts it holds.
COUNTED, NAMED = 1 << 21, 500_000


class Phrases(NamedTuple):
    """All phrases of a block of text: where words start and stop, the part they are in, and hashes by number of words.

    ``hashes[n][i]`` stands for the ``n + 1`` words from word ``i`` on, and
    ``whole[n][i]`` tells whether they lie in one piece.  ``marks`` has a
    number for each word that depends on the words of its part alone.
    """

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    parts: np.ndarray
    marks: np.ndarray
    hashes: list[np.ndarray]
    whole: list[np.ndarray]


def read_phrases(langs: list[str], parts: list[bytes]) -> Phrases:
    """The phrases of ``parts``, each in the language at its place in ``langs``."""
    data = b"\n".join(parts) + b"\n"
    points = np.frombuffer(data, np.uint8)
    starts, stops, words = hash_words(points, _GAP)
    own = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, "right")
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    words = words ^ np.array([seeds[lang] for lang in langs], np.uint64)[own]
    piece = np.cumsum(_END[points], dtype=np.int32)[starts]
    hashes, whole = [words], [np.ones(len(words), bool)]
    for n in range(1, LONGEST):
        hashes.append(mix(hashes[-1][:-1] * STEP + words[n:]))
        whole.append(piece[n:] == piece[:len(piece) - n] if n < len(piece) else np.zeros(0, bool))
    sums = np.append(np.uint64(0), np.cumsum(words))
    bounds = np.searchsorted(own, np.arange(len(parts) + 1))
    marks = (mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(33)).astype(np.int32)
    return Phrases(data, starts, stops, own, marks[own], hashes, whole)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Phrases]]:
    """The phrases of whole texts in blocks; a long text is cut where a piece ends."""
    langs: list[str] = []
    parts: list[bytes] = []
    size = 0
    for batch in text_slices(batches, 1):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rest = text.encode("utf-8", "surrogatepass")
            while rest:
                end = _CUT.search(rest, BLOCK_BYTES)
                part, rest = (rest[:end.start()], rest[end.end():]) if end else (rest, b"")
                if parts and size + len(part) > BLOCK_BYTES:
                    yield langs, read_phrases(langs, parts)
                    langs, parts, size = [], [], 0
                langs.append(lang)
                parts.append(part)
                size += len(part)
    if parts:
        yield langs, read_phrases(langs, parts)


def bitmap(hashes: DataFrame) -> np.ndarray:
    """The set of ``hash`` values as a bitmap; no more than its own size reaches the driver."""
    cells = (hashes.select(F.shiftrightunsigned("hash", 64 - MAP_BITS).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    found = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return found


def within(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in the bitmap ``members``: all that are, and a few more."""
    bits = hashes >> np.uint64(64 - MAP_BITS)
    return (members[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def both_parts(inside: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which phrases lie in one piece and have both of their parts of one word less ``inside``."""
    return whole & inside[:-1] & inside[1:]


def count_hashes(docs: DataFrame, choose: Callable[[Phrases], Iterator[np.ndarray]]) -> DataFrame:
    """How often each phrase occurs, by ``hash``, and the mark of one text that holds it, its ``witness``.

    ``choose`` tells which of the phrases of one word, of two and so on count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, marks, size = [], [], 0

        def rows() -> pa.RecordBatch:
            hashes, first, copies = np.unique(np.concatenate([np.array([], np.uint64), *held]), return_index=True, return_counts=True)
            witness = np.concatenate([np.array([], np.int32), *marks])[first]
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(copies), pa.array(witness)], ["hash", "copies", "witness"])

        for _, phrases in text_blocks(batches):
            for hashes, chosen in zip(phrases.hashes, choose(phrases)):
                held.append(hashes[chosen])
                marks.append(phrases.marks[:len(chosen)][chosen])
                size += len(held[-1])
            if size > COUNTED:
                yield rows()
                held, marks, size = [], [], 0
        yield rows()

    counted = docs.mapInArrow(tidy(count), "hash long, copies long, witness int")
    return counted.groupBy("hash").agg(F.sum("copies").alias("copies"), F.min("witness").alias("witness"))


def name_phrases(docs: DataFrame, frequent: Broadcast, missed: Broadcast, witnessed: Broadcast) -> DataFrame:
    """Find the words of ``frequent`` phrases, and count all that ``missed`` ones can grow into.

    A phrase around a missed one counts while its parts are frequent or may
    turn out to be, so whatever the length, one pass closes the border.  The
    words of other phrases are read in the text that is their witness, with 0
    ``copies``.  The empty phrase counts all words of a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, str]] = {}
        copies: Counter = Counter()
        words: Counter = Counter()

        def rows() -> pa.RecordBatch:
            found = [(key, *name, copies[key]) for key, name in names.items()] + [(None, lang, "", number) for lang, number in words.items()]
            columns = list(zip(*found)) or [()] * 4
            kinds = {"hash": pa.uint64(), "lang": pa.string(), "phrase": pa.string(), "copies": pa.int64()}
            table = pa.RecordBatch.from_pydict({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})
            return table.set_column(0, "hash", table.column(0).view(pa.int64()))

        for langs, phrases in text_blocks(batches):
            for lang, number in zip(langs, np.bincount(phrases.parts, minlength=len(langs)).tolist()):
                words[lang] += number
            places = phrases.marks.astype(np.uint64) << np.uint64(32)
            for n, (hashes, whole) in enumerate(zip(phrases.hashes, phrases.whole)):
                around = within(hashes, missed.value)
                if n:
                    around |= both_parts(inside, whole) & (grown[:-1] | grown[1:])
                grown = around & whole
                inside = (within(hashes, frequent.value) | grown) & whole
                at = np.flatnonzero(grown | inside & within(hashes ^ places[:len(hashes)], witnessed.value))
                unique, first, numbers = np.unique(hashes[at], return_index=True, return_counts=True)
                for key, place, number in zip(unique.tolist(), at[first].tolist(), (numbers * grown[at[first]]).tolist()):
                    copies[key] += number
                    if key not in names:
                        text = phrases.data[phrases.starts[place]:phrases.stops[place + n]].lower()
                        names[key] = langs[phrases.parts[place]], b" ".join(text.split()).decode("utf-8", "surrogatepass")
            if len(names) > NAMED:
                yield rows()
                names, copies, words = {}, Counter(), Counter()
        yield rows()

    return docs.mapInArrow(tidy(count), "hash long, lang string, phrase string, copies long")


def frequent_phrases(docs: DataFrame, least: int = 30, share: int = 8) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times in its language, with its exact ``copies``.

    One in ``share`` documents is the sample.  The empty phrase has the number
    of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    send = docs.sparkSession.sparkContext.broadcast
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("lang", "text")
    texts = texts.select("lang", "text")

    proposed = count_hashes(sample, lambda phrases: phrases.whole)
    listed = send(bitmap(proposed.where(F.col("copies") >= max(2, least // share))))

    def listed_and_border(phrases: Phrases) -> Iterator[np.ndarray]:
        yield phrases.whole[0]
        for n in range(1, LONGEST):
            yield both_parts(within(phrases.hashes[n - 1], listed.value) & phrases.whole[n - 1], phrases.whole[n])

    found = written(count_hashes(texts, listed_and_border).where(F.col("copies") >= least))

    @F.pandas_udf("boolean")
    def was_listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(within(hashes.to_numpy(np.int64).view(np.uint64), listed.value))

    marked = found.select(F.col("hash").bitwiseXOR(F.shiftleft(F.col("witness").cast("long"), 32)).alias("hash"))
    named = written(name_phrases(texts, send(bitmap(found)), send(bitmap(found.where(~was_listed("hash")))), send(bitmap(marked))))
    words = named.where("phrase = ''").groupBy("lang", "phrase").agg(F.sum("copies").alias("copies"))
    counted = found.select("hash", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("copies"), F.col("copies").alias("known"))
    phrases = (named.where("phrase != ''").withColumn("known", F.lit(None).cast("long")).unionByName(counted).groupBy("hash")
               .agg(F.max(F.struct("lang", "phrase")).alias("name"), F.coalesce(F.max("known"), F.sum("copies")).alias("copies")))
    return phrases.where(F.col("copies") >= least).select("name.lang", "name.phrase", "copies").unionByName(words)


def phrase_scores(counts: DataFrame) -> DataFrame:
    """Score phrases of two words and more by how closely their parts keep together.

    A phrase found ``a`` times is cut where ``a / (l + r)`` is lowest, with
    ``l`` and ``r`` the counts of what stands before and after the cut; the
    score is 2,000,000 times that, rounded down, and the first of equal cuts
    counts.  Phrases that mostly occur (80% and more) inside a longer one are
    left out.
    """
    sized = counts.where("phrase != ''").withColumn("words", F.size(F.split("phrase", " ")))
    cuts = (sized.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            
            .withColumn("before", F.expr("substring_index(phrase, ' ', cut)")).withColumn("after", F.expr("substring_index(phrase, ' ', cut - words)")))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("copies"))
    for side, count in (("before", "l"), ("after", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(side), F.col("copies").alias(count)), ["lang", side])
    score = F.expr("cast(copies as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    scored = (cuts.groupBy("lang", "phrase").agg(F.first("copies").alias("a"), F.min(F.struct(score, "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))

    # A phrase that is mostly inside a longer one is mostly inside one of a single word more.
    longer = sized.where("words > 2").select(
        "lang", "copies", F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))").alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("copies").alias("longer"))
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80").drop("longer"))


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words of each ``lang``, by ``rank`` from 1.

    Texts are read whole, with A-Z in lower case.  Columns: ``lang``, ``rank``,
    ``phrase``, its count ``a`` (``least`` or more), the counts ``l`` and ``r``
    of its two parts, ``n`` words of the language and the ``score`` of
    :func:`phrase_scores`.  Ties go to the more frequent phrase, then to the
    first in byte order.  A null language is ``und``; null and empty texts have
    no phrases; repeated rows count each time, whatever their ids; other
    columns are ignored; an empty table gives no rows.
    """
    counts = written(frequent_phrases(docs, least))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each language are among the best of its parts, so that no task orders a whole language.
    scored = phrase_scores(counts).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(best)).cast("long")).where(F.col("rank") <= most)
    words = counts.where("phrase = ''").select("lang", F.col("copies").alias("n"))
    return scored.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
