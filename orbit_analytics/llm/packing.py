"""Pack tokenized documents into sequences of a fixed length by harmonic classes.

A piece belongs to class ``k`` when ``k`` of its length, but not ``k + 1``, fit
a sequence.  Every sequence of a class takes exactly ``k`` pieces, so a piece's
sequence follows from its rank in the class alone and workers fill sequences
without seeing each other's documents.  A document is cut where a whole piece
would leave too much padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbit_analytics.llm.batches import small_batches, text_slices, tidy
from orbit_analytics.llm.encoding import encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, per_sequence long, part long, rank long"
PLACES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1 << 16)
def cut_lengths(length: int, capacity: int, padding: float) -> tuple[int, ...]:
    """Cut a document's last ``length`` (under ``capacity``) ids into pieces whose classes pad at most ``padding``."""
    pieces = []
    while length:
        count = capacity // length
        if capacity - count * length <= padding * capacity:
            pieces.append(length)
            break
        pieces.append(capacity // (count + 1))
        length -= pieces[-1]
    return tuple(pieces)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, padding: float, with_ids: bool) -> DataFrame:
    """One row per piece, with its class and its rank among its task's pieces of that class."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        ranks: dict[int, int] = {}
        for batch in text_slices(batches, 1):
            rows, data = [], []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode(batch.column(1).to_pylist())):
                ids = np.append(np.frombuffer(ids, encode.dtype), end_id).astype("<u4")
                start = 0
                for length in (capacity,) * (len(ids) // capacity) + cut_lengths(len(ids) % capacity, capacity, padding):
                    own, count = ids[start:start + length].tobytes(), capacity // length
                    ranks[count] = ranks.get(count, -1) + 1
                    rows.append((doc_id, start, length, zlib.crc32(own), len(ids), count, part, ranks[count]))
                    start += length
                    if with_ids:
                        data.append(own)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            names = [field.split()[0] for field in PIECES.split(", ")]
            if with_ids:
                columns, names = [*columns, pa.array(data, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)
        encode.forget()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(tidy(cut), PIECES + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   padding: float = 0.02, with_ids: bool = False) -> DataFrame:
    """Pack the token ids of ``text`` into sequences of at most ``capacity`` ids.

    Returns a row per piece: its document and start there, its length and
    CRC-32 (ids as little-endian unsigned 32-bit integers), the document's
    length with its ``end_id``, the piece's sequence and its offset there;
    ``with_ids`` adds the ids in that form.  Sequence ids and offsets have no
    gaps.  Null and empty texts are documents of ``end_id`` alone; null and
    repeated document ids are packed like any other row; other columns are
    ignored; an empty table gives no rows.

    Each class leaves fewer pieces than one sequence takes.  Those of all
    classes, a number that depends on ``capacity`` only, share sequences
    first-fit, longest first.
    """
    with small_batches(docs.sparkSession):
        pieces = cut_documents(docs, tokenizer, capacity, end_id, padding, with_ids).checkpoint()

    # Ranks run through all tasks: each task's first rank is a sum over the tasks before it.
    before = Window.partitionBy("per_sequence").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("per_sequence", "part").agg(F.count("*").alias("n")).select(
        "per_sequence", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.sum("n").over(Window.partitionBy("per_sequence")).alias("total"))
    classes = counts.groupBy("per_sequence").agg((F.max("total") / F.col("per_sequence")).cast("long").alias("filled"))
    earlier = Window.orderBy("per_sequence").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("per_sequence", "filled", F.coalesce(F.sum("filled").over(earlier), F.lit(0)).alias("base"),
                             F.sum("filled").over(Window.partitionBy()).alias("all_filled"))
    ranked = (pieces.join(counts.join(classes, "per_sequence"), ["per_sequence", "part"])
              .withColumn("rank", F.col("first") + F.col("rank"))
              .withColumn("sequence", F.floor(F.col("rank") / F.col("per_sequence"))))

    places = PLACES + ", ids binary" * with_ids
    columns = [field.split()[0] for field in places.split(", ")]
    inside = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = (ranked.where("sequence < filled").withColumn("sequence_id", F.col("base") + F.col("sequence"))
             .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(columns))

    def first_fit(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "per_sequence", "rank"], ascending=[False, True, True])
        used: list[int] = []
        places = []
        lowest, last = 0, None
        for length in rest["length"]:
            lowest = lowest if length == last else 0  # equal pieces need not look at full sequences again
            while lowest < len(used) and used[lowest] + length > capacity:
                lowest += 1
            if lowest == len(used):
                used.append(0)
            places.append((lowest, used[lowest]))
            used[lowest] += length
            last = length
        first = rest["all_filled"].iloc[0]
        return rest.assign(sequence_id=[first + s for s, _ in places], offset=[o for _, o in places])[columns]

    rest = ranked.where("sequence >= filled").groupBy("all_filled").applyInPandas(first_fit, places)
    return whole.unionByName(rest)
