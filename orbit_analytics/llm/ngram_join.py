"""Documents with similar sets of word shingles, by a size-aware join.

Two sets are linked when their Jaccard similarity is at least 3/4.  Small sets
are matched by their subsets: linked ones have one in common that holds three
quarters of either.  Large sets, with too many subsets, are matched by scanning
inverted lists of neighbouring shingles: when a set is sorted by hash, each
shingle and the next form one key.  Sets that differ in few shingles have many
such neighbours in common; long texts that merely quote the same passage have
other shingles in between and do not meet.  The sizes at which one way becomes
cheaper than the other set the boundary; sets close to it take both ways.

Neither way lists the pairs of a group.  Each list gives edges that span its
possible links, and the exact test runs inside the components of those edges.
Large components are first taken apart by short sketches that no linked sets
differ too much in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.batches import text_slices, tidy
from orbit_analytics.llm.components import connected_components
from orbit_analytics.llm.folders import written
from orbit_analytics.llm.joins import counted_broadcast
from orbit_analytics.llm.shingles import STEP, mix, shingle_sets, signature

#: Rows read for each list that a large set is looked up in, as a rule.
LIST_ROWS = 4
#: Most frequent shingles whose frequency orders the lists; the order only affects speed.
FREQUENT = 500_000
#: Shingles counted at a time by a task, and copies there from which one is reported.
COUNT_BLOCK, COUNT_LEAST = 1 << 21, 4
#: Sets compared with each other in one place; larger components are split into blocks.
BLOCK_SETS = 256
#: Shingles of those sets, on average.
BLOCK_SHINGLES = 1_000_000
#: Counts in a sketch, a byte each.
SKETCH_BYTES = 1024


def least_overlap(size: int) -> int:
    """Shingles that a set of ``size`` shares with any set it is linked to."""
    return ceil(3 * size / 4)


def list_keys(size: int) -> int:
    """Keys under which a set of ``size`` is listed, so that it meets all that it is linked to.

    Sets of ``n`` and ``m`` shingles that share ``s`` differ in ``n + m - 2s``,
    and each of these parts one pair of shared neighbours at most.  Linked sets
    keep 2/7 of ``n + m``, less one, and so half of ``n``, less one, out of the
    ``n - 1`` pairs of neighbours.
    """
    return size // 2 + 1


def subset_limit() -> int:
    """The largest size at which listing subsets is no dearer than scanning lists."""
    cost = lambda size: sum(comb(size, k) for k in range(least_overlap(size), size + 1))
    size = 1
    while cost(size + 1) <= LIST_ROWS * list_keys(size + 1):
        size += 1
    return size


def read_sets(docs: DataFrame) -> DataFrame:
    """A row per document with its set's size and signature, and rows with counts of frequent shingles."""
    schema = "doc_id long, text_hash long, n_shingles long, set long, shingle long, copies long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = [], set(), 0

        def counts() -> pa.RecordBatch:
            shingles, copies = np.unique(np.concatenate([np.array([], np.uint64), *held]), return_counts=True)
            often = copies >= COUNT_LEAST
            none = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, none, none, pa.array(shingles[often].view(np.int64)), pa.array(copies[often])], names)

        names = [field.split()[0] for field in schema.split(", ")]
        for batch in text_slices(batches, 2):
            sets = shingle_sets(batch.column(2).to_pylist())
            marks = [signature(s) if len(s) else None for s in sets]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.int64()), none, none], names)
            for own, mark in zip(sets, marks):
                if mark is not None and mark not in seen:
                    seen.add(mark)
                    held.append(own)
                    size += len(own)
            if size > COUNT_BLOCK:
                yield counts()
                held, size = [], 0
        yield counts()

    return docs.mapInArrow(tidy(read), schema)


def list_entries(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The keys under which each distinct set is found: ``key``, ``set``, its size ``n`` and how much ``rest`` follows the key.

    ``frequent`` has shingles in ascending order with their places in the order
    of lists; pairs of two such come last.
    """
    limit = subset_limit()

    def keys(own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = len(own)
        if size <= limit:
            parts = mix(own ^ STEP)
            subsets = [parts[list(chosen)].sum(dtype=np.uint64) for k in range(least_overlap(size), size + 1)
                       for chosen in combinations(range(size), k)]
            yield mix(np.array(subsets, np.uint64) + STEP), np.full(len(subsets), size)
        if size > limit or size >= least_overlap(limit + 1):
            # Linked sets share a pair among the first of either, in any order that depends on the pairs alone.
            pairs = mix(own[:-1] * STEP + own[1:])
            at = np.minimum(np.searchsorted(frequent[0], own), len(frequent[0]) - 1)
            places = np.where(frequent[0][at] == own, frequent[1][at], 0)
            late = np.minimum(places[:-1], places[1:])
            first = pairs[np.argsort(late, kind="stable")][:list_keys(size)]
            yield first, size - 1 - np.arange(len(first))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in text_slices(batches, 0):
            columns: list[list[np.ndarray]] = [[np.array([], np.int64)] for _ in range(4)]
            for own in shingle_sets(batch.column(0).to_pylist()):
                mark = signature(own) if len(own) else None
                if mark is None or mark in seen:
                    continue
                seen.add(mark)
                for key, rest in keys(own):
                    for column, values in zip(columns, (key.view(np.int64), np.full(len(key), mark), np.full(len(key), len(own)), rest)):
                        column.append(values)
            key, mark, size, rest = map(np.concatenate, columns)
            yield pa.RecordBatch.from_pydict({"key": key, "set": mark, "n": size.astype(np.int32), "rest": rest.astype(np.int32)})

    return docs.select("text").mapInArrow(tidy(read), "key long, set long, n int, rest int")


def may_link(n: np.ndarray, rest: np.ndarray, other_n: np.ndarray, other_rest: np.ndarray) -> np.ndarray:
    """Whether sets that first meet at a key can still share enough; ``rest`` counts from the key on."""
    like = 4 * np.minimum(n, other_n).astype(np.int64) >= 3 * np.maximum(n, other_n).astype(np.int64)
    return like & (7 * (np.minimum(rest, other_rest).astype(np.int64) + 1) >= 2 * (n.astype(np.int64) + other_n))


def span_lists(entries: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets of a list that may be linked, directly or through others."""

    def span(sets: np.ndarray, n: np.ndarray, rest: np.ndarray) -> Iterator[tuple[int, int]]:
        left = np.arange(len(sets))
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                at = reached.pop()
                near = may_link(n[left], rest[left], n[at], rest[at])
                yield from ((sets[at], other) for other in sets[left[near]])
                reached += left[near].tolist()
                left = left[~near]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.array([], np.int64)] * 4
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns)]
                if not len(held[0]) or held[0][0] == held[0][-1]:
                    continue
            key = held[0]
            done = len(key) if batch is None else int(np.searchsorted(key, key[-1]))  # the last list may go on
            key, sets, n, rest = (column[:done] for column in held)
            held = [column[done:] for column in held]
            new = np.append(True, (key[1:] != key[:-1]) | (sets[1:] != sets[:-1]))[:len(key)]
            key, sets, n, rest = key[new], sets[new], n[new], rest[new]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
            sizes = np.diff(np.append(starts, len(key)))
            two = starts[sizes == 2]
            two = two[may_link(n[two], rest[two], n[two + 1], rest[two + 1])]
            edges = [np.stack([sets[two], sets[two + 1]], axis=1)]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = slice(start, start + size)
                edges.append(np.array(list(span(sets[own], n[own], rest[own])), np.int64).reshape(-1, 2))
            found = np.unique(np.concatenate(edges), axis=0)
            yield pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})

    ordered = entries.repartition("key").sortWithinPartitions("key", "set")
    return ordered.mapInArrow(tidy(scan), "a long, b long").distinct()


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest position of a set that each one is linked to, directly or through others."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    shingles, at, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(copies > 1) - 1
    kept = copies[at] > 1
    rows, columns = np.repeat(np.arange(count), sizes)[kept], shared[at[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((count, count), np.float64)
    for first in range(0, int(shared[-1]) + 1, 4096):
        own = slice(*np.searchsorted(columns, [first, first + 4096]))
        present = np.zeros((count, 4096), np.float32)
        present[rows[own], columns[own] - first] = 1
        overlap += present @ present.T
    return smallest_linked(100 * overlap >= 75 * (sizes[:, None] + sizes - overlap))


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """The smallest position that each one reaches in a symmetric table of links."""
    np.fill_diagonal(linked, True)
    labels = np.arange(len(linked))
    while True:
        lower = np.where(linked, labels, len(linked)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def deal_blocks(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row once for every pair of its component's blocks that it is in, pair by pair."""
    own = F.pmod("set", "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    place = ["component", "low", "high"]
    return (rows.select("component", *columns, own.alias("own"), other.alias("other"))
            .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *columns)
            .repartition(*place).sortWithinPartitions(*place))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Counts of shingles by their last bits, up to 255; two sketches differ by no more than their sets do."""
    return np.minimum(np.bincount((shingles % np.uint64(SKETCH_BYTES)).astype(np.int64), minlength=SKETCH_BYTES), 255).astype(np.uint8)


def link_sketches(sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """As ``link_sets``, but for sets that may be linked by their sketches."""
    near = np.zeros((len(sizes), len(sizes)), bool)
    for i, (size, own) in enumerate(zip(sizes, sketches)):
        # Linked sets differ in a seventh of their summed sizes at most, and so in their sizes.
        like = i + np.flatnonzero(7 * np.abs(sizes[i:] - size) <= sizes[i:] + size)
        others = sketches[like]
        apart = (np.maximum(others, own) - np.minimum(others, own)).sum(axis=1, dtype=np.int64)
        near[i, like] = near[like, i] = 7 * apart <= sizes[like] + size
    return smallest_linked(near)


def sketch_links(texts: DataFrame) -> DataFrame:
    """Edges that connect all texts of a component that may be linked; ``texts`` is as for ``check_links``."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3):
            sets = shingle_sets(batch.column(3).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(own) for own in sets], pa.int64()),
                 pa.array([sketch(own).tobytes() for own in sets], pa.binary())], ["component", "blocks", "set", "n", "sketch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in chain(batches, [None]):
            rows = zip(*(column.to_pylist() for column in batch.columns)) if batch is not None else [(None,) * 6]
            found = [np.zeros((0, 2), np.int64)]
            for *following, mark, size, drawn in rows:
                if following != key:
                    if len(group) > 1:
                        marks, sizes, sketches = zip(*group)
                        marks = np.array(marks, np.int64)
                        low = link_sketches(np.array(sizes), np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH_BYTES))
                        edges = np.stack([marks, marks[low]], axis=1)
                        found.append(edges[low != np.arange(len(low))])
                    key, group = following, []
                group.append((mark, size, drawn))
            edges = np.concatenate(found)
            yield pa.RecordBatch.from_pydict({"a": edges[:, 0], "b": edges[:, 1]})

    drawn = texts.select("component", "blocks", "set", "text").mapInArrow(tidy(draw), "component long, blocks long, set long, n long, sketch binary")
    return deal_blocks(drawn, "set", "n", "sketch").mapInArrow(tidy(compare), "a long, b long")


def check_links(texts: DataFrame) -> DataFrame:
    """Edges between linked texts of a component; ``texts`` has ``component``, ``blocks``, ``set`` and ``text``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, {}

        def edges() -> Iterator[tuple[int, int]]:
            if len(group) > 1:
                marks = list(group)
                yield from ((marks[i], marks[low]) for i, low in enumerate(link_sets(list(group.values()))) if i != low)

        for batch in chain(text_slices(batches, 3), [None]):
            found: list[tuple[int, int]] = []
            if batch is None:
                found += edges()
            else:
                keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
                for following, own in zip(keys, shingle_sets(batch.column(3).to_pylist())):
                    if following != key:
                        found += edges()
                        key, group = following, {}
                    group[signature(own)] = own
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return deal_blocks(texts, "text").mapInArrow(tidy(check), "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 3/4 or more.

    Returns a row per document: ``doc_id``, ``text_hash`` (of the text as it
    is), ``n_shingles``, ``component``, the group's own key, and
    ``component_id``, the smallest ``doc_id`` reachable by links.  A-Z count as
    a-z; a text of fewer than five words is one shingle.  Null texts and texts
    without words have no shingles and no key, are linked with nothing and keep
    their own id.  Repeated rows and ids are grouped row by row, so groups may
    share a ``component_id``; a group without any id has a null one; other
    columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    read = written(read_sets(docs))
    rows = read.where("n_shingles is not null").drop("shingle", "copies")
    frequent = (read.where("shingle is not null").groupBy("shingle").agg(F.sum("copies").alias("copies"))
                .orderBy(F.desc("copies"), "shingle").limit(FREQUENT).toPandas())
    shingles = frequent["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    places = np.arange(len(shingles), 0, -1)[order]  # the most frequent come last
    if not len(shingles):
        shingles, order, places = np.zeros(1, np.uint64), np.zeros(1, int), np.zeros(1, int)

    candidates = connected_components(span_lists(list_entries(docs, np.stack([shingles[order], places.astype(np.uint64)]))))
    one = rows.groupBy("set").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("n"))

    def in_blocks(components: DataFrame) -> DataFrame:
        sizes = components.join(one, F.col("node") == F.col("set")).groupBy("component").agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
        return components.join(sizes, "component")

    def texts(placed: DataFrame) -> DataFrame:
        chosen = placed.join(one, F.col("node") == F.col("set")).select(
            "component", "blocks", "set", F.col("row.doc_id").alias("row_id"), F.col("row.text_hash").alias("text_hash"))
        return docs.join(counted_broadcast(chosen), "text_hash").where(F.col("doc_id").eqNullSafe(F.col("row_id")))

    placed = in_blocks(candidates)
    parted = connected_components(sketch_links(texts(placed.where("blocks > 1"))))
    left = placed.where("blocks = 1").select("node", "component").unionByName(parted)
    linked = connected_components(check_links(texts(in_blocks(left))))

    grouped = one.join(linked, F.col("set") == F.col("node"), "left").select(
        "set", F.coalesce("component", "set").alias("component"), "least_id")
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = grouped.join(least, "component").select("set", "component", "component_id")
    return rows.join(labels, "set", "left").select(
        "doc_id", "text_hash", "n_shingles", "component", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
