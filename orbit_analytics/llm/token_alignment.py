"""Align the tokens of two tokenizers by the bytes they cover.

Tokens of both are intervals of a text's bytes.  Sorted by start, with a
running maximum of ends, they fall into groups wherever a start reaches that
maximum; inside a group every token of one side is linked with every token of
the other.  Both tokenizers part tokens in front of white space, so each
distinct stretch from one such place to the next is aligned once per task, and
a text is a sequence of stretches.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.batches import text_slices, tidy
from orbit_analytics.llm.folders import written
from orbit_analytics.llm.joins import counted_broadcast

#: White space as tokenizers see it, which leaves out the four separators below the space, and anything else.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: A stretch begins at a space or line feed behind other text; other white space can be part of a piece.
STRETCH = re.compile(rf"[ \n]{SPACE}*{OTHER}*(?:(?![ \n]){SPACE}+{OTHER}*)*")
#: The sign for a space in pieces.
MARK = "▁"
#: Stretches that a task keeps, and characters of stretches encoded as one text.
KEPT, JOINED = 300_000, 1 << 16
#: Links that a group may have to be listed one by one; in larger groups ids are counted first.
LISTED = 256
#: An id pair is ``a << ID_BITS | b``.
ID_BITS = 20


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and the group of each in that order.

    A group ends where the next start reaches the largest end so far.
    """
    order = np.lexsort([ends, starts])
    reached = np.maximum.accumulate(ends[order])
    return order, np.cumsum(np.append(False, starts[order][1:] >= reached[:-1]))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[0]`` numbers from ``starts[0]`` on, then ``sizes[1]`` from ``starts[1]`` on, and so forth."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def linked_pairs(ids: np.ndarray, from_b: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id pairs that tokens of both sides form inside their groups: pair, its group, and how many links it stands for."""
    n_a, n_b = (np.bincount(group[side], minlength=group[-1] + 1) for side in (~from_b, from_b))
    few = (n_a * n_b <= LISTED)[group]
    a, b = (np.flatnonzero(side & few) for side in (~from_b, from_b))
    first_b = np.searchsorted(group[b], group[a])
    partners = n_b[group[a]]
    pairs = [np.repeat(ids[a], partners) << ID_BITS | ids[b[ranges(first_b, partners)]]]
    groups, links = [np.repeat(group[a], partners)], [np.ones(len(pairs[0]), np.int64)]
    for large in np.unique(group[~few]).tolist():
        inside = slice(*np.searchsorted(group, [large, large + 1]))
        (ours, n), (theirs, m) = (np.unique(ids[inside][side[inside]], return_counts=True) for side in (~from_b, from_b))
        pairs.append((ours[:, None] << ID_BITS | theirs).ravel())
        groups.append(np.full(len(pairs[-1]), large))
        links.append((n[:, None] * m).ravel())
    return np.concatenate(pairs), np.concatenate(groups), np.concatenate(links)


class Aligner:
    """Aligns the byte-level BPE file ``a_path`` with the sentence-piece model ``b_path``.

    What is known of a stretch: its ``numbers`` (tokens of A and of B, groups,
    links; -1 if a tokenizer changed its text), its groups written out, and its
    part of ``pairs`` and ``links``, which begins at its place in ``begins``.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their names inside texts are plain text
        self.b = SentencePieceProcessor(model_file=b_path)
        # Byte-level tokens write each byte as one character: printable ones as they are, the rest from 256 on.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            a_bytes[number] = bytes([letters[c] for c in token]) if set(token) <= letters.keys() else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search(f"[^{MARK}]{MARK}|.\n", p, re.DOTALL) for p in pieces):
            raise ValueError("pieces that run across spaces can't be aligned stretch by stretch")
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.tokens = a_bytes, b_bytes
        self.sizes = [np.array([len(t) for t in side]) for side in self.tokens]
        # An id with the sign that follows it: another of its side, the other side, the next group.
        self.written = [[f"{i}{sign}" for i in range(max(map(len, self.tokens)))] for sign in ",|;"]
        self.forget()

    def forget(self) -> None:
        """Drop all stretches known so far."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = np.zeros((0, 4), np.int64)
        self.begins, self.pairs, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both sides' ids of ``text``, which begins with a space or line feed; side B adds a space of its own."""
        ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        if text == " ":
            return ids, [self.b.piece_to_id(MARK)]  # side B adds nothing to an empty text
        return ids, self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]

    def learn(self, stretches: list[str]) -> None:
        """Align new ``stretches`` by encoding them as one text."""
        text = "".join(stretches)
        sides = self.encode(text)
        if any(b"".join([table[i] for i in ids]) != text.encode("utf-8", "surrogatepass") for table, ids in zip(self.tokens, sides)):
            if len(stretches) > 1:  # find out which of them a tokenizer changes
                self.learn(stretches[:len(stretches) // 2])
                self.learn(stretches[len(stretches) // 2:])
            else:
                self._keep(stretches, np.full((1, 4), -1), [""], np.zeros(1, np.int64), *[np.zeros(0, np.int64)] * 2)
            return
        lengths = [sizes[ids] for sizes, ids in zip(self.sizes, sides)]
        ends = np.concatenate([np.cumsum(length) for length in lengths])
        order, group = coalesce_intervals(ends - np.concatenate(lengths), ends)
        order = order[np.lexsort([order, group])]  # inside a group, side A comes first
        ids, from_b = np.concatenate(sides)[order], order >= len(sides[0])

        # Every stretch begins a group.
        bounds = np.cumsum([0, *(len(s.encode("utf-8", "surrogatepass")) for s in stretches)])
        last = np.flatnonzero(np.diff(group, append=-1))
        owner = np.searchsorted(bounds, ends[order][last], "left") - 1
        pairs, linked, links = linked_pairs(ids, from_b, group)
        by_stretch = np.argsort(owner[linked], kind="stable")
        pairs, linked, links = pairs[by_stretch], owner[linked][by_stretch], links[by_stretch]
        count = lambda places, weights=None: np.bincount(places, weights, len(stretches)).astype(np.int64)
        token_owner = owner[group]
        numbers = np.stack([count(token_owner[~from_b]), count(token_owner[from_b]), count(owner), count(linked, links)], axis=1)
        signs = np.where(np.diff(group, append=-1) != 0, 2, np.diff(from_b, append=True).astype(int)).tolist()
        parts = [self.written[sign][i] for sign, i in zip(signs, ids.tolist())]
        cuts = np.searchsorted(token_owner, np.arange(len(stretches) + 1)).tolist()
        texts = ["".join(parts[a:b]) for a, b in zip(cuts, cuts[1:])]
        self._keep(stretches, numbers, texts, np.cumsum(count(linked)), pairs, links)

    def _keep(self, stretches: list[str], numbers: np.ndarray, groups: list[str], ends: np.ndarray, pairs: np.ndarray, links: np.ndarray) -> None:
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))
        self.groups += groups
        self.numbers = np.concatenate([self.numbers, numbers])
        self.begins = np.concatenate([self.begins, self.begins[-1] + ends])
        self.pairs, self.links = np.concatenate([self.pairs, pairs]), np.concatenate([self.links, links])

    def documents(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The places of each text's stretches; none for a text that is null, empty or changed by a tokenizer."""
        cut = [STRETCH.findall(f" {text}") if text else [] for text in texts]
        present = set(chain.from_iterable(cut))
        if len(self.known) + len(present - self.known.keys()) > KEPT:
            self.forget()
        block: list[str] = []
        size = 0
        for stretch in sorted(present - self.known.keys()):
            if stretch.isspace():  # the end of a text; what came behind it would change its tokens
                self.learn([stretch])
                continue
            block.append(stretch)
            size += len(stretch)
            if size > JOINED:
                self.learn(block)
                block, size = [], 0
        if block:
            self.learn(block)
        for stretches in cut:
            places = np.array([self.known[s] for s in stretches], np.int64)
            yield places if (self.numbers[places, 0] >= 0).all() else places[:0]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The worker's aligner of two tokenizer files, shared by its tasks."""
    return Aligner(a_path, b_path)


COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of every ``text``.

    Returns ``doc_id``, its tokens of both sides, groups and links, the SHA-256
    of its groups written out, and its distinct id ``pairs`` with their
    ``links``.
    """
    schema = COLUMNS + ", pairs array<long>, links array<long>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(a_path, b_path)
        for batch in text_slices(batches, 1):
            places = list(known.documents(batch.column(1).to_pylist()))
            digests = [hashlib.sha256("".join([known.groups[i] for i in own.tolist()])[:-1].encode()).hexdigest() if len(own) else "" for own in places]
            stretch = np.concatenate(places)
            row = np.repeat(np.arange(len(places)), [len(own) for own in places])
            numbers = [np.bincount(row, known.numbers[stretch, n], len(places)).astype(np.int64) for n in range(4)]
            sizes = np.diff(known.begins)[stretch]
            at = ranges(known.begins[stretch], sizes)
            keys = np.repeat(row, sizes) << 2 * ID_BITS | known.pairs[at]
            order = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.diff(keys[order], prepend=-1))
            links = np.add.reduceat(known.links[at][order], first) if len(first) else first
            keys = keys[order][first]
            offsets = pa.array(np.searchsorted(keys, np.arange(len(places) + 1) << 2 * ID_BITS), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())) for values in (keys & (1 << 2 * ID_BITS) - 1, links)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers), pa.array(digests, pa.string()), *lists], [field.split()[0] for field in schema.split(", ")])
        known.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(align), schema)


def token_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align every text and tell how usual its links are in the whole corpus.

    The count of an id pair is the number of documents that hold it linked.
    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links whose count no other pair of the same A id
    exceeds), ``count_sum`` (counts summed over all links) and
    ``groups_sha256``.  Null and empty texts, and those that a tokenizer
    changes, have no tokens: zeros and an empty digest.  Every row is a
    document of its own, whatever its id; other columns are ignored; an empty
    table gives no rows.
    """
    aligned = written(align_documents(docs, a_path, b_path).withColumn("row", F.monotonically_increasing_id()))
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = written(counts).withColumn("a", F.shiftright("pair", ID_BITS))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counted_broadcast(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.links")
    sums = linked.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
