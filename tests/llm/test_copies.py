"""Exact and near copies against direct comparison of all texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbit_analytics.llm import ngram_join
from orbit_analytics.llm.components import connected_components
from orbit_analytics.llm.exact_dedup import LOWER, UPPER, exact_groups
from orbit_analytics.llm.ngram_join import similar_documents
from orbit_analytics.llm.shingles import shingle_sets

FOLD = str.maketrans(UPPER, LOWER)


@pytest.mark.parametrize("rows_per_salt", [2, 10_000])
def test_exact_groups(make_docs, odd_texts, rows_per_salt):
    texts = [*odd_texts, *["Hot text É"] * 40, "hot text É", "hot text é"]
    rows = exact_groups(make_docs(texts), rows_per_salt).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[(texts[row.doc_id] or "").translate(FOLD)]
        assert (row.keep_id, row.group_size, row.kept) == (group[-1], len(group), row.doc_id == group[-1])


def test_exact_groups_keep_one_of_repeated_rows(make_docs):
    rows = exact_groups(make_docs(["x", "x", "x", "y"], ids=[5, 5, None, None])).collect()
    assert sorted((r.group_size, r.kept) for r in rows) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_groups(make_docs(["x"]).limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies():
    """Texts made up for the tests: families whose members differ in a few words, of every small size and some large."""
    pick, texts = random.Random(5), [None, "", " \n"]
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = pick.choices(vocabulary, k=60)
    for size in [*range(1, 24), 40, 80, 200, 600]:
        base = pick.choices(vocabulary, k=size)
        for _ in range(5):
            words = list(base)
            for _ in range(pick.randrange(1 + size // 40 + 1)):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words[pick.randrange(2):] + pick.choices(vocabulary, k=pick.randrange(3))))
        texts.append(" ".join(base + passage))
    return texts + [texts[30].upper(), texts[60]]


@pytest.mark.parametrize("block_sets", [2, 256])
def test_groups_equal_all_pairs(make_docs, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)  # with few sets in a block, sketches take part
    texts = near_copies()
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]]
    assert len(links) > 50
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    rows = similar_documents(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_groups_of_null_and_repeated_ids(make_docs):
    text = "one two three four five six"
    rows = similar_documents(make_docs([text, text, text.title(), "other", None], ids=[4, 4, None, None, 9])).collect()
    assert sorted((r.n_shingles, r.component_id or -1) for r in rows) == [(0, 9), (1, -1), (2, 4), (2, 4), (2, 4)]
    assert similar_documents(make_docs(["x"]).limit(0)).count() == 0


def test_sketches_differ_no_more_than_sets():
    pick = np.random.default_rng(3)
    for size in (1, 50, 3000, 400_000):
        own = pick.integers(0, 1 << 63, size, np.int64).astype(np.uint64)
        other = np.append(own[size // 8:], pick.integers(0, 1 << 63, size // 9, np.int64).astype(np.uint64))
        apart = np.abs(ngram_join.sketch(own).astype(int) - ngram_join.sketch(other)).sum()
        assert apart <= len(np.setxor1d(own, other))


def test_shingle_sets_do_not_depend_on_neighbours(odd_texts):
    together, alone = shingle_sets(odd_texts), [shingle_sets([t])[0] for t in odd_texts]
    assert all(np.array_equal(a, b) for a, b in zip(together, alone, strict=True))
    assert [len(s) for s in together] == [len(shingles(t)) for t in odd_texts]


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (95, 100), (7, 7), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90, 200: 200, 201: 200}
    assert found.groupBy("node").count().where(F.col("count") > 1).count() == 0
