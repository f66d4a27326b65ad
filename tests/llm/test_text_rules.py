"""Mixing, quality rules and languages against direct computations."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbit_analytics.llm.language_id import RANKS, Profiles, identify_language, learn_profiles, nearest_language, top_grams
from orbit_analytics.llm.mixing import mix_sources
from orbit_analytics.llm.quality_rules import RULES, apply_policy, rule_ablation, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def wanted(sizes, weights, share, most):
    """Targets by repeated sharing: what a full source can't take goes to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, free = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def test_mix_meets_targets(make_docs):
    texts = [None, "", *[" ".join(["w"] * (1 + i * 7 % 50)) for i in range(400)]]
    sources = [None if i % 11 == 0 else "hot" if i % 2 else f"s{i % 5}" for i in range(len(texts))]
    docs = make_docs(texts, sources=sources)
    rows = mix_sources(docs).toPandas()
    assert len(rows) == len(texts) and rows["copies"].between(0, 2).all()
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(words(text))
    target = wanted(sizes, (3, 1, 2), 1.5, 2.0)
    for source, own in rows.groupby(rows["source"].where(rows["source"].notna(), None), dropna=False):
        source = source if isinstance(source, str) else None
        assert own["target"].iloc[0] == pytest.approx(target[source])
        assert abs((own["copies"] * own["size"]).sum() - target[source]) <= own["size"].max() / 2 + 1e-6
    again = mix_sources(docs.repartition(5), steps=16).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(rows["doc_id"], rows["copies"]))


def test_mix_takes_documents_in_pareto_order(make_docs):
    """Against a ranking of each source's documents by random odds over inclusion odds."""
    texts = [" ".join(["w"] * (1 + i * i % 997)) for i in range(900)]
    docs = make_docs(texts, sources=["a" if i % 3 else "b" for i in range(900)])
    draw = F.pmod(F.xxhash64(F.lit(17), "row_hash"), F.lit(1 << 52)).alias("draw")
    rows = mix_sources(docs, weights=(2, 1), share=0.9).select("*", draw).toPandas()
    for _, own in rows.groupby("source"):
        sizes, part = own["size"].to_numpy(), own["target"].iloc[0] / own["source_size"].iloc[0]
        assert 0 < part < 1
        standing = 1000 * sizes // (sizes + 200)
        chance = part + (standing - (standing * sizes).sum() / sizes.sum()) / 1000 * min(part, 1 - part)
        random = (own["draw"].to_numpy() + 0.5) / 2**52
        order = np.argsort(random / (1 - random) / (chance / (1 - chance)))
        before = np.cumsum(sizes[order]) - sizes[order]
        assert own["copies"].to_numpy()[order].tolist() == (before + sizes[order] / 2 <= own["target"].iloc[0]).astype(int).tolist()
        assert own.loc[sizes > 500, "copies"].mean() > own.loc[sizes < 50, "copies"].mean()


def test_mix_of_nothing(make_docs):
    assert mix_sources(make_docs(["x"]).limit(0)).count() == 0
    assert [r.copies for r in mix_sources(make_docs([None, ""])).collect()] == [0, 0]


def measured(text):
    """The ledger's measurements, straight from their definitions."""
    own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered))


def test_ledger_measures(make_docs, odd_texts):
    line = "the same eight words stand in this line"
    texts = [*odd_texts, f"{line}\n{line}\nother\n\n \n{line} more", " ".join(["a", "b"] * 30), " ".join("abcdefgh"), " ".join("abcdefgh" * 2), "𝄞 x"]
    rows = rule_ledger(make_docs(texts)).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[c] for c in columns) for r in rows} == {i: measured(t) for i, t in enumerate(texts)}
    for row in rows:
        own = {c: row[c] for c in columns}
        assert row.failures == sum(1 << bit for bit, rule in enumerate(RULES.values()) if eval(rule, {}, own))


def test_policies_and_ablation(make_docs, odd_texts):
    ledger = rule_ledger(make_docs(odd_texts))
    rows = apply_policy(apply_policy(ledger, "base", "base"), "v1").collect()
    assert all(r.base == (r.failures & 3 == 0) and r.kept == (r.failures == 0) for r in rows)
    for row in rule_ablation(ledger, "v1").collect():
        bit = 1 << list(RULES).index(row.rule)
        assert row.removed == sum(r.failures & bit > 0 for r in rows)
        assert row.removed_alone == sum(r.failures == bit for r in rows)


def test_top_grams_are_the_most_frequent():
    text = "Ab-ab, a! É"
    grams, padded = Counter(), " ab ab a é "
    grams.update(c for c in padded if c != " ")
    grams.update(padded[i:i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    code = lambda g: sum((1 if c == " " else ord(c)) << 21 * (len(g) - 1 - i) for i, c in enumerate(g))
    assert top_grams(text).tolist() == sorted(map(code, grams), key=lambda c: (-{code(g): n for g, n in grams.items()}[c], c))
    assert len(top_grams("")) == len(top_grams("12 ..")) == 0


def test_languages_of_held_out_texts(make_docs):
    known = {"en": "the house and the garden of this town were there when they came with that ship",
             "de": "das haus und der garten von dieser stadt waren schon da als sie mit dem schiff kamen"}
    docs = make_docs([" ".join(t.split()[i:] + t.split()[:i]) for t in known.values() for i in range(9)] + [None, "12 !"],
                     langs=["en"] * 9 + ["de"] * 9 + ["en", None])
    profiles = learn_profiles(docs, per_language=5)
    assert profiles.languages == ["de", "en"] and profiles.ranks.max() == RANKS
    rows = identify_language(docs, profiles).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 18 else "und") and 0 <= r.score <= 1 for r in rows)
    assert nearest_language("words", Profiles([], profiles.grams[:0], profiles.ranks[:0])) == ("und", 0.0)
    nothing = learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}


def test_copies_of_a_text_count_once_for_its_language(make_docs):
    texts = ["the house and the garden", "some ships on a river", "rain falls in winter", "birds sing at dawn"]
    once, often = (learn_profiles(make_docs(texts * n, langs=["en"] * 4 * n), per_language=4) for n in (1, 9))
    assert once.grams.tolist() == often.grams.tolist() and once.ranks.tolist() == often.ranks.tolist()
