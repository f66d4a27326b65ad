"""Mined phrases against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orbit_analytics.llm.phrases import frequent_phrases, mine_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_phrases(rows):
    """How often each phrase of up to four words occurs in each language; the empty one counts words."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", " ".join(words[i:i + n])) for i in range(len(words) - n + 1))
    return counts


def best_phrases(counts, least, most):
    """What is to be returned, worked out phrase by phrase."""
    held = Counter()
    for (lang, phrase), number in counts.items():
        words = phrase.split(" ")
        for n in range(1, len(words)):
            for i in range(len(words) - n + 1):
                part = lang, " ".join(words[i:i + n])
                held[part] = max(held[part], number)
    found = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if a < least or len(words) < 2 or 100 * held[lang, phrase] >= 80 * a:
            continue
        sides = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(sides))
        found.setdefault(lang, []).append((-score, -a, phrase.encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, counts[lang, ""], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1))


@pytest.fixture(scope="module")
def corpus(odd_texts):
    """Words of very different frequency, set phrases, odd characters, rows without language."""
    pick = random.Random(4)
    words = ["The", "of", "and", "Über", "É", "naïve", "x-y", "\x1c", " z", *(f"w{n}" for n in range(60))]
    phrases = ["new york city", "ad  hoc", "once\tupon a time", "of the of the", "a,b c;d"]
    texts = list(odd_texts)
    for _ in range(400):
        parts = [pick.choice(phrases) if pick.random() < 0.2 else words[min(int(pick.expovariate(0.12)), len(words) - 1)] for _ in range(pick.randrange(1, 90))]
        texts.append("".join(p + pick.choice([" "] * 12 + [". ", "\n", ", "]) for p in parts))
    return [(pick.choice(["en", "en", "de", None]), text) for text in texts]


@pytest.mark.parametrize("share", [1, 16, 10_000])
def test_all_frequent_phrases_are_counted_whatever_the_sample(make_docs, corpus, share):
    docs = make_docs([text for _, text in corpus], langs=[lang for lang, _ in corpus])
    rows = frequent_phrases(docs, 12, share).collect()
    expected = {key: n for key, n in all_phrases(corpus).items() if n >= 12 or not key[1]}
    assert {(r.lang, r.phrase): r.copies for r in rows} == expected and len(rows) == len(expected)


def test_scores_and_ranks(make_docs, corpus):
    docs = make_docs([text for _, text in corpus], langs=[lang for lang, _ in corpus], ids=[None, 5, 5, *range(3, len(corpus))])
    docs = docs.withColumns({name: F.lit("x") for name in ("phrase", "copies", "hash", "part")})
    got = sorted(map(tuple, mine_collocations(docs, 12, 50).collect()))
    assert got == best_phrases(all_phrases(corpus), 12, 50) and len(got) == 150


def test_long_texts_are_read_whole(make_docs):
    text = "a b c. " * 200_000
    rows = mine_collocations(make_docs([text, "x " * 600_000], langs=["en", "en"])).collect()
    assert [(r.phrase, r.a, r.n) for r in rows if "a" in r.phrase] == [("a b c", 200_000, 1_200_000)]
    assert [(r.phrase, r.a) for r in rows if "x" in r.phrase] == [("x x x x", 599_997)]


def test_no_phrases(make_docs):
    assert mine_collocations(make_docs([None, "", " . "])).count() == 0
    assert mine_collocations(make_docs(["x"]).limit(0)).count() == 0
